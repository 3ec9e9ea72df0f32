-- Distinct (record_id, line) rows of the raw log with their batch number.
SELECT DISTINCT record_id, line, (record_id - 1) // 1000000 + 1 AS batch FROM raw_log

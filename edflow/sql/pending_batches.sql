-- Batches to load for cursor 0: every batch 1..n of the highest record, with counts and bounds.
WITH r AS (SELECT record_id, (record_id - 1) // 1000000 + 1 AS batch FROM raw_log),
     top AS (SELECT max(batch) AS n FROM r),
     wanted AS (SELECT unnest(range(1, n + 1)) AS batch, n FROM top WHERE n IS NOT NULL)
SELECT w.batch,
       CAST(count(r.record_id) AS BIGINT) AS n_rows,
       min(r.record_id) AS first_record,
       max(r.record_id) AS last_record
FROM wanted w LEFT JOIN r ON r.batch = w.batch
WHERE w.batch > 0 OR w.batch >= w.n - 1
GROUP BY w.batch

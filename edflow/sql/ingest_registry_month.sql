-- Registry rows whose arrival text reads as d/M/yyyy H:m, with that time and its month.
WITH g AS (
    SELECT *, regexp_extract(arrival_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$',
                             ['d', 'm', 'y', 'h', 'mi']) AS f
    FROM registry
), t AS (
    SELECT patient_id, visit_key, stay_id, arrival_date, arrival_time, arrival_text,
           CASE WHEN f.y <> '' AND TRY_CAST(f.h AS INT) <= 23 AND TRY_CAST(f.mi AS INT) <= 59
                 AND TRY_CAST(f.m AS INT) BETWEEN 1 AND 12 AND TRY_CAST(f.d AS INT) >= 1
                 AND TRY_CAST(f.d AS INT) <= day(last_day(make_date(TRY_CAST(f.y AS INT), TRY_CAST(f.m AS INT), 1)))
                THEN make_timestamp(TRY_CAST(f.y AS BIGINT), TRY_CAST(f.m AS BIGINT), TRY_CAST(f.d AS BIGINT),
                                    TRY_CAST(f.h AS BIGINT), TRY_CAST(f.mi AS BIGINT), 0.0) END AS arrival_at
    FROM g
)
SELECT *, strftime(arrival_at, '%Y-%m') AS month FROM t WHERE arrival_at IS NOT NULL

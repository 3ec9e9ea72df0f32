-- Registry patient ids stripped and zero-padded to 9; visit keys split into prefix and integer index.
WITH r AS (
    SELECT stay_id,
           regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p,
           regexp_replace(visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k
    FROM registry
), parts AS (
    SELECT *, CASE WHEN strpos(k, '-') > 0 THEN split_part(substr(k, strpos(k, '-') + 1), '-', 1) END AS idx
    FROM r
)
SELECT stay_id,
       CASE WHEN length(p) >= 9 THEN p
            WHEN p LIKE '-%' THEN '-' || lpad(substr(p, 2), 8, '0')
            ELSE lpad(p, 9, '0') END AS patient_id,
       k AS visit_key,
       CASE WHEN strpos(k, '-') > 0 THEN substr(k, 1, strpos(k, '-') - 1) ELSE k END AS key_prefix,
       CASE WHEN regexp_full_match(idx, '[0-9]+') THEN TRY_CAST(idx AS BIGINT) END AS visit_index
FROM parts

-- Registry with the standard text rules: ids stripped (patient padded to 9), arrival text decoded then stripped.
WITH r AS (
    SELECT regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p, visit_key, stay_id,
           arrival_date, arrival_time, arrival_text
    FROM registry
)
SELECT CASE WHEN length(p) >= 9 THEN p
            WHEN p LIKE '-%' THEN '-' || lpad(substr(p, 2), 8, '0')
            ELSE lpad(p, 9, '0') END AS patient_id,
       regexp_replace(visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS visit_key,
       regexp_replace(stay_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stay_id,
       arrival_date, arrival_time,
       regexp_replace(
           replace(replace(replace(replace(regexp_replace(arrival_text, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
               '/nl/', '\n'), '@047@', '/'), '@059@', ';'), '@092@', '\'),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS arrival_text
FROM r

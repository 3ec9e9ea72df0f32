-- States the parsing and stay rules in DuckDB SQL: first arrival text of each logged visit and its minute.
WITH src AS (SELECT DISTINCT record_id, line FROM raw_log),
parse_t AS (
    SELECT record_id, line,
           replace(replace(replace(replace(regexp_replace(line, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
               '/nl/', '\n'), '@047@', '/'), '@059@', ';'), '@092@', '\') AS t
    FROM src
), parse_a AS (
    SELECT *, (CASE WHEN strpos(t, ' ') > 0 THEN substr(t, 1, strpos(t, ' ') - 1) ELSE t END) AS header, (CASE WHEN strpos(t, ' ') > 0 THEN substr(t, strpos(t, ' ') + 1) END) AS body FROM parse_t
), parse_b AS (
    SELECT *, (CASE WHEN strpos(body, ' ') > 0 THEN substr(body, 1, strpos(body, ' ') - 1) ELSE body END) AS action0, (CASE WHEN strpos(body, ' ') > 0 THEN substr(body, strpos(body, ' ') + 1) END) AS rest FROM parse_a
), parse_c AS (
    SELECT *, (CASE WHEN strpos(rest, ' ') > 0 THEN substr(rest, 1, strpos(rest, ' ') - 1) ELSE rest END) AS first_word, (CASE WHEN strpos(rest, ' ') > 0 THEN substr(rest, strpos(rest, ' ') + 1) END) AS after_word,
           coalesce(strpos(action0, 'INFOS_CACHE') > 0, false) AS is_cache
    FROM parse_b
), parse_d AS (
    SELECT *, (regexp_matches(first_word, '^[0-9]') AND action0 <> 'LOGIN') AS is_key FROM parse_c
), parse_e AS (
    SELECT *, CASE WHEN is_key THEN first_word END AS visit_key,
           CASE WHEN is_cache THEN right(action0, 11) ELSE action0 END AS action,
           CASE WHEN is_cache THEN substr(body, 1, length(body) - 11) WHEN is_key THEN after_word ELSE rest END AS payload
    FROM parse_d
), parse_f AS (
    SELECT *, (CASE WHEN strpos(payload, '::') > 0 THEN substr(payload, 1, strpos(payload, '::') - 1) ELSE payload END) AS clean_detail,
           coalesce(regexp_replace((CASE WHEN strpos(payload, '::') > 0 THEN substr(payload, strpos(payload, '::') + 2) END), '^:+', ''), '') AS state
    FROM parse_e
), parse_g AS (
    SELECT *, CASE WHEN action NOT IN ('LOGIN', 'MediQual', 'INFOS_CACHE', 'ENR_CONSIGNE') AND strpos(clean_detail, ':') > 0 THEN 1
                   WHEN action NOT IN ('LOGIN', 'MediQual', 'INFOS_CACHE', 'ENR_CONSIGNE')
                        AND regexp_matches(clean_detail, '_[A-Z]?[0-9]{3,4}') THEN 2 END AS how,
           substr(header, 1, 8) AS log_date, substr(header, 9, 4) AS log_time
    FROM parse_f
), parsed AS (
    SELECT line, record_id, log_date, log_time,
           substr((CASE WHEN strpos(header, '@') > 0 THEN substr(header, 1, strpos(header, '@') - 1) ELSE header END), 13) AS user_id,
           (CASE WHEN strpos((CASE WHEN strpos(header, '@') > 0 THEN substr(header, strpos(header, '@') + 1) END), '@') > 0 THEN substr((CASE WHEN strpos(header, '@') > 0 THEN substr(header, strpos(header, '@') + 1) END), 1, strpos((CASE WHEN strpos(header, '@') > 0 THEN substr(header, strpos(header, '@') + 1) END), '@') - 1) ELSE (CASE WHEN strpos(header, '@') > 0 THEN substr(header, strpos(header, '@') + 1) END) END) AS workstation,
           action, visit_key,
           CASE how WHEN 1 THEN (CASE WHEN strpos(clean_detail, ':') > 0 THEN substr(clean_detail, 1, strpos(clean_detail, ':') - 1) ELSE clean_detail END) WHEN 2 THEN (CASE WHEN strpos(clean_detail, '_') > 0 THEN substr(clean_detail, 1, strpos(clean_detail, '_') - 1) ELSE clean_detail END) END AS code,
           CASE how WHEN 1 THEN (CASE WHEN strpos(clean_detail, ':') > 0 THEN substr(clean_detail, strpos(clean_detail, ':') + 1) END) WHEN 2 THEN (CASE WHEN strpos(clean_detail, '_') > 0 THEN substr(clean_detail, strpos(clean_detail, '_') + 1) END) ELSE clean_detail END AS detail,
           state,
           (CASE WHEN strpos(visit_key, '-') > 0 THEN substr(visit_key, 1, strpos(visit_key, '-') - 1) ELSE visit_key END) AS patient_id,
           (CASE WHEN strpos((CASE WHEN strpos(visit_key, '-') > 0 THEN substr(visit_key, strpos(visit_key, '-') + 1) END), '-') > 0 THEN substr((CASE WHEN strpos(visit_key, '-') > 0 THEN substr(visit_key, strpos(visit_key, '-') + 1) END), 1, strpos((CASE WHEN strpos(visit_key, '-') > 0 THEN substr(visit_key, strpos(visit_key, '-') + 1) END), '-') - 1) ELSE (CASE WHEN strpos(visit_key, '-') > 0 THEN substr(visit_key, strpos(visit_key, '-') + 1) END) END) AS visit_id,
           substr(log_date, 1, 4) || '-' || substr(log_date, 5, 2) || '-' || substr(log_date, 7, 2) || ' '
               || substr(log_time, 1, 2) || ':' || substr(log_time, 3, 2) AS logged_text,
           CASE WHEN regexp_full_match(substr(log_date, 1, 4) || '-' || substr(log_date, 5, 2) || '-' || substr(log_date, 7, 2) || ' '
               || substr(log_time, 1, 2) || ':' || substr(log_time, 3, 2), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(log_date, 1, 4) || '-' || substr(log_date, 5, 2) || '-' || substr(log_date, 7, 2) || ' '
               || substr(log_time, 1, 2) || ':' || substr(log_time, 3, 2), '%Y-%m-%d %H:%M') END AS logged_at,
           clean_detail
    FROM parse_g
), events AS (
    SELECT record_id, log_date, log_time, upper(regexp_replace(user_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS user_id, upper(regexp_replace(workstation, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS workstation,
           upper(regexp_replace(action, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS action, visit_key, upper(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS code, detail, state, patient_id, visit_id,
           logged_text, logged_at, strftime(logged_at, '%Y-%m') AS month
    FROM parsed WHERE logged_at IS NOT NULL
), anchors AS (
    SELECT patient_id, visit_key, first(detail ORDER BY record_id, detail NULLS FIRST) AS arrival_text
    FROM events WHERE code = 'DATERDV' AND visit_key IS NOT NULL GROUP BY patient_id, visit_key
), anchor_minutes AS (
    SELECT *, date_trunc('minute', (CASE WHEN regexp_full_match(arrival_text, '[0-9]{14}') THEN try_strptime(arrival_text, '%Y%m%d%H%M%S') END)) AS arrival_minute FROM anchors
), reg AS (
    SELECT (CASE WHEN length(regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 9 THEN regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') LIKE '-%' THEN '-' || lpad(substr(regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 2), 8, '0') ELSE lpad(regexp_replace(patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 9, '0') END) AS r_patient, regexp_replace(visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS registry_key, stay_id,
           CASE WHEN regexp_full_match(arrival_date || ' ' || arrival_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(arrival_date || ' ' || arrival_time, '%d/%m/%Y %H:%M') END AS r_minute
    FROM registry
), matches AS (
    SELECT (CASE WHEN length(regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 9 THEN regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') LIKE '-%' THEN '-' || lpad(substr(regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 2), 8, '0') ELSE lpad(regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 9, '0') END) AS patient_id, regexp_replace(a.visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS visit_key, a.arrival_minute,
           r.registry_key, r.stay_id,
           coalesce(r.registry_key, regexp_replace(a.visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS corrected_key
    FROM anchor_minutes a LEFT JOIN reg r
      ON (CASE WHEN length(regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 9 THEN regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') LIKE '-%' THEN '-' || lpad(substr(regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 2), 8, '0') ELSE lpad(regexp_replace(a.patient_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 9, '0') END) = r.r_patient AND a.arrival_minute = r.r_minute
), links AS (
    SELECT visit_key, stay_id, corrected_key FROM matches WHERE stay_id IS NOT NULL
), dim_units AS (
    SELECT regexp_replace(unit, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS unit, regexp_replace(site, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS site, regexp_replace(unit_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS unit_type FROM units
), candidates AS (
    SELECT c.*, u.site, u.unit_type FROM (
        SELECT l.corrected_key, e.detail AS unit, min(e.record_id) AS first_seen
        FROM events e JOIN links l ON regexp_replace(e.visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = l.visit_key
        WHERE e.code = 'UFACTE' AND l.corrected_key IS NOT NULL GROUP BY l.corrected_key, e.detail
    ) c LEFT JOIN dim_units u ON c.unit = u.unit
), picks AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY corrected_key ORDER BY (unit_type = 'SAU') IS NOT TRUE, first_seen,
                                     unit NULLS LAST, site NULLS LAST, unit_type NULLS LAST) AS rn
        FROM candidates) WHERE rn = 1
), visit_sites AS (
    SELECT l.visit_key, l.stay_id, p.site FROM links l LEFT JOIN picks p ON l.corrected_key = p.corrected_key
), stay_rows AS (
    SELECT e.record_id, e.code, e.detail, v.stay_id, v.site,
           CASE WHEN e.code IN ('DATERDV', 'HPECIAO', 'HPECMED', 'HPECINF', 'HEURDECIS1', 'DHSORTIESAU')
                THEN coalesce((CASE WHEN regexp_full_match(e.detail, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(e.detail, '%d/%m/%Y %H:%M') END), (CASE WHEN regexp_full_match(e.detail, '[0-9]{14}') THEN try_strptime(e.detail, '%Y%m%d%H%M%S') END)) END AS event_at
    FROM events e JOIN visit_sites v ON regexp_replace(e.visit_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = v.visit_key
), stay_base AS (
    SELECT site, stay_id,
           min(event_at) FILTER (WHERE code = 'DATERDV') AS arrived_at,
           min(event_at) FILTER (WHERE code = 'HPECIAO') AS triaged_at,
           min(event_at) FILTER (WHERE code = 'HPECMED') AS physician_at,
           min(event_at) FILTER (WHERE code = 'HPECINF') AS nurse_at,
           min(event_at) FILTER (WHERE code = 'HEURDECIS1') AS decided_at,
           min(event_at) FILTER (WHERE code = 'DHSORTIESAU') AS left_at,
           coalesce(bool_or(code = 'DHSORTIESAU'), false) AS is_finished,
           coalesce(bool_or(code = 'DIAGP'), false) AS has_diagnosis,
           coalesce(bool_or(code = 'CCMU'), false) AS has_severity,
           first(detail ORDER BY record_id, detail NULLS FIRST) FILTER (WHERE code IN ('MODEDESORTIE', 'REALSORTIE')) AS disposition_raw
    FROM stay_rows GROUP BY site, stay_id
), stay_class AS (
    SELECT *, lower(disposition_raw) AS disposition,
           CASE WHEN strpos(lower(disposition_raw), 'hos') > 0 THEN true
                WHEN strpos(lower(disposition_raw), 'dom') > 0 OR strpos(lower(disposition_raw), 'sans') > 0
                     OR strpos(lower(disposition_raw), 'transf') > 0 THEN false END AS is_admitted
    FROM stay_base
), stays AS (
    SELECT site, stay_id, arrived_at, triaged_at, physician_at, nurse_at, decided_at, left_at,
           is_finished, has_diagnosis, has_severity, disposition_raw, disposition, is_admitted,
           CAST(trunc((epoch((triaged_at - CASE WHEN triaged_at >= (CAST((last_day(make_date(year(triaged_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(triaged_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND triaged_at < (CAST((last_day(make_date(year(triaged_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(triaged_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((arrived_at - CASE WHEN arrived_at >= (CAST((last_day(make_date(year(arrived_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND arrived_at < (CAST((last_day(make_date(year(arrived_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) AS d_triage,
           CAST(trunc((epoch((physician_at - CASE WHEN physician_at >= (CAST((last_day(make_date(year(physician_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(physician_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND physician_at < (CAST((last_day(make_date(year(physician_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(physician_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((arrived_at - CASE WHEN arrived_at >= (CAST((last_day(make_date(year(arrived_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND arrived_at < (CAST((last_day(make_date(year(arrived_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) AS d_physician,
           CAST(trunc((epoch((decided_at - CASE WHEN decided_at >= (CAST((last_day(make_date(year(decided_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND decided_at < (CAST((last_day(make_date(year(decided_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((arrived_at - CASE WHEN arrived_at >= (CAST((last_day(make_date(year(arrived_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND arrived_at < (CAST((last_day(make_date(year(arrived_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) AS d_decision,
           CAST(trunc((epoch((left_at - CASE WHEN left_at >= (CAST((last_day(make_date(year(left_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND left_at < (CAST((last_day(make_date(year(left_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((arrived_at - CASE WHEN arrived_at >= (CAST((last_day(make_date(year(arrived_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND arrived_at < (CAST((last_day(make_date(year(arrived_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) AS d_exit,
           CAST(trunc((epoch((left_at - CASE WHEN left_at >= (CAST((last_day(make_date(year(left_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND left_at < (CAST((last_day(make_date(year(left_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((decided_at - CASE WHEN decided_at >= (CAST((last_day(make_date(year(decided_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND decided_at < (CAST((last_day(make_date(year(decided_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) AS d_decision_exit,
           CASE WHEN is_admitted THEN CAST(trunc((epoch((left_at - CASE WHEN left_at >= (CAST((last_day(make_date(year(left_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND left_at < (CAST((last_day(make_date(year(left_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((decided_at - CASE WHEN decided_at >= (CAST((last_day(make_date(year(decided_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND decided_at < (CAST((last_day(make_date(year(decided_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) END AS d_decision_exit_admitted,
           CASE WHEN NOT is_admitted THEN CAST(trunc((epoch((left_at - CASE WHEN left_at >= (CAST((last_day(make_date(year(left_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND left_at < (CAST((last_day(make_date(year(left_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(left_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((decided_at - CASE WHEN decided_at >= (CAST((last_day(make_date(year(decided_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND decided_at < (CAST((last_day(make_date(year(decided_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(decided_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) END AS d_decision_exit_other,
           CAST(trunc((epoch((triaged_at - CASE WHEN triaged_at >= (CAST((last_day(make_date(year(triaged_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(triaged_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND triaged_at < (CAST((last_day(make_date(year(triaged_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(triaged_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((arrived_at - CASE WHEN arrived_at >= (CAST((last_day(make_date(year(arrived_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND arrived_at < (CAST((last_day(make_date(year(arrived_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) < 15 AS triage_lt15,
           CAST(trunc((epoch((physician_at - CASE WHEN physician_at >= (CAST((last_day(make_date(year(physician_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(physician_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND physician_at < (CAST((last_day(make_date(year(physician_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(physician_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END)) - epoch((arrived_at - CASE WHEN arrived_at >= (CAST((last_day(make_date(year(arrived_at), 3, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 3, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) AND arrived_at < (CAST((last_day(make_date(year(arrived_at), 10, 1)) - CAST(dayofweek(last_day(make_date(year(arrived_at), 10, 1))) AS INTEGER)) AS TIMESTAMP) + INTERVAL 3 HOUR) THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END))) / 60) AS BIGINT) < 60 AS physician_lt60
    FROM stay_class
)
SELECT patient_id, visit_key, arrival_text, arrival_minute FROM anchor_minutes

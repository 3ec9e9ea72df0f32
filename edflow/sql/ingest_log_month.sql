-- States the parsing and stay rules in DuckDB SQL: deduplicated, parsed, normalized events with a readable log time.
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
)
SELECT * FROM events

-- Decoded raw lines: white-space runs to one space, then the four escape sequences in order.
SELECT record_id,
       replace(replace(replace(replace(
           regexp_replace(line, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
           '/nl/', '\n'), '@047@', '/'), '@059@', ';'), '@092@', '\') AS text
FROM raw_log

-- uses: register_load
SELECT regexp_replace(
    '  - ' || concat_ws(': ', project_code, project_name), '\r\n|[\n\v\f\r\x{85}\x{2028}\x{2029}]', ' ', 'g'
) AS line
FROM register_load

-- Every line of every landed file that is not blank, split into fields, with its file's header.
WITH files AS (
    SELECT file_path, arrived_at,
        string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS texts
    FROM landing_files
), lines AS (
    SELECT file_path, arrived_at, generate_subscripts(texts, 1) AS line_no,
        regexp_replace(unnest(texts), '\r$', '') AS line
    FROM files
), split AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"|[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE NOT regexp_full_match(line, '[[:space:]]*')
)
SELECT *, first(fields) OVER file AS header, row_number() OVER file = 1 AS is_header
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)

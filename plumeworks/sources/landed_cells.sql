-- One row per record and header name: the field's text, and its value under each type that it fits.
WITH cells AS (
    SELECT feed, file_path, line_number AS record_number, name,
           nullif(fields[list_position(names, name)], '') AS text, trim(text, ' ') AS bare
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM {{landed_lines}} WHERE line_number > 0)
)
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(bare AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_cast(bare AS DATE) END AS day,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(bare AS TIMESTAMP) AT TIME ZONE 'UTC' END AS instant
FROM cells

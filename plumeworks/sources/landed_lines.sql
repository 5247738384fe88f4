-- The non-blank lines of every FEED/*.csv file. Line 0 is the header, whose tidied names each line carries.
WITH files AS (
    SELECT file_path, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines
    FROM landing_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/]*\.csv')
), numbered AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_number FROM files
), split AS (
    SELECT file_path, line_number,
           list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                          lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields
    FROM numbered
)
SELECT *, split_part(file_path, '/', 1) AS feed,
       list_transform(first(fields) OVER (PARTITION BY file_path ORDER BY line_number),
                      lambda n: lower(trim(n, ' '))) AS names
FROM split

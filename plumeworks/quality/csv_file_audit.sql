WITH shapes AS (
    SELECT file_path, feed, names, array_to_string(names, ',') AS header, count(*) - 1 AS n_records,
           count(*) FILTER (len(fields) <> len(names)) AS n_ragged
    FROM {{landed_lines}}
    GROUP BY file_path, feed, names
), usual AS (
    SELECT feed, names AS usual_names FROM shapes GROUP BY feed, names, header
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, header) = 1
)
SELECT file_path,
       CASE WHEN header IS NULL THEN 'EMPTY' WHEN names = usual_names THEN 'USUAL'
            WHEN list_sort(names) = list_sort(usual_names) THEN 'REORDERED' ELSE 'DIFFERENT' END AS status,
       header, coalesce(n_records, 0) AS n_records, coalesce(n_ragged, 0) AS n_ragged,
       nullif(first(file_path) OVER (PARTITION BY split_part(file_path, '/', 1), content ORDER BY received_at, file_path),
              file_path) AS copy_of
FROM landing_files LEFT JOIN shapes USING (file_path) LEFT JOIN usual USING (feed)
WHERE regexp_full_match(file_path, '[^/]+/[^/]*\.csv')
UNION ALL
SELECT file_path, 'IGNORED', NULL, NULL, NULL, NULL
FROM landing_files
WHERE NOT regexp_full_match(file_path, '[^/]+/[^/]*\.csv')

WITH headers AS (
    SELECT feed, name, count(*) AS n_files
    FROM (SELECT feed, unnest(list_distinct(names)) AS name FROM {{landed_lines}} WHERE line_number = 0)
    WHERE name <> ''
    GROUP BY ALL
)
SELECT feed, name AS column_name,
       CASE count(text) WHEN 0 THEN 'string'
                        WHEN count(try_cast(whole AS INTEGER)) THEN 'int'
                        WHEN count(whole) THEN 'bigint'
                        WHEN count(number) THEN 'double'
                        WHEN count(day) THEN 'date'
                        WHEN count(day) + count(instant) THEN 'timestamp'
                        ELSE 'string' END AS inferred_type,
       n_files, count(text) AS n_values
FROM headers LEFT JOIN {{landed_cells}} USING (feed, name)
GROUP BY feed, name, n_files

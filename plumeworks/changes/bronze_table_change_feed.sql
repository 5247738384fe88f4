WITH found_1 AS (WITH deadline AS (SELECT TIMESTAMPTZ '2024-02-15 00:00:00+00') FROM {{reloaded_records}}),
found_2 AS (WITH deadline AS (SELECT TIMESTAMPTZ '2024-03-01 00:00:00+00') FROM {{reloaded_records}}),
found_3 AS (WITH deadline AS (SELECT TIMESTAMPTZ 'infinity') FROM {{reloaded_records}}),
table_1 AS (FROM found_1 WHERE is_sound),
table_2 AS (FROM found_2 WHERE is_sound UNION ALL FROM table_1 WHERE dataset IN (SELECT dataset FROM found_2 WHERE NOT is_sound)),
table_3 AS (FROM found_3 WHERE is_sound UNION ALL FROM table_2 WHERE dataset IN (SELECT dataset FROM found_3 WHERE NOT is_sound)),
changes AS (
    SELECT 1 AS commit_version, 'insert' AS change_type, * FROM table_1
    UNION ALL SELECT 2, 'insert', * FROM (FROM table_2 EXCEPT ALL FROM table_1)
    UNION ALL SELECT 2, 'delete', * FROM (FROM table_1 EXCEPT ALL FROM table_2)
    UNION ALL SELECT 3, 'insert', * FROM (FROM table_3 EXCEPT ALL FROM table_2)
    UNION ALL SELECT 3, 'delete', * FROM (FROM table_2 EXCEPT ALL FROM table_3)
)
SELECT dataset, * EXCLUDE (dataset, is_sound) FROM changes

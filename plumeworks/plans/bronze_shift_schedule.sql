SELECT * EXCLUDE (has_ids) FROM {{roster_records}} QUALIFY bool_and(has_ids) OVER ()

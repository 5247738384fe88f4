SELECT date_trunc('month', "timestamp") AS month, site_id,
       count(*) FILTER (raw.methane_level NOT IN (-999, 999.9)) AS n_measured,
       count(*) FILTER (raw.methane_level IN (-999, 999.9)) AS n_error_codes,
       count(methane_level) - count(raw.methane_level) AS n_filled,
       avg(raw.methane_level) FILTER (raw.methane_level NOT IN (-999, 999.9)) AS measured_level,
       avg(methane_level) AS reported_level,
       avg(raw.methane_level) - measured_level AS error_code_shift,
       reported_level - avg(raw.methane_level) AS fill_shift
FROM {{filled_readings}}
GROUP BY 1, 2

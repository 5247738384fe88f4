SELECT * FROM {{gold_monthly_site_emissions}}

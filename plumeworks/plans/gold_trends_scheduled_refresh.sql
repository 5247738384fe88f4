SELECT * FROM {{gold_asset_emissions_trends}}

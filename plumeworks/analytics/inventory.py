"""Site emissions inventory: gas masses derived from concentrations and flow rates."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import METHANE_ERROR_CODE, typed_readings
from plumeworks.functions.utc import hour_start, month_start
from plumeworks.operators.aggregates import Sum
from plumeworks.sources.feeds import READINGS

# Grams per mole. NOx is reported as nitrogen dioxide.
MOLAR_MASSES = {"methane": 16.043, "co2": 44.009, "nox": 46.006}
# Litres per mole at 15 degrees Celsius and 1 atm, the assumed reference conditions for flow rates.
MOLAR_VOLUME = 23.645
# 100-year global warming potential (GWP) of fossil methane, relative to CO2 (IPCC, 2021).
METHANE_WARMING_POTENTIAL = 29.8


def compute_monthly_masses(readings: DataFrame) -> DataFrame:
    """Compute kilograms of each gas and total CO2 equivalent per site and month.

    An asset counts as operating in every hour in which it sent a reading. If its readings span
    multiple sites, the hour is allocated among them by reading count. Hours are weighted equally
    regardless of sampling rate. Hours without a valid level and flow rate are imputed with the
    asset's mean for that site and month; `methane_measured_share` is the fraction of hours that
    needed no methane imputation. A gas that was never measured is null, not zero.

    Readings with a null asset id may come from an asset that is already counted. To avoid double
    counting, they are treated as one extra asset per site and reported separately as unattributed.
    """
    valid_predicates = {
        gas: f"{gas}_level >= 0 AND flow_rate >= 0" for gas in MOLAR_MASSES
    }
    valid_predicates["methane"] += f" AND methane_level != {METHANE_ERROR_CODE}D"
    rate_exprs = {
        gas: f"avg({gas}_level * flow_rate) FILTER (WHERE {valid_predicates[gas]})"
        for gas in valid_predicates
    }
    hourly_rates = (
        typed_readings(readings.filter(all_not_null("site_id", "timestamp")))
        .groupBy("site_id", "asset_id", *named(hour=hour_start("timestamp")))
        .agg(*named(n_readings="count(*)", **rate_exprs))
    )
    asset_hour_window = (
        "PARTITION BY asset_id, hour, if(asset_id IS NULL, site_id, NULL)"
    )
    mass_exprs = {
        gas: f"""(sum({gas} * share) + avg({gas}) * sum(if({gas} IS NULL, share, 0)))
                 * {molar_mass / MOLAR_VOLUME / 1e6}D"""
        for gas, molar_mass in MOLAR_MASSES.items()
    }
    asset_masses = (
        with_columns(
            hourly_rates,
            share=f"n_readings / sum(n_readings) OVER ({asset_hour_window})",
        )
        .groupBy(*named(month=month_start("hour")), "site_id", "asset_id")
        .agg(
            *named(
                hours="sum(share)",
                measured="sum(if(methane IS NULL, 0, share))",
                **mass_exprs,
            )
        )
    )
    co2e_expr = Sum("co2").combine("co2", f"{METHANE_WARMING_POTENTIAL}D * methane")

    def sum_sql(expr: str, predicate: str = "asset_id IS NOT NULL") -> str:
        return f"sum({expr}) FILTER (WHERE {predicate})"

    agg_exprs = named(
        asset_hours=f"coalesce({sum_sql('hours')}, 0)",
        methane_measured_share=f"{sum_sql('measured')} / {sum_sql('hours')}",
        **{f"{gas}_kg": sum_sql(gas) for gas in MOLAR_MASSES},
        co2e_kg=sum_sql(co2e_expr),
        unattributed_hours=f"coalesce({sum_sql('hours', 'asset_id IS NULL')}, 0)",
        unattributed_co2e_kg=sum_sql(co2e_expr, "asset_id IS NULL"),
    )
    return asset_masses.groupBy("month", "site_id").agg(*agg_exprs)


def site_greenhouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kilograms of methane, CO2 and NOx emitted per site and month."""
    return compute_monthly_masses(READINGS.read(spark, data_dir))

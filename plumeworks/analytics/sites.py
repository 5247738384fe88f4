"""Site-level methane emission intensity and weather correlation."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.analytics.fleet import HAS_LOAD, MEAN_LOAD
from plumeworks.functions.columns import named, all_not_null
from plumeworks.functions.readings import TOLERANCE
from plumeworks.functions.utc import midnight, utc_date
from plumeworks.operators.versions import latest_per_key
from plumeworks.plans.silver import read_cleaned_snapshot
from plumeworks.sources.feeds import PRODUCTION, READINGS, WEATHER

WEATHER_FACTORS = ("wind_speed", "air_temperature", "precipitation")


def compute_emission_intensity(
    cleaned_readings: DataFrame, production: DataFrame
) -> DataFrame:
    """Compute methane load per unit of gas produced by site and month, over days with both values.

    Daily volume comes from the latest production record; if it is invalid, the day is excluded.
    """
    daily_loads = (
        cleaned_readings.filter(
            f"{all_not_null('site_id', 'asset_id', 'timestamp')} AND {HAS_LOAD}"
        )
        .groupBy("site_id", *named(production_date=utc_date("timestamp")), "asset_id")
        .agg(*named(asset_load=MEAN_LOAD))
        .groupBy("site_id", "production_date")
        .agg(*named(site_load="sum(asset_load)"))
    )
    daily_volumes = latest_per_key(
        production, ["site_id", "production_date"], ["production_id"]
    )
    return (
        daily_loads.join(
            daily_volumes.filter("gas_volume >= 0"), ["site_id", "production_date"]
        )
        .groupBy(*named(month=midnight("trunc(production_date, 'month')")), "site_id")
        .agg(
            *named(
                n_days="count(*)",
                methane_load="sum(site_load)",
                gas_volume="sum(gas_volume)",
                intensity="try_divide(sum(site_load), sum(gas_volume))",
            )
        )
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Average weather reports into one row per site and `day`."""
    grouped = weather.groupBy("site_id", *named(day="weather_date"))
    return grouped.agg(
        *named(**{factor: f"avg({factor})" for factor in WEATHER_FACTORS})
    )


def compute_weather_correlation(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each weather factor's Pearson correlation with daily mean methane, per site."""
    daily_methane = (
        readings.filter(all_not_null("site_id", "timestamp", "methane_level"))
        .groupBy("site_id", *named(day=utc_date("timestamp")))
        .agg(*named(methane="avg(methane_level)"))
    )
    observations = (
        daily_methane.join(daily_weather(weather), ["site_id", "day"])
        .unpivot(["site_id", "methane"], list(WEATHER_FACTORS), "factor", "value")
        .filter("value IS NOT NULL")
    )
    # Computed manually because `corr` raises on a constant series in ANSI mode.
    pearson_expr = (
        "try_divide(covar_pop(methane, value), stddev_pop(methane) * stddev_pop(value))"
    )
    has_variance = (
        f"least(max(methane) - min(methane), max(value) - min(value)) > {TOLERANCE}"
    )
    return observations.groupBy("site_id", "factor").agg(
        *named(
            n_days="count(*)",
            correlation=f"if(count(*) >= 3 AND {has_variance}, {pearson_expr}, NULL)",
        )
    )


def site_emission_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly methane load per unit of gas produced."""
    cleaned_readings = read_cleaned_snapshot(spark, data_dir, status=False)
    return compute_emission_intensity(
        cleaned_readings, PRODUCTION.read(spark, data_dir)
    )


def weather_methane_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each site's daily methane with wind, temperature and precipitation."""
    return compute_weather_correlation(
        READINGS.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )

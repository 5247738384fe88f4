"""Time-based train/test split for the models."""

from datetime import date

TEST_FROM = date(2024, 3, 1)


def day_start_sql(day: date) -> str:
    """Return a SQL timestamp literal for the start of `day` in UTC."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"

"""The master calendar (date dimension): one row per day of the years covered by the sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayname,
    dayofyear,
    explode,
    lit,
    make_date,
    month,
    sequence,
    trunc,
    weekofyear,
    year,
)

from salesmart.functions import periods

DATE_COLUMN = "calendar_date"


def date_bounds(df: DataFrame, date: str) -> DataFrame:
    """Return one row with 1 January of the earliest year and 31 December of the latest, or nulls."""
    return df.agg(
        trunc(F.min(date), "year").alias("start_date"),
        make_date(year(F.max(date)), lit(12), lit(31)).alias("end_date"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Explode each row into one row per day from ``start_date`` to ``end_date``, inclusive."""
    days = explode(sequence("start_date", "end_date"))
    return bounds.withColumn(DATE_COLUMN, days).drop("start_date", "end_date")


def calendar_attributes(df: DataFrame, date: str = DATE_COLUMN) -> DataFrame:
    """Add the day, week, month and quarter attributes of the date."""
    return df.withColumns(
        {
            "day_number": dayofyear(date),
            "day_of_week": dayname(date),
            "weekend": periods.is_weekend(date),
            "week_number": weekofyear(date),
            "week_name": periods.week_name(date),
            "month_number": month(date),
            "month_name": periods.month_name(date),
            "quarter_label": periods.quarter_label(date),
            "quarter_name": periods.quarter_name(date),
        }
    )


def calendar_prior_periods(df: DataFrame, date: str = DATE_COLUMN) -> DataFrame:
    """Add labels for the prior week, month and quarter."""
    return df.withColumns(
        {
            "prior_week": periods.prior_week(date),
            "prior_month": periods.prior_month(date),
            "prior_quarter": periods.prior_quarter(date),
        }
    )


def calendar_corresponding_periods(df: DataFrame, date: str = DATE_COLUMN) -> DataFrame:
    """Add labels for the same week, month and quarter of the previous year."""
    return df.withColumns(
        {
            "corresponding_week": periods.week_name(date, years_back=1),
            "corresponding_month": periods.month_name(date, years_back=1),
            "corresponding_quarter": periods.quarter_name(date, years_back=1),
        }
    )


def add_calendar_columns(df: DataFrame, date: str = DATE_COLUMN) -> DataFrame:
    """Add all calendar columns. They are derived from the date alone, so no join is needed."""
    return (
        df.transform(calendar_attributes, date)
        .transform(calendar_prior_periods, date)
        .transform(calendar_corresponding_periods, date)
    )


def build_master_calendar(df: DataFrame, date: str = "order_date") -> DataFrame:
    """Build a contiguous calendar covering all years from the earliest to the latest date."""
    return add_calendar_columns(date_spine(date_bounds(df, date)))

"""Calendar period labels. A null date produces a null label.

Week labels combine the ISO week number with the calendar year, so 1 January 2021 falls in
``Week 53-2021``, and the week before week 1 is always week 52. Reports match these labels as strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    lit,
    monthname,
    quarter,
    weekday,
    weekofyear,
    when,
)


def _format_period_label(period: Column, year: Column) -> Column:
    return concat(period, lit("-"), year.cast("string"))


def _format_week_label(week_number: Column) -> Column:
    return concat(lit("Week "), week_number.cast("string"))


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date) >= 5


def quarter_label(date: Column | str) -> Column:
    """Return the quarter label, e.g. ``Q1``."""
    return concat(lit("Q"), quarter(date).cast("string"))


def week_name(date: Column | str, years_back: int = 0) -> Column:
    """Return the week and year label, e.g. ``Week 9-2020``."""
    return _format_period_label(
        _format_week_label(weekofyear(date)), F.year(date) - years_back
    )


def month_name(date: Column | str, years_back: int = 0) -> Column:
    """Return the month and year label, e.g. ``Feb-2020``."""
    return _format_period_label(monthname(date), F.year(date) - years_back)


def quarter_name(date: Column | str, years_back: int = 0) -> Column:
    """Return the quarter and year label, e.g. ``Q1-2020``."""
    return _format_period_label(quarter_label(date), F.year(date) - years_back)


def prior_week(date: Column | str) -> Column:
    """Return the label of the previous week."""
    week, year = weekofyear(date), F.year(date)
    prior_year_last_week = _format_period_label(_format_week_label(lit(52)), year - 1)
    return when(week == 1, prior_year_last_week).otherwise(
        _format_period_label(_format_week_label(week - 1), year)
    )


def prior_month(date: Column | str) -> Column:
    """Return the label of the previous month."""
    return month_name(add_months(date, -1))


def prior_quarter(date: Column | str) -> Column:
    """Return the label of the previous quarter."""
    return quarter_name(add_months(date, -3))

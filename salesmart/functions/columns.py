"""Small helpers for referencing, combining and aggregating columns."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5, struct, to_json, unhex

MONEY_TYPE = "decimal(19,4)"
GRAND_TOTAL_TYPE = "decimal(38,4)"


def quote_identifier(name: str) -> str:
    """Quote a Spark identifier. Names from file headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one of the conditions is true."""
    return functools.reduce(operator.or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return functools.reduce(operator.add, columns, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast the value to ``MONEY_TYPE``."""
    return column(value).cast(MONEY_TYPE)


def to_money_or_zero(value: Column | str) -> Column:
    """Cast the value to ``MONEY_TYPE``, replacing null with 0."""
    return to_money(coalesce(column(value), lit(0)))


def sum_money(value: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return to_money_or_zero(F.sum(value))


def sum_money_wide(value: Column | str) -> Column:
    """Aggregate function: like ``sum_money``, with enough precision for a whole-table total."""
    return coalesce(
        F.sum(column(value).cast(GRAND_TOTAL_TYPE)), lit(0).cast(GRAND_TOTAL_TYPE)
    )


def count_or_zero(value: Column | str) -> Column:
    """Replace a null count, such as one produced by an outer join, with 0."""
    return coalesce(column(value), lit(0)).cast("bigint")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of wide or nested values for use as a grouping or join key."""
    return unhex(md5(to_json(struct(*columns))))

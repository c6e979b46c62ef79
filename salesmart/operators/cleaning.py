"""Convert raw string columns to typed columns. Unspecified columns pass through unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from salesmart.functions import parsing
from salesmart.functions.columns import sum_columns, any_of, column
from salesmart.functions.parsing import MISSING_TOKENS, Parser


def land_as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, matching the tables loaded from files."""
    return df.select(*(column(name).cast("string").alias(name) for name in df.columns))


def normalize_missing(
    df: DataFrame,
    tokens: Sequence[str] = MISSING_TOKENS,
    *,
    missing_as: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Replace missing-value tokens in every string column with null or ``missing_as``.

    If ``count_as`` is set, add a column of that name with the number of values replaced per row.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    is_missing = {name: parsing.is_missing(name, tokens) for name in string_columns}
    expressions = {
        name: when(is_missing[name], missing_as).otherwise(column(name))
        for name in string_columns
    }
    if count_as:
        expressions[count_as] = sum_columns(
            flag.cast("int") for flag in is_missing.values()
        )
    return df.withColumns(expressions)


def retype_columns(
    df: DataFrame, types: Mapping[str, Parser | str], *, strict: bool = False
) -> DataFrame:
    """Convert each column in ``types`` by applying a parser or casting to a SQL type.

    A value that cannot be converted becomes null, or fails the job if ``strict``.
    """

    def convert_column(name: str, parser_or_type: Parser | str):
        parser = (
            (lambda col: column(col).try_cast(parser_or_type))
            if isinstance(parser_or_type, str)
            else parser_or_type
        )
        return parsing.parse_or_fail(name, parser) if strict else parser(name)

    return df.withColumns(
        {
            name: convert_column(name, parser_or_type)
            for name, parser_or_type in types.items()
        }
    )


def parse_verbose_date(df: DataFrame, *columns: str, strict: bool = False) -> DataFrame:
    """Convert columns of dates like ``Tuesday, March 5, 2019``."""
    return retype_columns(df, dict.fromkeys(columns, parsing.long_date), strict=strict)


def clean_currency(df: DataFrame, *columns: str, strict: bool = False) -> DataFrame:
    """Parse columns of currency amounts like ``-$1,234.50``, preserving the sign."""
    return retype_columns(df, dict.fromkeys(columns, parsing.amount), strict=strict)


def extract_numeric(df: DataFrame, *columns: str, strict: bool = False) -> DataFrame:
    """Parse columns of costs like ``USD 1,200.50``, keeping only digits and decimal points."""
    return retype_columns(df, dict.fromkeys(columns, parsing.bare_cost), strict=strict)


def find_conversion_failures(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Count the values that would fail a strict conversion, by ``column_name`` and ``raw_value``."""
    failures = [
        when(parsing.is_unparseable(name, parser), column(name)).alias(name)
        for name, parser in parsers.items()
    ]
    return (
        df.select(*failures)
        .unpivot([], None, "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each missing column as nulls of the given SQL type. Existing columns are unchanged."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = {
        name: dtype
        for name, dtype in types.items()
        if name.lower() not in existing_columns
    }
    return df.select(
        "*",
        *(lit(None).cast(dtype).alias(name) for name, dtype in missing_columns.items()),
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a per-column default, preserving each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(column(name), lit(default).cast(types[name]))
            for name, default in defaults.items()
        }
    )


def filter_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.where(any_of(column(name).isNull() for name in columns))


def conform_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename and reorder the columns of a table loaded from a file to match the model schema.

    ``headers`` maps each model column to its expected file header. Columns are matched by either
    name. Unmatched model columns take the unrecognized source columns in order, or are null if none
    remain. Any extra source columns are appended under their original names.
    """
    columns_by_lower_name = {name.lower(): name for name in df.columns}
    matches = {
        name: columns_by_lower_name.get(name)
        or columns_by_lower_name.get(headers[name].lower())
        for name in headers
    }
    unmatched_columns = iter(
        name for name in df.columns if name not in matches.values()
    )
    source_columns = {
        name: source or next(unmatched_columns, None)
        for name, source in matches.items()
    }
    null_string = lit(None).cast("string")
    return df.select(
        *(
            (column(source) if source else null_string).alias(name)
            for name, source in source_columns.items()
        ),
        *map(column, unmatched_columns),
    )

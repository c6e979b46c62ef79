"""Parse, key and validate order lines for the sales fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat_ws, count, lit, when

from salesmart.functions.columns import any_of, column, to_money, sum_money
from salesmart.functions.parsing import amount, is_unparseable, long_date, whole_number
from salesmart.model import MasterTable
from salesmart.operators.cleaning import retype_columns
from salesmart.operators.integrity import aggregate_key_usage, filter_orphan_keys
from salesmart.operators.joins import flag_key_in, lookup
from salesmart.operators.rows import repeat_rows
from salesmart.operators.sieve import flag_candidates
from salesmart.runtime import materialize

# Parsers for the columns that the fact table stores as dates and numbers.
COLUMN_PARSERS = {
    "order_date": long_date,
    "quantity": whole_number,
    "unit_price": amount,
    "sales_amount": amount,
    "cost_amount": amount,
}
# The employee key stays a string, but the order summary must be able to parse it as an integer.
VALIDATED_COLUMN_PARSERS = {**COLUMN_PARSERS, "employee_key": whole_number}


def line_key(order_number: Column | str, product_key: Column | str) -> Column:
    """Build the composite key ``<order_number>.<product_key>``, treating nulls as empty strings."""
    return concat_ws("", order_number, lit("."), product_key)


def add_composite_key(sales: DataFrame) -> DataFrame:
    """Derive ``sales_order_key`` as the first column, replacing any existing one."""
    key = line_key("sales_order_number", "product_key")
    return sales.drop("sales_order_key").select(key.alias("sales_order_key"), "*")


def line_margin(sales: DataFrame) -> DataFrame:
    """Add ``margin`` (sales minus cost) to typed lines. It is null if either amount is null."""
    return sales.withColumn(
        "margin", to_money(col("sales_amount") - col("cost_amount"))
    )


def parse_sales(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse raw sales into typed lines with a composite key and margin. No rows are dropped."""
    return line_margin(
        retype_columns(add_composite_key(raw), COLUMN_PARSERS, strict=strict)
    )


def row_level_reject_reason() -> Column:
    """Return the reject reason from row-level checks on a raw line, or null if it passes."""
    has_parse_error = any_of(
        is_unparseable(name, parser)
        for name, parser in VALIDATED_COLUMN_PARSERS.items()
    )
    missing_order_number = col("sales_order_number").isNull()
    return when(missing_order_number, "missing_order_number").when(
        has_parse_error, "unreadable_value"
    )


def _find_suspect_keys(
    lines: DataFrame, masters: Mapping[MasterTable, DataFrame]
) -> list[DataFrame]:
    """Return the duplicate line keys, followed by the orphan foreign keys for each master table."""
    parents = {master.key: table for master, table in masters.items()}
    key_cols = ["sales_order_key", *parents]
    key_usage = aggregate_key_usage(lines, key_cols).where(
        "key_column != 'sales_order_key' OR row_count > 1"
    )
    suspect_keys = materialize(
        filter_orphan_keys(key_usage, parents) if parents else key_usage, "suspect-keys"
    )
    return [
        suspect_keys.where(col("key_column") == name).select(
            col("key_value").alias(name)
        )
        for name in key_cols
    ]


def _summarize_key_violations(
    distinct_lines: DataFrame, masters: Mapping[MasterTable, DataFrame], key: list[str]
) -> DataFrame:
    """Count distinct lines per key (``_variants``) and flag keys with orphans (``_orphaned``)."""
    line_keys = distinct_lines.select(*key, *(m.key for m in masters))
    for master, table in masters.items():
        line_keys = flag_key_in(line_keys, table, master.key, f"_has_{master.key}")
    is_orphaned = any_of(
        col(m.key).isNotNull() & ~col(f"_has_{m.key}") for m in masters
    )
    return line_keys.groupBy(*key).agg(
        count("*").alias("_variants"), bool_or(is_orphaned).alias("_orphaned")
    )


def validate_lines(
    raw: DataFrame, masters: Mapping[MasterTable, DataFrame], within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate raw lines, adding a ``copies`` count and a reject ``reason`` (null if valid).

    In order of precedence, the reasons are ``missing_order_number``, ``unreadable_value``,
    ``duplicate_key`` (a different line has the same key) and ``unknown_parent``. Keys only have to
    be unique within each group of the ``within`` columns, such as one batch.

    A first pass scans only the key columns to find duplicate and orphan keys. Bloom filters on
    those keys then flag candidate lines without a shuffle. Only the candidates and the lines that
    fail row-level checks are shuffled and compared in full.
    """
    key = [*within, "sales_order_key"]
    columns = [column(name) for name in raw.columns]
    lines = add_composite_key(raw)
    flagged = flag_candidates(lines, _find_suspect_keys(lines, masters), "_suspect")
    flagged = flagged.drop("sales_order_key").withColumn(
        "_fault", row_level_reject_reason()
    )
    flagged = materialize(flagged, "sifted-lines")
    needs_full_check = col("_suspect") | col("_fault").isNotNull()

    distinct_lines = (
        add_composite_key(flagged.where(needs_full_check))
        .groupBy("sales_order_key", *columns, "_fault")
        .agg(count("*").alias("copies"))
    )
    distinct_lines = materialize(distinct_lines, "marked-lines")
    key_violations = _summarize_key_violations(distinct_lines, masters, key)
    reason = coalesce(
        "_fault",
        when(col("_variants") > 1, "duplicate_key"),
        when(col("_orphaned"), "unknown_parent"),
    )
    checked = lookup(distinct_lines, key_violations, key).select(
        *columns, "copies", reason.alias("reason")
    )
    clean = flagged.where(~needs_full_check).select(*columns, lit(1).alias("copies"))
    return clean.unionByName(checked, allowMissingColumns=True)


def reject_existing_keys(
    validated: DataFrame, fact: DataFrame, batch_col: str
) -> DataFrame:
    """Reject lines that would overwrite an existing line, with reason ``key_already_stored``.

    A key already exists if it is in the fact table or was accepted in an earlier batch, as
    ordered by ``batch_col``.
    """
    key = "sales_order_key"
    lines = add_composite_key(validated)
    first_batch_per_new_key = (
        lines.where(col("reason").isNull())
        .groupBy(key)
        .agg(F.min(batch_col).alias("_first"))
        .join(fact.select(key), key, "left_anti")
    )
    conflict_reason = when(
        ~col("_first").eqNullSafe(col(batch_col)), "key_already_stored"
    )
    return (
        lookup(lines, first_batch_per_new_key, key)
        .withColumn("reason", coalesce("reason", conflict_reason))
        .drop(key, "_first")
    )


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return one typed fact row for each validated line that has no reject reason."""
    return parse_sales(validated.where(col("reason").isNull()).drop("copies", "reason"))


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return rejected raw lines unchanged, with their reason; extra copies get ``repeated_row``."""
    duplicates = validated.where(col("copies") > 1).withColumns(
        {"copies": col("copies") - 1, "reason": lit("repeated_row")}
    )
    rejected = validated.where(col("reason").isNotNull()).drop("copies")
    return rejected.unionByName(repeat_rows(duplicates, "copies"))


def reconcile_lines(validated: DataFrame) -> DataFrame:
    """Count raw lines and sum parseable sales by month and ``outcome`` (accepted or a reason)."""
    first_copy = "coalesce(reason, 'accepted'), 1L"
    extra_copies = "'repeated_row', copies - 1"
    outcomes_expr = f"stack(2, {first_copy}, {extra_copies}) AS (outcome, n)"
    return (
        parse_sales(validated)
        .selectExpr(
            "trunc(order_date, 'month') AS sales_month", "sales_amount", outcomes_expr
        )
        .where("n > 0")
        .groupBy("sales_month", "outcome")
        .agg(
            F.sum("n").alias("line_count"),
            sum_money(col("n") * col("sales_amount")).alias("total_sales"),
        )
    )

"""Reassemble multiline records, in which a quoted field contains a line break.

Whether a line starts inside quotes depends on all preceding lines, so Spark's built-in reader
processes such a file in a single task. However, each line either preserves the quote state, flips
it, or resets it to a fixed value. The state can therefore be derived from the last reset and a
running count of flips, both of which can be computed in parallel over slices of the file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from salesmart.functions.fields import has_unclosed_quote
from salesmart.operators.ordering import Ordering


def merge_multiline_records(
    lines_df: DataFrame, file_columns: Sequence[str], delimiter: str
) -> DataFrame:
    """Merge each ``line`` with its continuation lines, keeping its split and ``line_id``."""
    position_columns = ["split_start", "line_id"]
    ordering = Ordering(file_columns, position_columns)
    # Flag whether each line ends inside quotes, for both possible starting states.
    flagged_df = lines_df.withColumns(
        {
            "from_outside": has_unclosed_quote("line", delimiter).cast("int"),
            "from_inside": has_unclosed_quote(concat(lit('"'), "line"), delimiter).cast(
                "int"
            ),
        }
    )
    flip = expr("int(from_outside > from_inside)")
    flip_counts_df = ordering.running_sums(ordering.slice(flagged_df), {"flips": flip})
    # A line with the same end state in both cases is a reset; its anchor cancels earlier flips.
    anchored_df = flip_counts_df.withColumn(
        "anchor", expr("if(from_outside = from_inside, from_inside + flips, NULL)")
    )
    starts_in_quotes = (coalesce("last_anchor", lit(0)) + col("flips") - flip) % 2
    last_anchor_df = ordering.previous(anchored_df, "anchor", "last_anchor")
    return (
        ordering.running_sums(last_anchor_df, {"record": 1 - starts_in_quotes})
        .groupBy(*file_columns, "record")
        .agg(sort_array(collect_list(struct(*position_columns, "line"))).alias("parts"))
        .select(
            *file_columns,
            *(col("parts")[0][name].alias(name) for name in position_columns),
            array_join("parts.line", "\n").alias("line"),
        )
    )

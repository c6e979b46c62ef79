"""Read delimited text files, each with its own header, in a single distributed scan.

Spark's CSV reader applies one schema to all files and cannot distinguish too many fields from too
few, so files are read as text lines and parsed with a column expression. This also lets Spark
split a large file across as many tasks as it needs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bool_and,
    col,
    count,
    first,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    struct,
    substring_index,
    trim,
    url_decode,
    when,
)

from salesmart.functions.fields import count_fields, split_fields
from salesmart.operators.cleaning import normalize_missing
from salesmart.operators.joins import lookup
from salesmart.operators.rows import union_by_name
from salesmart.runtime import materialize
from salesmart.sources.folders import literal
from salesmart.sources.records import merge_multiline_records

CSV_SUFFIX = ".csv"
MALFORMED_LINE_MESSAGE = "Malformed line detected."

FILE_KEY_COLUMNS = ["folder", "file_name"]


def _extract_path_segment(position_from_end: int) -> Column:
    encoded = substring_index(
        substring_index("_metadata.file_path", "/", -position_from_end), "/", 1
    )
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text source with its file and split offset."""
    return text_df.select(
        _extract_path_segment(2).alias("folder"),
        _extract_path_segment(1).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as text lines and apply ``with_file_metadata``."""
    return with_file_metadata(
        spark.read.text([literal(path) for path in paths], lineSep="\n")
    )


def make_unique_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, naming empty fields by position and suffixing duplicates."""
    names = {}
    for position, field in enumerate(header):
        base_name = name = field or f"Unnamed: {position}"
        suffix = 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names[name.lower()] = name
    return list(names.values())


@dataclass(frozen=True)
class DelimitedFiles:
    """Scan result: ``lines`` with line IDs, and one row in ``files`` per file that has a header.

    The first non-blank line of a file is its header. A line with more fields than that header is
    malformed (a defect); one with fewer is padded with nulls.
    """

    lines: DataFrame
    files: DataFrame
    delimiter: str

    @classmethod
    def scan(
        cls, lines_df: DataFrame, delimiter: str, multiline: bool = False
    ) -> "DelimitedFiles":
        """Add line IDs and field counts to ``read_lines`` output, and compute per-file stats.

        ``multiline`` allows quoted line breaks. Text has no row numbers and generated IDs depend on
        partitioning, so the lines are materialized to give all later steps the same header lines.
        """
        numbered_df = lines_df.withColumn("line_id", monotonically_increasing_id())
        if multiline:
            numbered_df = merge_multiline_records(
                numbered_df, FILE_KEY_COLUMNS, delimiter
            )
        line = col("line")
        without_last_char = left(line, length(line) - 1)
        without_trailing_cr = when(line.endswith("\r"), without_last_char).otherwise(
            line
        )
        counted_df = (
            numbered_df.withColumn("line", without_trailing_cr)
            .where(trim(line) != "")
            .withColumn(
                "field_count", when(is_valid_utf8(line), count_fields(line, delimiter))
            )
        )
        materialized_df = materialize(counted_df, "lines", partition_by=["file_name"])
        return cls(
            materialized_df,
            materialize(_compute_file_stats(materialized_df), "files"),
            delimiter,
        )

    @classmethod
    def together(cls, scans: Sequence["DelimitedFiles"]) -> "DelimitedFiles":
        """Union scans of different files. ``line_id`` is only unique within a file."""
        lines_df = union_by_name(scan.lines for scan in scans)
        files_df = union_by_name(scan.files for scan in scans)
        return cls(lines_df, files_df, scans[0].delimiter)

    def where(self, condition: Column) -> "DelimitedFiles":
        """Filter files by a condition on ``folder`` and ``file_name``."""
        return DelimitedFiles(
            self.lines.where(condition), self.files.where(condition), self.delimiter
        )

    def first_headers(self) -> dict[str, list[str]]:
        """Map each file name to the column names from its first header in folder order."""
        by_file_name = self.files.where("readable").groupBy("file_name")
        first_header_key = F.min(struct(*FILE_KEY_COLUMNS, "header_id"))
        header_keys = {
            tuple(key) for _, key in by_file_name.agg(first_header_key).collect()
        }
        # Filter on literal IDs so that predicate pushdown skips Parquet pages without a header.
        headers_df = self.lines.where(
            col("line_id").isin([key[-1] for key in header_keys])
        )
        candidates = headers_df.select(
            *FILE_KEY_COLUMNS, "line_id", split_fields("line", self.delimiter)
        ).collect()
        return {
            row.file_name: make_unique_column_names(row[-1])
            for row in candidates
            if row[:-1] in header_keys
        }

    def header_drift(self) -> DataFrame:
        """Return each position where a file's header differs from its table's first header.

        Files are appended by position, so mismatched columns are still loaded. ``drift`` is
        ``missing``, ``moved`` (from another position), ``extra`` or ``renamed``.
        """
        header_keys_df = self.files.where("readable").select(
            *FILE_KEY_COLUMNS, col("header_id").alias("line_id")
        )
        headers_df = self.lines.join(
            header_keys_df, header_keys_df.columns, "left_semi"
        ).select(*FILE_KEY_COLUMNS, split_fields("line", self.delimiter).alias("found"))
        headers_df = materialize(headers_df, "headers")
        first_headers_df = headers_df.groupBy("file_name").agg(
            min_by("found", "folder").alias("expected")
        )
        expected = col("names.expected")
        found = col("names.found")
        drift = (
            when(found.isNull(), "missing")
            .when(array_contains("expected", found), "moved")
            .when(expected.isNull(), "extra")
            .otherwise("renamed")
        )
        return (
            lookup(headers_df, first_headers_df, "file_name")
            .select(
                "*", posexplode(arrays_zip("expected", "found")).alias("at", "names")
            )
            .where(~expected.eqNullSafe(found))
            .select(
                *FILE_KEY_COLUMNS,
                (col("at") + 1).alias("column_position"),
                expected.alias("expected_name"),
                found.alias("found_name"),
                drift.alias("drift"),
            )
        )

    def rows(self, columns: Sequence[str], *metadata_columns: str) -> DataFrame:
        """Parse valid lines into string columns by position, with missing-value tokens as null.

        Files whose header is wider than ``columns`` are skipped. ``metadata_columns`` selects which
        of ``folder`` and ``file_name`` to append.
        """
        valid_df = self._data_lines().where(
            (col("field_count") <= col("width")) & (col("width") <= len(columns))
        )
        # Wrap the file metadata in a struct so a folder named "NA" is not normalized to null.
        fields_df = valid_df.select(
            split_fields("line", self.delimiter).alias("fields"),
            struct(*FILE_KEY_COLUMNS),
        )
        parsed_df = fields_df.toDF("fields", "origin").select(
            *(get("fields", i).alias(f"field_{i}") for i in range(len(columns))),
            "origin",
        )
        cleaned_df = normalize_missing(parsed_df).select(
            "*", *(f"origin.{name}" for name in metadata_columns)
        )
        return cleaned_df.drop("origin").toDF(*columns, *metadata_columns)

    def defects(self, after_id: int = 0) -> DataFrame:
        """Return lines with too many fields as defects log rows, with ``folder`` appended.

        IDs continue from ``after_id`` in folder, file and line order; ``line_number`` is the
        defect's ordinal within its file. Lines are ranked within each split, so the global window
        that computes the offsets only processes one count per split.
        """
        split_keys = [*FILE_KEY_COLUMNS, "split_start"]
        malformed_df = self._data_lines().where(col("field_count") > col("width"))

        def count_preceding(*partition_columns: str) -> Column:
            window = Window.partitionBy(*partition_columns).orderBy(*split_keys)
            return F.sum("count").over(window) - col("count")

        offsets_df = (
            malformed_df.groupBy(*split_keys)
            .count()
            .select(
                *split_keys,
                count_preceding().alias("in_log"),
                count_preceding(*FILE_KEY_COLUMNS).alias("in_file"),
            )
        )
        rank = row_number().over(Window.partitionBy(*split_keys).orderBy("line_id"))
        return (
            malformed_df.withColumn("rank", rank)
            .join(offsets_df, split_keys)
            .select(
                (after_id + col("in_log") + col("rank")).alias("id"),
                table_name_from_file("file_name").alias("table_name"),
                (col("in_file") + col("rank")).cast("int").alias("line_number"),
                col("line").alias("contents"),
                lit(MALFORMED_LINE_MESSAGE).alias("error_message"),
                "folder",
            )
        )

    def _data_lines(self) -> DataFrame:
        headers_df = self.files.where("readable").select(
            *FILE_KEY_COLUMNS, "header_id", "width"
        )
        return lookup(self.lines, headers_df, FILE_KEY_COLUMNS, "inner").where(
            "line_id != header_id"
        )


def table_name_from_file(file_name_column: str) -> Column:
    """Derive the table name from a file name by stripping the extension."""
    return regexp_replace(file_name_column, r"\.[^.]*\z", "")


def _compute_file_stats(lines_df: DataFrame) -> DataFrame:
    """Compute each file's header ID, ``width``, valid and defect row counts, and UTF-8 validity."""
    line_counts_df = lines_df.groupBy(
        *FILE_KEY_COLUMNS, "split_start", "field_count"
    ).agg(count("*").alias("lines"), F.min("line_id").alias("first_id"))
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy(
        "split_start", "first_id"
    )
    is_malformed = col("field_count") > col("width")
    return (
        line_counts_df.withColumns(
            {
                "header_id": first("first_id").over(file_window),
                "width": first("field_count").over(file_window),
            }
        )
        .groupBy(*FILE_KEY_COLUMNS, "header_id", "width")
        .agg(
            (F.sum(when(~is_malformed, col("lines"))) - 1).alias("good_rows"),
            F.sum(when(is_malformed, col("lines")).otherwise(0)).alias("defect_rows"),
            bool_and(col("field_count").isNotNull()).alias("readable"),
        )
    )


def quarantine_malformed(
    spark: SparkSession,
    paths: Sequence[str],
    delimiter: str,
    columns: Sequence[str] | None = None,
    multiline: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read one table's files and return its valid rows and its defects.

    If ``columns`` is omitted, column names come from the first file's header.
    """
    scanned = DelimitedFiles.scan(read_lines(spark, paths), delimiter, multiline)
    if columns is None:
        _, columns = min(scanned.first_headers().items(), default=(None, []))
    return scanned.rows(columns), scanned.defects()


def scan_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    delimiter: str,
    columns: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Return only the valid rows from ``quarantine_malformed``."""
    return quarantine_malformed(spark, paths, delimiter, columns, multiline)[0]

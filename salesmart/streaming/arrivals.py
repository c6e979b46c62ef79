"""Streaming ingestion jobs for new sales files and resellers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salesmart.geo.geocoding import select_best_entries, fill_coordinates
from salesmart.runtime import materialize
from salesmart.sources.delimited import DelimitedFiles, read_lines, with_file_metadata
from salesmart.sources.folders import has_wildcard_names, literal
from salesmart.sources.landing import SALES_FILE_NAME, land_sales
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.running import build_file_stream_reader, for_each_batch
from salesmart.streaming.tables import deduplicate_new_rows

LOCATED_RESELLERS_TABLE = "LocatedResellers"


def load_arriving_sales(
    root: str, warehouse: Warehouse, delimiter: str
) -> DataStreamWriter:
    """Ingest the sales file of each new delivery folder under ``root`` exactly once.

    Files must appear atomically, for example by being renamed into place.
    """
    spark = warehouse.spark
    text_stream = build_file_stream_reader(spark, "value string").text(
        f"{literal(root)}/*/{SALES_FILE_NAME}",
        lineSep="\n",
        pathGlobFilter=SALES_FILE_NAME,
    )

    def process_batch(lines_df: DataFrame, label: str) -> None:
        if has_wildcard_names(spark, root):
            # The batch may contain duplicate files, so re-read them by path. The number of files
            # per batch is bounded, so the collect is safe.
            folder_rows = lines_df.select("folder").distinct().collect()
            lines_df = read_lines(
                spark, [f"{root}/{name}/{SALES_FILE_NAME}" for (name,) in folder_rows]
            )
        land_sales(warehouse, DelimitedFiles.scan(lines_df, delimiter), label)

    return for_each_batch(
        with_file_metadata(text_stream), warehouse, "sales_files", process_batch
    )


def geocode_reseller_stream(
    resellers: DataFrame, warehouse: Warehouse, gazetteer: DataFrame
) -> DataStreamWriter:
    """Deduplicate and append incoming resellers, filling missing coordinates from the gazetteer."""
    located_table = warehouse[LOCATED_RESELLERS_TABLE]
    entries_df = materialize(select_best_entries(gazetteer), "entries")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_resellers_df = deduplicate_new_rows(batch_df, "reseller_key", located_table)
        located_table.append(fill_coordinates(new_resellers_df, entries_df), label)

    return for_each_batch(resellers, warehouse, "resellers", process_batch)

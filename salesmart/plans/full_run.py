"""End-to-end warehouse pipeline: ingest delimited files, model the tables and export them."""

import functools
import hashlib
import re
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from salesmart.functions.columns import to_money
from salesmart.geo.enrichment import (
    GeoReferenceTables,
    enrich_resellers,
    with_geo_columns,
)
from salesmart.model import HEADERS, MASTER_TABLES, FILE_STEMS, file_header
from salesmart.operators import integrity
from salesmart.operators.calendar import build_master_calendar
from salesmart.operators.cleaning import conform_columns
from salesmart.operators.rows import union_by_name
from salesmart.operators.targets import compute_target_attainment, parse_targets
from salesmart.plans import stages
from salesmart.runtime import run_concurrently, parquet_codec, scratch_scope
from salesmart.sources import catalog, landing
from salesmart.sources.exports import GZIP, export_tables, read_export
from salesmart.sources.folders import list_names
from salesmart.sources.warehouse import Warehouse

TABLES = (
    *FILE_STEMS.values(),
    "SalesQuarantine",
    "SalesOrders",
    "Calendar",
    "CostBreaks",
    landing.DEFECTS_TABLE,
)
STAGES = ("import", "model", "export")
# Each sales line is written five times between ingestion and export, so favor compression ratio.
PARQUET_CODEC = "zstd"


@dataclass
class WarehouseRun:
    """A pipeline run over the files in ``input_dir``, or its subfolders if ``deliveries`` is set.

    Writes ``landing/RUN`` (raw string tables and import reports), ``warehouse`` (modelled tables)
    and ``export`` under ``output_dir``. The run ID is derived from the input files and options and
    is used to label commits, so a restart skips completed writes and changed files start a new run.

    Reseller enrichment is skipped if ``maps`` is not provided. ``file_headers`` exports the
    modelled columns with names in the style of the source file headers. JSON and CSV exports are
    gzipped unless ``compression`` is ``none``.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    delimiter: str = "\t"
    schema: str = catalog.DEFAULT_SCHEMA
    _: KW_ONLY
    maps: GeoReferenceTables | None = None
    strict: bool = False
    deliveries: bool = False
    multiline: bool = False
    file_headers: bool = False
    compression: str = GZIP

    def __post_init__(self):
        list_files = landing.delivered_files if self.deliveries else landing.files_in
        self.files = list_files(self.spark, self.input_dir)
        self.run_id = self._name_run()
        self.landed = Warehouse(self.spark, f"{self.output_dir}/landing/{self.run_id}")
        self.warehouse = Warehouse(self.spark, f"{self.output_dir}/warehouse")
        self.export_dir = f"{self.output_dir}/export"

    def run(self, last_stage: str = STAGES[-1]) -> DataFrame | None:
        """Run the stages through ``last_stage``. The export stage returns a per-table summary."""
        steps = (self._import_files, self._model_tables, self._export)
        for step in steps[: STAGES.index(last_stage) + 1]:
            with scratch_scope(self.spark), parquet_codec(PARQUET_CODEC):
                result = step()
        return result

    def _name_run(self) -> str:
        """Return the latest run ID if its files and options match, otherwise the next run ID."""
        settings = (self.files, self.delimiter, self.strict, self.multiline)
        fingerprint = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
        names = list_names(self.spark, f"{self.output_dir}/landing")
        latest_id = max(
            (name for name in names if re.fullmatch(r"\d+\.\w+", name)), default="0."
        )
        run_number, latest_fingerprint = latest_id.split(".")
        if latest_fingerprint == fingerprint:
            return latest_id
        return f"{int(run_number) + 1:06d}.{fingerprint}"

    def _import_files(self) -> None:
        report_table = self.landed["ImportReport"]
        if not report_table.has(self.run_id):
            report_df = landing.import_files(
                self.landed, self.files, self.delimiter, self.run_id, self.multiline
            )
            missing = [
                stem for stem in FILE_STEMS.values() if not self.landed[stem].exists()
            ]
            if missing:
                raise FileNotFoundError(
                    f"No readable file with a header for {', '.join(missing)}"
                )
            report_table.replace(report_df, self.run_id)

        masters = {master: self._landed_table(master.table) for master in MASTER_TABLES}
        violations = stages.find_master_key_violations(masters, allow_copies=False)
        violations = self.landed["MasterKeyViolations"].create_if_absent(violations)
        if self.strict:
            integrity.require_no_violations(
                violations, "A master table has no valid primary key"
            )

    def _landed_table(self, name: str) -> DataFrame:
        return conform_columns(self.landed[FILE_STEMS[name]].read(), HEADERS[name])

    def _landed_master(self, name: str) -> DataFrame:
        (master,) = (master for master in MASTER_TABLES if master.name == name)
        return integrity.deduplicate_by_key(
            self._landed_table(master.table), master.key
        )

    def _store(
        self, name: str, build: Callable[[], DataFrame], label: str | None = None
    ) -> None:
        table = self.warehouse[name]
        label = label or self.run_id
        if not table.has(label):
            table.replace(build(), label)

    def _versions(self, *names: str) -> str:
        """Return a commit label for derived data that changes whenever any given table changes."""
        return ".".join(
            str(self.warehouse[name].commits()[-1].number) for name in names
        )

    def _stored(self, *names: str) -> bool:
        return all(self.warehouse[name].has(self.run_id) for name in names)

    def _model_tables(self) -> None:
        """Write the master tables, then build their downstream tables concurrently."""
        builders = {
            "Region": lambda: self._landed_master("Region"),
            "Salesperson": lambda: self._landed_master("Salesperson"),
            "Reseller": lambda: with_geo_columns(self._landed_master("Reseller")),
            "SalespersonRegion": lambda: self._landed_table("salesperson_territories"),
            landing.DEFECTS_TABLE: self.landed[landing.DEFECTS_TABLE].read,
        }
        writers = (
            functools.partial(self._store, name, build)
            for name, build in builders.items()
        )
        run_concurrently(self.spark, self._model_products, *writers)
        run_concurrently(self.spark, self._model_sales, self._enrich_resellers)

    def _model_sales(self) -> None:
        if not self._stored("Sales", "SalesQuarantine", "SalesOrders"):
            raw_sales = self._landed_table("reseller_sales")
            masters = {
                m: self.warehouse[m.name].written_as(self.run_id) for m in MASTER_TABLES
            }
            stages.write_sales_fact(
                self.warehouse,
                raw_sales,
                masters,
                strict=self.strict,
                label=self.run_id,
            )

        def build_attainment() -> DataFrame:
            targets = parse_targets(
                self._landed_table("sales_targets"), strict=self.strict
            )
            orders, salespeople = (
                self.warehouse[t].read() for t in ("SalesOrders", "Salesperson")
            )
            return compute_target_attainment(targets, orders, salespeople)

        def build_calendar() -> DataFrame:
            return build_master_calendar(self.warehouse["Sales"].read())

        # Rebuild both tables if deliveries or changes updated SalesOrders since the last attempt.
        orders_version = self._versions("SalesOrders")
        run_concurrently(
            self.spark,
            lambda: self._store("Targets", build_attainment, orders_version),
            lambda: self._store("Calendar", build_calendar, orders_version),
        )

    def _model_products(self) -> None:
        if not self._stored("Product", "CostBreaks"):
            stages.write_cost_bands(
                self.warehouse, self._landed_master("Product"), self.run_id
            )

    def _enrich_resellers(self) -> None:
        if self.maps:
            enrich_resellers(self.warehouse["Reseller"], self.maps, self.run_id)

    def _export(self) -> DataFrame:
        """Publish and export the tables, and return the export summary.

        The summary commit is labelled with the exported table versions and marks the stage complete.
        """
        catalog.publish_tables(self.warehouse, self.schema, TABLES)
        summary_table = self.landed["ExportSummary"]
        export_state = (
            f"{self._versions(*TABLES)}.{self.file_headers:d}.{self.compression}"
        )
        previous_states = [
            commit.label.split("_")[0] for commit in summary_table.commits()
        ]
        if previous_states[-1:] != [export_state]:
            tables = {
                name: catalog.scan_table(self.spark, self.schema, name)
                for name in TABLES
            }
            export_dfs = {
                name: self._as_exported(name, df) for name, df in tables.items()
            }
            export_tables(
                self.spark,
                export_dfs,
                self.export_dir,
                self.delimiter,
                self.compression,
            )
            summary_df = union_by_name(
                self._summarize(name, df) for name, df in tables.items()
            )
            summary_table.replace(summary_df, f"{export_state}_{len(previous_states)}")
        return summary_table.read()

    def _as_exported(self, name: str, df: DataFrame) -> DataFrame:
        use_file_headers = self.file_headers and name != landing.DEFECTS_TABLE
        return df.toDF(*map(file_header, df.columns)) if use_file_headers else df

    def _summarize(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.export_dir}/parquet/{name}"
        schema = self._as_exported(name, df).schema
        exported_df = read_export(self.spark, path, "parquet", schema).toDF(*df.columns)
        sales_cols = {
            "Sales": "sales_amount",
            "SalesOrders": "total_sales",
            "Targets": "total_sales",
        }
        derived_counts: dict[str, Column] = {
            "Product": count("cost_break_id"),
            "Reseller": count("city_shape"),
            "Targets": count_if("exceeds_target"),
        }
        return exported_df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            to_money(
                F.sum(sales_cols[name]) if name in sales_cols else lit(None)
            ).alias("total_sales"),
            derived_counts.get(name, lit(None)).cast("bigint").alias("derived_count"),
        )

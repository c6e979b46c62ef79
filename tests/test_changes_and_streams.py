"""Tests for batch and streaming CDC merges: late data, duplicates, crash recovery and replay."""

import functools
import itertools
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesmart.model import SCHEMAS
from salesmart.operators import changes as log
from salesmart.operators.products import assign_cost_break
from salesmart.operators.sales import parse_sales
from salesmart.operators.targets import parse_targets
from salesmart.plans import changes as change_jobs
from salesmart.plans import streams as stream_jobs
from salesmart.runtime import materialize, release_materialized
from salesmart.sources import landing
from salesmart.sources.warehouse import Table
from salesmart.streaming import arrivals, changes, sales, tables
from salesmart.streaming.running import run_available_now
from tests.support import (
    build_arrow_table,
    change,
    to_delimited_text,
    collect_sorted_rows,
    sale,
    write_files,
)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Write rows to a new file in the source directory and run a streaming job until caught up."""
    source_dir = tmp_path / "feed"
    file_counter = itertools.count()
    source_dir.mkdir()

    def write_and_run(job, table_name, *rows):
        if rows:
            pq.write_table(
                build_arrow_table(table_name, rows),
                source_dir / f"{next(file_counter)}.parquet",
            )
        run_available_now(
            job(
                spark.readStream.schema(SCHEMAS[table_name]).parquet(str(source_dir)),
                warehouse,
            )
        )

    return write_and_run


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Make the job fail once, right after it has written to the named table."""

    def inject_failure(table_name):
        original_append = Table.append

        def append_and_crash(table, rows, label=None):
            result = original_append(table, rows, label)
            if table.path.endswith(table_name):
                monkeypatch.undo()
                raise OSError("a crash made up for the test")
            return result

        monkeypatch.setattr(Table, "append", append_and_crash)
        return pytest.raises(StreamingQueryException, match="made up for the test")

    return inject_failure


def test_upsert_matches_applying_changes_sequentially(table):
    rng = random.Random(8)
    change_ids_by_key = {f"SO{n}.1": [None, None] for n in range(12)}
    initial_rows = [
        sale(key[:-2])
        for key, change_ids in change_ids_by_key.items()
        for _ in change_ids
    ]
    change_rows = []
    for change_id in range(14):
        kind = rng.choice(["insert", "update", "update", "delete"])
        old_order, new_order = (f"SO{rng.randint(0, 14)}" for _ in range(2))
        change_rows.append(
            change(change_id, "Sales", kind, f"{old_order}.1", sale(new_order))
        )
        if kind != "insert":
            change_ids_by_key.pop(f"{old_order}.1", None)
        if kind != "delete":
            change_ids_by_key[f"{new_order}.1"] = [change_id]

    shuffled_changes_df = table("change_log", *rng.sample(change_rows * 2, 28))
    merged_df = log.upsert_sales(
        parse_sales(table("reseller_sales", *initial_rows)), shuffled_changes_df
    )
    expected = [
        (key, last_change_id)
        for key in sorted(change_ids_by_key)
        for last_change_id in change_ids_by_key[key]
    ]
    assert (
        collect_sorted_rows(merged_df, "sales_order_key", "last_change_id") == expected
    )
    assert collect_sorted_rows(
        log.upsert_sales(merged_df, shuffled_changes_df)
    ) == collect_sorted_rows(merged_df)


def test_refresh_is_idempotent(spark, awkward_folder, warehouse):
    refresh = functools.partial(
        change_jobs.refresh_target_attainment, spark, awkward_folder
    )
    assert refresh(warehouse.folder).where("changed").count() > 0
    assert refresh(warehouse.folder).where("changed").count() == 0
    assert (
        change_jobs.refresh_sales_orders(
            spark, awkward_folder, warehouse.folder
        ).count()
        == 0
    )


@pytest.mark.parametrize("compact_after", [1, 8])
def test_late_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    table, warehouse, deliver, monkeypatch, compact_after
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", compact_after)

    def make_product(key, cost):
        return {"product_key": key, "standard_cost": cost, "cost_break_id": "8"}

    initial_df = assign_cost_break(
        table("products", *(make_product(key, "$1") for key in "abcd"))
    )
    job = functools.partial(
        changes.follow_changes, entity="Product", initial=initial_df
    )
    newer_changes = [
        change(7, "Product", "update", "a", make_product("a", "$60")),
        change(8, "Product", "delete", "b"),
        change(9, "Product", "update", "c", make_product("moved", "$30")),
    ]
    older_changes = [
        change(n, "Product", "update", key, make_product(key, "$999"))
        for n, key in enumerate("abc")
    ]
    for batch in (newer_changes, older_changes, newer_changes):
        deliver(job, "change_log", *batch)
        current_df = changes.read_current_rows(warehouse, "Product")
        assert collect_sorted_rows(
            current_df, "product_key", "cost_break_id", "last_change_id"
        ) == [
            ("a", 3, 7),
            ("d", 1, None),
            ("moved", 2, 9),
        ]
    assert len(warehouse.live["Product"].current_commits()) == (
        1 if compact_after == 1 else 4
    )


@pytest.mark.parametrize("interrupted", ["MonthlyCredit", "CreditedOrders", "Targets"])
def test_late_sales_line_reattributes_entire_order(
    table, warehouse, deliver, crash_after_writing, interrupted
):
    salespeople_df = table(
        "salespeople", *({"employee_key": k, "employee_id": f"E{k}"} for k in "12")
    )
    target = {"target_amount": "-1", "target_month": "March 1, 2019"}
    targets_df = table(
        "sales_targets", *(target | {"employee_id": e} for e in ("E1", "E2", "E2"))
    )
    job = functools.partial(
        sales.maintain_attainment,
        targets=parse_targets(targets_df),
        salespeople=salespeople_df,
    )

    def collect_attainment():
        return collect_sorted_rows(
            sales.read_current_attainment(warehouse),
            "employee_id",
            "total_sales",
            "exceeds_target",
        )

    deliver(job, "reseller_sales", sale(employee_key="2"))
    assert collect_attainment() == [
        ("E1", 0, False),
        ("E2", 10, True),
        ("E2", 10, True),
    ]
    with crash_after_writing(interrupted):
        deliver(job, "reseller_sales", sale(employee_key="1"))
    deliver(job, "reseller_sales")
    assert collect_attainment() == [
        ("E1", 20, True),
        ("E2", 0, False),
        ("E2", 0, False),
    ]


def test_duplicate_changes_are_counted_once_after_crash_recovery(
    warehouse, deliver, crash_after_writing
):
    first = change(1, "Sales", "delete", "a")
    second = change(2, "Sales", "delete", "b")
    deliver(changes.monitor_activity, "change_log", first, first)
    with crash_after_writing("SeenChanges"):
        deliver(changes.monitor_activity, "change_log", first, second)
    deliver(changes.monitor_activity, "change_log")
    assert [
        row[3:] for row in changes.get_activity_table(warehouse).read().collect()
    ] == [(2, 2, 2)]


def test_foreign_key_check_separates_valid_changes_from_violations(
    table, warehouse, deliver, crash_after_writing
):
    job = functools.partial(
        changes.check_foreign_keys,
        parents={"product_key": table("products", {"product_key": "1"})},
    )
    change_rows = [
        change(n, "Sales", "insert", None, sale("SO1", key))
        for n, key in enumerate(["1", "9", None])
    ]
    with crash_after_writing(changes.VIOLATIONS):
        deliver(job, "change_log", *change_rows)
    deliver(job, "change_log", *change_rows)
    assert collect_sorted_rows(warehouse[changes.PASSED].read(), "change_id") == [
        (0,),
        (2,),
    ]
    assert collect_sorted_rows(warehouse[changes.VIOLATIONS].read()) == [
        (1, "product_key", "9")
    ]


def test_files_are_loaded_exactly_once(tmp_path, warehouse, crash_after_writing):
    text = to_delimited_text("reseller_sales", sale(), "\t" * 10, sale())
    landing_dir = write_files(
        tmp_path / "in", {"d1/Sales.csv": text, "d1/old/Sales.csv": text}
    )
    run_available_now(arrivals.load_arriving_sales(landing_dir, warehouse, "\t"))
    write_files(tmp_path / "in", {"d2/Sales.csv": text, "d2/Product.csv": text})
    with crash_after_writing(landing.LANDED_SALES_TABLE):
        run_available_now(arrivals.load_arriving_sales(landing_dir, warehouse, "\t"))
    run_available_now(arrivals.load_arriving_sales(landing_dir, warehouse, "\t"))
    assert collect_sorted_rows(landing.summarize_deliveries(warehouse)) == [
        ("d1", 2, 1, 20),
        ("d2", 2, 1, 20),
    ]
    assert collect_sorted_rows(warehouse["defects"].read(), "id", "line_number") == [
        (1, 1),
        (2, 1),
    ]


def test_late_file_is_loaded_regardless_of_modification_time(tmp_path, warehouse):
    text = to_delimited_text("reseller_sales", sale())
    landing_dir = write_files(tmp_path / "in", {"on time/Sales.csv": text})
    run_available_now(arrivals.load_arriving_sales(landing_dir, warehouse, "\t"))
    write_files(tmp_path / "in", {"late/Sales.csv": text})
    os.utime(tmp_path / "in/late/Sales.csv", (1e9, 1e9))
    run_available_now(arrivals.load_arriving_sales(landing_dir, warehouse, "\t"))
    assert collect_sorted_rows(landing.summarize_deliveries(warehouse), "folder") == [
        ("late",),
        ("on time",),
    ]


@pytest.mark.parametrize(
    "inbox, odd_name", [("in", "late [2]"), ("in", "{a}"), ("in?", "plain")]
)
def test_glob_characters_in_paths_do_not_cause_duplicate_loads(
    tmp_path, warehouse, inbox, odd_name
):
    text = to_delimited_text("reseller_sales", sale())
    landing_dir = write_files(
        tmp_path / inbox, {"d1/Sales.csv": text, f"{odd_name}/Sales.csv": text}
    )
    run_available_now(arrivals.load_arriving_sales(landing_dir, warehouse, "\t"))
    loaded_counts = collect_sorted_rows(
        landing.summarize_deliveries(warehouse), "folder", "loaded_rows"
    )
    assert loaded_counts == [("d1", 1), (odd_name, 1)]


@pytest.mark.parametrize("data, batches", [("data", 3), ("data [copy]", 6)])
def test_source_directory_is_streamed_incrementally_in_place(
    spark, tmp_path, warehouse, data, batches
):
    source_dir = tmp_path / data / "reseller_sales.parquet"
    source_dir.mkdir(parents=True)

    def add_files_and_collect_totals(*file_names):
        for name in file_names:
            pq.write_table(
                build_arrow_table("reseller_sales", [sale()]),
                source_dir / f"{name}.parquet",
            )
        orders_df = stream_jobs.stream_sales_orders(
            spark, str(source_dir.parent), warehouse.folder
        )
        return collect_sorted_rows(orders_df, "total_sales")

    assert add_files_and_collect_totals(*"abcdef") == [(60,)]
    assert len(warehouse.live["SalesOrders"].commits()) == batches
    assert add_files_and_collect_totals("g") == [(70,)]


def test_restarted_stream_does_not_reprocess_data(spark, awkward_folder, warehouse):
    first_run_rows = collect_sorted_rows(
        stream_jobs.stream_sales_orders(spark, awkward_folder, warehouse.folder)
    )
    assert (
        collect_sorted_rows(
            stream_jobs.stream_sales_orders(spark, awkward_folder, warehouse.folder)
        )
        == first_run_rows
    )
    assert collect_sorted_rows(warehouse.read_all()["SalesOrders"]) == first_run_rows
    assert len(warehouse["SalesOrders"].commits()) == 1


def test_imported_files_are_streamed_from_the_warehouse(spark, tmp_path, warehouse):
    landing_dir = write_files(
        tmp_path / "in", {"Sales.csv": to_delimited_text("reseller_sales", sale())}
    )
    for expected_total in (10, 20):
        landing.import_files(warehouse, landing.files_in(spark, landing_dir), "\t")
        orders_df = stream_jobs.stream_sales_orders(
            spark, warehouse.folder, str(tmp_path / "live")
        )
        assert collect_sorted_rows(orders_df, "total_sales") == [(expected_total,)]


def test_micro_batches_do_not_reread_static_table_sources(
    spark, table, tmp_path, warehouse
):
    def create_stream(table_name: str, row: dict):
        table(table_name, row).write.parquet(str(tmp_path / table_name))
        return spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(tmp_path / table_name)
        )

    place = {"city": "a", "state_province": "b", "country": "c", "country_region": "c"}
    row_by_table = {
        "reseller_sales": sale(),
        "gazetteer": place | {"latitude": 1.0, "longitude": 2.0},
        "sales_targets": {"employee_id": "E", "target_month": "March 1, 2019"},
        "salespeople": {"employee_key": "1", "employee_id": "E"},
    }
    static_dfs = [
        materialize(table(name, row), name) for name, row in row_by_table.items()
    ]
    sales_df, gazetteer_df, targets_df, salespeople_df = static_dfs
    change_stream = create_stream(
        "change_log", change(1, "Sales", "insert", None, sale())
    )
    sales_stream = create_stream("reseller_sales", sale())
    writers = [
        changes.check_foreign_keys(
            change_stream, warehouse, {"sales_order_number": sales_df}
        ),
        arrivals.geocode_reseller_stream(
            create_stream("resellers", place), warehouse, gazetteer_df
        ),
        sales.maintain_attainment(
            sales_stream, warehouse, parse_targets(targets_df), salespeople_df
        ),
    ]
    release_materialized(*static_dfs)
    for writer in writers:
        run_available_now(writer)
    assert collect_sorted_rows(warehouse[changes.PASSED].read(), "change_id") == [(1,)]
    assert collect_sorted_rows(
        warehouse[arrivals.LOCATED_RESELLERS_TABLE].read(), "latitude"
    ) == [(1.0,)]
    assert collect_sorted_rows(
        sales.write_current_attainment(warehouse), "total_sales"
    ) == [(10,)]


def test_key_pruning_scans_only_matching_files_when_batch_has_old_keys(
    spark, frame, warehouse, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    merged_table = tables.MergedTable(
        warehouse["Ids"], ["id"], lambda df: df.distinct()
    )
    merged_table.table.replace(spark.range(8000).repartition(8, "id"))
    merged_table.compact()

    def count_scanned_rows(*ids: int | None) -> int:
        batch_df = frame("id bigint", *zip(ids))
        assert {row.id for row in merged_table.read_keys(batch_df).collect()} == set(
            ids
        ) - {None}
        pruned_df = merged_table.table.read().where(
            tables._build_key_pruning_filter(batch_df, "id")
        )
        pruned_df.collect()
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(None, 3, 3, *range(7900, 8000)) < 3000
    assert count_scanned_rows(*range(0, 8000, 100)) == 8000
    assert count_scanned_rows(None) == 0

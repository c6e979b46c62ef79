"""Test the full pipeline run and the incremental load on a small set of input files."""

import gzip
from pathlib import Path

import pytest
from salesmart.geo.enrichment import GeoReferenceTables
from salesmart.model import MASTER_TABLES, FILE_STEMS
from salesmart.operators.integrity import ConstraintViolation
from salesmart.plans.full_run import TABLES, WarehouseRun
from salesmart.plans.stages import write_sales_fact
from salesmart.plans.upkeep import append_deliveries
from tests.support import to_delimited_text, collect_sorted_rows, sale, way, write_files

OAKBY = {"city": "Oakby", "state_province": "North"}
ROWS = {
    "reseller_sales": [sale("SO1"), sale("SO1"), sale("SO2", "9"), "\t" * 10],
    "products": [{"product_key": "1", "standard_cost": "$30"}] * 2
    + [{"product_key": "NA"}],
    "territories": [{"sales_territory_key": "1"}],
    "resellers": [{"reseller_key": "1", **OAKBY, "country_region": "Canada"}],
    "salespeople": [{"employee_key": "1", "employee_id": "007"}],
    "salesperson_territories": [{"employee_key": "1", "sales_territory_key": "1"}, {}],
    "sales_targets": [
        {"employee_id": "007", "target_amount": "$9", "target_month": "March 1, 2019"}
    ],
}


@pytest.fixture
def inbox(tmp_path):
    files = {
        f"{FILE_STEMS[name]}.csv": to_delimited_text(name, *rows)
        for name, rows in ROWS.items()
    }
    return write_files(tmp_path / "in", files)


def get_part_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_run_resumes_and_reruns_when_input_files_change(spark, inbox, tmp_path):
    def run_pipeline(last_stage="export"):
        return WarehouseRun(spark, inbox, str(tmp_path / "out"), schema="full_run").run(
            last_stage
        )

    run_pipeline("import")
    landing_mtimes = get_part_file_mtimes(tmp_path / "out/landing")
    run_pipeline("model")
    warehouse_mtimes = get_part_file_mtimes(tmp_path / "out/warehouse")
    assert get_part_file_mtimes(tmp_path / "out/landing") == landing_mtimes

    assert collect_sorted_rows(run_pipeline()) == [
        ("Calendar", 365, None, None),
        ("CostBreaks", 8, None, None),
        ("Product", 1, None, 1),
        ("Region", 1, None, None),
        ("Reseller", 1, None, 0),
        ("Sales", 1, 10, None),
        ("SalesOrders", 1, 10, None),
        ("SalesQuarantine", 2, None, None),
        ("Salesperson", 1, None, None),
        ("SalespersonRegion", 2, None, None),
        ("Targets", 1, 10, 1),
        ("defects", 1, None, None),
    ]
    assert get_part_file_mtimes(tmp_path / "out/warehouse") == warehouse_mtimes
    assert {path.name for path in (tmp_path / "out/export/csv").iterdir()} == set(
        TABLES
    )
    all_mtimes = get_part_file_mtimes(tmp_path / "out")
    run_pipeline()
    assert get_part_file_mtimes(tmp_path / "out") == all_mtimes

    write_files(
        Path(inbox),
        {"Sales.csv": to_delimited_text("reseller_sales", sale("A"), sale("B"))},
    )
    run_pipeline()
    assert collect_sorted_rows(spark.table("full_run.Targets"), "total_sales") == [
        (20,)
    ]


def test_run_with_geo_reference_tables_exports_geocoded_resellers(
    spark, table, inbox, tmp_path
):
    tags = {"addr:city": "Oakby", "addr:postcode": "A1"}
    area = {
        "country": "Canada",
        "area_name": "North",
        "area_admin_level": 4,
        "tags": tags,
    }
    geo_tables = GeoReferenceTables(
        table(
            "gazetteer",
            OAKBY | {"country": "Canada", "latitude": 0.5, "longitude": 0.25},
        ),
        table(
            "map_relations",
            area | {"relation_id": 1, "members": [way((0, 0), (1, 0), (0, 1))]},
        ),
        table("address_nodes", area),
    )
    summary_df = WarehouseRun(
        spark, inbox, f"{tmp_path}/out", schema="with_maps", maps=geo_tables
    ).run()
    assert ("Reseller", 1, None, 1) in collect_sorted_rows(summary_df)
    exported = spark.read.json(f"{tmp_path}/out/export/json/Reseller").first()
    assert (exported.latitude, exported.longitude, exported.shape_source) == (
        0.5,
        0.25,
        "postal",
    )
    assert (
        exported.city_shape.replace(".0000000", "") == "POLYGON((0 0, 1 0, 0 1, 0 0))"
    )


def test_run_raises_on_missing_input_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"Sales.csv": to_delimited_text("reseller_sales")}
    )
    with pytest.raises(FileNotFoundError, match="Product"):
        WarehouseRun(spark, input_dir, str(tmp_path / "out")).run()


def test_deliveries_append_only_new_keys(table, warehouse, tmp_path):
    masters = {
        master: table(master.table, {master.key: "1"}) for master in MASTER_TABLES
    }
    write_sales_fact(warehouse, table("reseller_sales", sale("SO1")), masters)
    first_batch = [
        sale("SO1", sales_amount="1"),
        sale("SO1", None),
        sale("SO2"),
        sale("SO3", quantity="x"),
    ]
    files = {
        "d1/Sales.csv": to_delimited_text("reseller_sales", *first_batch),
        "d2/Sales.csv": to_delimited_text(
            "reseller_sales", sale("SO2"), sale("SO3"), "\t" * 10
        ),
    }
    input_dir = write_files(tmp_path / "in", files)

    appended_df = append_deliveries(warehouse, input_dir, masters, "\t")
    assert collect_sorted_rows(appended_df, "sales_order_key", "folder") == [
        ("SO1.", "d1"),
        ("SO2.1", "d1"),
        ("SO3.1", "d2"),
    ]
    assert append_deliveries(warehouse, input_dir, masters, "\t").count() == 0

    write_files(
        tmp_path / "in",
        {"d3/Sales.csv": to_delimited_text("reseller_sales", sale("SO4"))},
    )
    assert collect_sorted_rows(
        append_deliveries(warehouse, input_dir, masters, "\t"), "folder"
    ) == [("d3",)]
    assert warehouse["Sales"].read().count() == 5
    assert warehouse["defects"].read().count() == 1
    assert collect_sorted_rows(
        warehouse["DeliveryQuarantine"].read(), "sales_order_number", "reason"
    ) == [
        ("SO1", "key_already_stored"),
        ("SO2", "key_already_stored"),
        ("SO3", "unreadable_value"),
    ]
    assert collect_sorted_rows(
        warehouse["SalesOrders"].read(), "sales_order_number", "total_sales"
    ) == [
        ("SO1", 20),
        ("SO2", 10),
        ("SO3", 10),
        ("SO4", 10),
    ]


def test_deliveries_are_reloaded_after_failure_and_fact_table_rebuild(
    table, warehouse, tmp_path, monkeypatch
):
    masters = {
        master: table(master.table, {master.key: "1"}) for master in MASTER_TABLES
    }

    def load_delivery(folder, order_number):
        files = {
            f"{folder}/Sales.csv": to_delimited_text(
                "reseller_sales", sale(order_number)
            )
        }
        return append_deliveries(
            warehouse, write_files(tmp_path / "in", files), masters, "\t"
        )

    write_sales_fact(warehouse, table("reseller_sales"), masters)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse["Sales"], "append", None)
        load_delivery("d1", "SO1")
    assert collect_sorted_rows(load_delivery("d2", "SO2"), "folder") == [
        ("d1",),
        ("d2",),
    ]
    assert collect_sorted_rows(warehouse["SalesOrders"].read(), "total_sales") == [
        (10,),
        (10,),
    ]

    write_sales_fact(warehouse, table("reseller_sales"), masters)
    assert load_delivery("d3", "SO3").count() == 3

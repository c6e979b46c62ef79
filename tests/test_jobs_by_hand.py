"""Test jobs on a small synthetic warehouse against manually computed expected rows."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from salesmart.model import PLACE_COLUMNS, SALES_COLUMNS
from salesmart.operators.sales import parse_sales
from salesmart.plans import changes, geo, integrity, reports, sales, streams, targets
from salesmart.reports.products import cost_band_margin_rollup
from tests.support import (
    build_arrow_table,
    change,
    sort_rows,
    collect_sorted_rows,
    sale,
    square,
    way,
)

DEC_18, JAN_19, MAR_19, DEC_19 = (
    date(*month, 1) for month in ((2018, 12), (2019, 1), (2019, 3), (2019, 12))
)
OAKBY = ("Oakby", "North", "Canada")
AREA = {"country": "Canada", "area_name": "North", "area_admin_level": 4}


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def product(key: str, cost: str) -> dict:
    return {"product_key": key, "standard_cost": cost, "product_name": f"P{key}"}


def address(node_id: int, city: str, postal_code: str, lon: float | None) -> dict:
    tags = {"addr:city": city, "addr:postcode": postal_code}
    return AREA | {"node_id": node_id, "tags": tags, "lon": lon, "lat": 1.0}


TABLES = {
    "reseller_sales": rows(
        " ".join(SALES_COLUMNS),
        ("O1", "December 31, 2018", "1", "1", "10", "1", "2", None, "100", "30"),
        ("O1", "January 2, 2019", "2", "2", "9", "2", "1", None, "50", None),
        ("O2", "January 28, 2019", "1", "1", "9", "1", "-1", None, "20", "-5"),
        ("O3", "December 5, 2019", "1", "2", "10", "1", "x", None, "70", "10"),
        ("O4", None, "01", "3", "9", "1", "1", None, "-8", "1"),
        ("O5", "January 2, 2019", "3", "7", "77", "1", "1", None, "4", "1"),
    ),
    "products": [
        *[product("1", "$10")] * 2,
        product("2", "$600"),
        product("3", "free"),
    ],
    "territories": rows(
        "sales_territory_key country territory_group",
        *[("1", "Canada", "America")] * 2,
        ("2",),
    ),
    "resellers": rows(
        f"reseller_key {' '.join(PLACE_COLUMNS)} city_shape latitude longitude",
        ("1", *OAKBY, "", 1.0, 0.0),
        *[("2", *OAKBY)] * 2,
        ("3", None, "North", "Canada", "POINT(9 9)"),
    ),
    "salespeople": rows("employee_key employee_id", ("9", "A"), ("10", "B")),
    "salesperson_territories": rows(
        "employee_key sales_territory_key",
        ("9", "1"),
        ("9", "1"),
        ("10", "1"),
        ("10", "2"),
    ),
    "sales_targets": rows(
        "employee_id target_amount target_month",
        ("A", "100", "December 1, 2018"),
        ("A", "120", "December 1, 2018"),
        ("A", "10", "January 1, 2019"),
        ("A", "5", "March 1, 2019"),
        ("B", "1", "December 15, 2019"),
    ),
    "change_log": [
        change(11, "SalesOrders", "delete", "O1"),
        change(1, "Product", "update", "1", product("1", "$20")),
        *[change(2, "Sales", "insert", None, sale("N", "1", sales_order_key="wrong"))]
        * 2,
        change(
            3, "Product", "update", "1", product("1", "$30") | {"cost_break_id": "8"}
        ),
        change(6, "Sales", "update", "N.2", sale("M", "2")),
        change(4, "Sales", "update", "N.1", sale("N", "2")),
        change(5, "Product", "delete", "2"),
        change(7, "Product", "insert", None, product("2", "free")),
        change(8, "Sales", "update", "O1.1", sale("O1", None)),
        change(9, "Reseller", "delete", "2"),
        change(10, "Reseller", "delete", "7"),
    ],
    "gazetteer": rows(
        "place_id city state_province country latitude longitude importance",
        (1, *OAKBY, 5.0, 5.0, 0.5),
        (2, " OAKBY", "north", "Canada", 0.0, 0.0, 0.5),
        (3, *OAKBY, None, 5.0, 0.9),
    ),
    "map_relations": [
        {
            "relation_id": 1,
            "tags": {"boundary": "administrative", "name": "Oakby"},
            "members": [way(*square(0, 0, 2)), way(*square(0.5, 0.5), role="inner")],
        }
    ],
    "address_nodes": [
        *[address(1, "Oakby", "a 1", 1.0)] * 2,
        address(2, "Elm", "A1", 2.0),
        address(3, "Elm", "A1", 3.0),
        address(4, "Oakby", "B2", None),
    ],
}

# Maps each job to (filter condition, columns to select, *expected rows).
CASES = {
    changes.product_band_history: (
        "true",
        "product_key version_no cost_break_id from_change_id to_change_id",
        ("1", 1, 1, None, 3),
        ("1", 2, 2, 3, None),
        ("2", 1, 6, None, 5),
        ("2", 2, None, 7, None),
        ("3", 1, None, None, None),
    ),
    changes.sales_changes_band_as_of: (
        "true",
        "*",
        (2, "1", True, 1, 2),
        (4, "2", True, 6, None),
        (6, "2", False, None, None),
        (8, None, False, None, None),
    ),
    changes.sales_key_lineage: (
        "true",
        "*",
        (2, "N.1", 2, 0, "N.1"),
        (4, "N.2", 2, 1, "N.1"),
        (6, "M.2", 2, 2, "N.1"),
        (8, "O1.", 8, 0, "O1.1"),
    ),
    targets.year_to_date_attainment: (
        "true",
        "*",
        ("A", DEC_18, 120, 150, 120, 150, True, 1),
        ("A", JAN_19, 10, 20, 10, 20, True, 2),
        ("A", MAR_19, 5, 0, 15, 20, True, 0),
    ),
    targets.territory_target_attainment: (
        "true",
        "*",
        ("A", DEC_18, 100, 1, 1, 100, False),
        ("A", DEC_18, 120, 1, 1, 100, False),
        ("A", JAN_19, 10, 1, 2, 24, True),
        ("A", MAR_19, 5, 1, 0, 0, False),
        ("B", date(2019, 12, 15), 1, 2, 0, 0, False),
    ),
    targets.unattributed_sales: (
        "true",
        "*",
        (DEC_18, "attributed", 1, 150),
        (JAN_19, "attributed", 1, 20),
        (JAN_19, "unknown_employee", 1, 4),
        (DEC_19, "no_target", 1, 70),
        (None, "no_date", 1, -8),
    ),
    targets.out_of_territory_sales: (
        "true",
        "*",
        ("9", "2", 1, 50, *[date(2019, 1, 2)] * 2),
    ),
    targets.disputed_targets: (
        "true",
        "*",
        ("A", DEC_18, 100, 150, True, 0, False),
        ("A", DEC_18, 120, 150, True, 0, False),
        ("A", JAN_19, 10, 20, True, 70, True),
    ),
    reports.territory_sales_rollup: (
        "quarter_name = 'Q1-2019'",
        "rollup_level territory_group sales_territory_key total_sales order_count reseller_count",
        ("territory", "America", "1", 24, 2, 2),
        ("territory", None, "2", 50, 1, 1),
        ("country", "America", None, 24, 2, 2),
        ("country", None, None, 50, 1, 1),
        ("group", "America", None, 24, 2, 2),
        ("group", None, None, 50, 1, 1),
        ("total", None, None, 74, 3, 3),
    ),
    reports.daily_territory_sales: (
        "sales_territory_key = '1' AND calendar_date IN ('2018-12-31', '2019-01-27', '2019-01-28')",
        "*",
        ("1", date(2018, 12, 31), False, 1, 100, 100, 100),
        ("1", date(2019, 1, 27), True, 0, 0, 104, 4),
        ("1", date(2019, 1, 28), False, 1, 20, 24, 24),
    ),
    reports.period_sales_comparison: (
        "period_name LIKE 'Week 1-%'",
        "*",
        ("1", "week", "Week 1-2018", 100, "Week 52-2017", None, "Week 1-2017", None),
        ("1", "week", "Week 1-2019", 4, "Week 52-2018", None, "Week 1-2018", 100),
        ("2", "week", "Week 1-2019", 50, "Week 52-2018", None, "Week 1-2018", None),
    ),
    reports.cost_band_margin_rollup: (
        "price_family IS NULL",
        "item_class line_count total_quantity total_sales total_cost total_margin",
        ("Premium", 1, 1, 50, 0, 0),
        ("Regular", 3, 1, 190, 35, 155),
        ("Unbanded", 2, 2, -4, 2, -6),
        (None, 6, 4, 236, 37, 149),
    ),
    reports.standard_cost_variance: (
        "true",
        "*",
        ("1", 1, 2, 1, 25, 10, 15),
        ("2", 6, *[0] * 5),
    ),
    reports.product_year_over_year: (
        "true",
        "*",
        ("1", DEC_18, 100, 0, None),
        ("1", JAN_19, 20, 0, None),
        ("1", DEC_19, 70, 100, -0.3),
        ("2", JAN_19, 50, 0, None),
        ("3", JAN_19, 4, 0, None),
    ),
    reports.reseller_pareto: (
        "true",
        "*",
        ("1", 120, 1, 120, 0.5),
        ("2", 120, 2, 240, 1.0),
    ),
    reports.reseller_cohort_retention: (
        "active_resellers > 0 OR months_since >= 12",
        "*",
        (DEC_18, 0, 1, 1, 0, 1.0, 100),
        (DEC_18, 1, 1, 1, 0, 1.0, 20),
        (DEC_18, 12, 1, 0, 0, 0.0, 0),
        (JAN_19, 0, 1, 1, 0, 1.0, 50),
        (JAN_19, 11, 1, 1, 1, 1.0, 70),
    ),
    reports.city_sales_map: ("true", "*", (*OAKBY, 0.0, 0.0, 2, 4, 3, 240, 155)),
    sales.sales_star_table: (
        "sales_order_key IN ('O1.1', 'O1.2', 'O4.01')",
        "sales_order_key margin week_name item_class product_name city territory_group",
        ("O1.1", 70, "Week 1-2018", "Regular", "P1", "Oakby", "America"),
        ("O1.2", None, "Week 1-2019", "Premium", "P2", "Oakby", None),
        ("O4.01", -9, None, None, None, None, "America"),
    ),
    sales.sales_reconciliation: (
        "true",
        "*",
        (DEC_18, "accepted", 1, 100),
        (JAN_19, "accepted", 2, 70),
        (JAN_19, "unknown_parent", 1, 4),
        (DEC_19, "unreadable_value", 1, 70),
        (None, "unknown_parent", 1, -8),
    ),
    streams.derive_on_stream: (
        "true",
        "change_id row_key cost_break_id",
        (1, "1", 1),
        *[(2, "N.1", None)] * 2,
        (3, "1", 2),
        (4, "N.2", None),
        (6, "M.2", None),
        (7, "2", None),
        (8, "O1.", None),
    ),
    streams.stream_geocode_resellers: (
        "true",
        "*",
        ("1", 1.0, 0.0, "entered"),
        ("2", 0.0, 0.0, "gazetteer"),
        ("3", None, None, "none"),
    ),
    integrity.repairable_keys: ("true", "*", ("product_key", "01", 1, -8, "1")),
    integrity.cascade_delete_impact: (
        "true",
        "*",
        ("product_key", "2", 1, 50),
        ("reseller_key", "2", 2, 120),
        ("sales_order_number", "O1", 2, 150),
    ),
    geo.addresses_in_city_boundaries: ("true", "*", (1, "Oakby", 2, 1)),
    geo.pending_locations: (
        "true",
        "*",
        (1, *OAKBY, 1),
        (1, None, "North", "Canada", 1),
        (2, *OAKBY, 1),
    ),
    geo.stray_postal_codes: (
        "true",
        "city postal_code node_count main_city main_node_count",
        ("Oakby", "A1", 1, "Elm", 2),
    ),
    geo.entered_coordinate_offsets: (
        "true",
        "*",
        ("1", 2, pytest.approx(6371 * math.pi / 180)),
    ),
    geo.nearest_reseller: (
        "true",
        "node_id reseller_key",
        (1, "1"),
        (2, "1"),
        (3, "1"),
        (4, None),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each job's rows. Jobs run concurrently, since small jobs mostly wait."""
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, records in TABLES.items():
        pq.write_table(build_arrow_table(name, records), data_dir / f"{name}.parquet")

    def run_job(job) -> list[tuple]:
        condition, columns, *_ = CASES[job]
        return collect_sorted_rows(
            job(spark, str(data_dir)).where(condition), *columns.split()
        )

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in CASES}


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == sort_rows(CASES[job][2:])


def test_band_totals_stay_exact_beyond_amount_precision(table):
    lines_df = parse_sales(
        table("reseller_sales", *[sale(sales_amount="99999999999999")] * 20)
    )
    totals_df = cost_band_margin_rollup(lines_df, table("products"))
    assert set(collect_sorted_rows(totals_df, "total_sales")) == {
        (1_999_999_999_999_980,)
    }

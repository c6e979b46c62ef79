"""Tests for the fact table, order summary, targets and dimensions against hand-computed results."""

from datetime import date

import pytest

from salesmart.functions.bands import CostBand
from salesmart.model import MASTER_TABLES
from salesmart.operators import calendar, integrity, sales
from salesmart.operators.orders import reconcile_margins, summarize_orders
from salesmart.operators.products import assign_cost_break, build_cost_break_dimension
from salesmart.operators.targets import compute_target_attainment, parse_targets
from salesmart.plans.stages import write_sales_fact
from tests.support import sort_rows, collect_sorted_rows, sale

TWO_ORDERS = (
    sale(
        "SO1",
        "1",
        order_date="March 31, 2019",
        employee_key="10",
        quantity="2",
        unit_price="50",
        sales_amount="100",
        cost_amount="60",
    ),
    sale(
        "SO1",
        "2",
        order_date="April 1, 2019",
        employee_key="9",
        quantity="1",
        unit_price="30",
        sales_amount="30",
        cost_amount=None,
    ),
    sale(
        "SO2",
        "1",
        order_date="April 10, 2019",
        employee_key="10",
        quantity="4",
        unit_price="50",
        sales_amount="200",
        cost_amount="220",
    ),
    sale(None),
)


@pytest.fixture
def masters(table):
    return {m: table(m.table, {m.key: "1"}, {m.key: "2"}) for m in MASTER_TABLES}


def test_order_summary_uses_earliest_date_and_min_employee_key(table):
    lines_df = sales.parse_sales(table("reseller_sales", *TWO_ORDERS))
    assert collect_sorted_rows(summarize_orders(lines_df)) == [
        ("SO1", date(2019, 3, 31), 2, 9, 3, 80, 130, 60, 70),
        ("SO2", date(2019, 4, 10), 1, 10, 4, 50, 200, 220, -20),
    ]
    assert collect_sorted_rows(reconcile_margins(lines_df)) == [
        ("SO1", 70, 40, 30, 0, 1)
    ]


def test_compute_target_attainment(table, frame):
    expected = {
        ("E9", "100", "March 1, 2019"): (130, 70, True),
        ("E10", "200", "April 1, 2019"): (200, -20, False),
        ("E10", None, "April 1, 2019"): (200, -20, False),
        ("E10", "1", "April 15, 2019"): (0, 0, False),
        ("E10", "-5", "March 1, 2019"): (0, 0, False),
        (None, "-5", None): (0, 0, False),
    }
    schema = "row int, employee_id string, target_amount string, target_month string"
    targets_df = parse_targets(
        frame(schema, *((i, *target) for i, target in enumerate(expected)))
    )
    salespeople_df = table(
        "salespeople",
        *({"employee_key": k, "employee_id": f"E{k}"} for k in ("9", "10", "10")),
    )
    orders_df = summarize_orders(
        sales.parse_sales(table("reseller_sales", *TWO_ORDERS))
    )
    attainment_df = compute_target_attainment(targets_df, orders_df, salespeople_df)
    assert [row[4:] for row in collect_sorted_rows(attainment_df)] == list(
        expected.values()
    )

    rerun_df = compute_target_attainment(
        attainment_df, orders_df.where("sales_order_number = 'SO2'"), salespeople_df
    )
    assert rerun_df.columns == attainment_df.columns and collect_sorted_rows(rerun_df)[
        0
    ][4:] == (0, 0, False)


def test_composite_key_treats_nulls_as_empty_and_overwrites_existing_key(frame):
    schema = "sales_order_key string, sales_order_number string, product_key string"
    keyed_df = sales.add_composite_key(
        frame(schema, ("x", "SO1", "7"), ("x", "SO1", None), ("x", None, None))
    )
    assert [row.sales_order_key for row in keyed_df.collect()] == ["SO1.7", "SO1.", "."]


def test_every_line_is_accepted_or_quarantined(table, masters, warehouse):
    cases = [
        (sale("SO1"), None),
        (sale("SO1"), "repeated_row"),
        (sale("SO2", None, reseller_key=None, cost_amount=None), None),
        (sale(None, quantity="many"), "missing_order_number"),
        (sale("SO3", quantity="many"), "unreadable_value"),
        (sale("SO3"), "duplicate_key"),
        (sale("SO3"), "repeated_row"),
        (sale("SO4", employee_key="01"), "unknown_parent"),
    ]
    fact_df = write_sales_fact(
        warehouse, table("reseller_sales", *(line for line, _ in cases)), masters
    )
    assert collect_sorted_rows(fact_df, "sales_order_key", "margin") == [
        ("SO1.1", 4),
        ("SO2.", None),
    ]
    assert collect_sorted_rows(warehouse["SalesQuarantine"].read()) == sort_rows(
        [(*line.values(), reason) for line, reason in cases if reason]
    )
    assert collect_sorted_rows(warehouse["SalesOrders"].read(), "ordered_products") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(
    "bad", [sale("SO1"), sale("SO2", "9"), sale("SO2", order_date="soon")]
)
def test_strict_mode_writes_nothing_on_violation(table, masters, warehouse, bad):
    with pytest.raises(integrity.ConstraintViolation):
        write_sales_fact(
            warehouse, table("reseller_sales", sale("SO1"), bad), masters, strict=True
        )
    assert warehouse.table_names() == []


def test_conflicting_master_rows_with_same_key_fail_the_job(table, masters, warehouse):
    masters[MASTER_TABLES[0]] = table(
        "products", {"product_key": "1"}, {"product_key": "1", "color": "Red"}
    )
    with pytest.raises(integrity.ConstraintViolation, match="Product"):
        write_sales_fact(warehouse, table("reseller_sales", sale()), masters)


def test_cost_band_upper_bounds_are_inclusive(frame):
    bounds = [25, 50, 100, 300, 500, 750, 1000]
    expected = {"0": 1, "25.004": 2, "-$60": 3, "free": None, None: None}
    expected |= {f"${bound}": band for band, bound in enumerate(bounds, start=1)}
    expected |= {f"${bound}.01": band for band, bound in enumerate(bounds, start=2)}
    banded_df = assign_cost_break(
        frame("standard_cost string", *((cost,) for cost in expected))
    )
    assert dict(banded_df.collect()) == expected


def test_supports_custom_cost_bands(spark, frame):
    bands = [
        CostBand(10, 5, "cheap", "all", "all"),
        CostBand(20, None, "dear", "all", "all"),
    ]
    banded_df = assign_cost_break(frame("standard_cost string", ("6",)), bands)
    assert banded_df.first().cost_break_id == 20
    assert collect_sorted_rows(
        build_cost_break_dimension(spark, bands), "cost_break"
    ) == [("cheap",), ("dear",)]


def test_calendar_labels_at_year_boundaries(frame):
    calendar_df = calendar.build_master_calendar(
        frame("order_date date", (date(2017, 6, 1),), (date(2021, 1, 1),))
    )
    label_cols = (
        "day_of_week",
        "week_name",
        "prior_week",
        "prior_month",
        "prior_quarter",
    )
    actual = {
        day: tuple(labels)
        for day, *labels in calendar_df.select("calendar_date", *label_cols).collect()
    }
    assert (min(actual), max(actual), len(actual)) == (
        date(2017, 1, 1),
        date(2021, 12, 31),
        1826,
    )
    assert actual[date(2017, 1, 1)] == (
        "Sun",
        "Week 52-2017",
        "Week 51-2017",
        "Dec-2016",
        "Q4-2016",
    )
    assert actual[date(2018, 12, 31)] == (
        "Mon",
        "Week 1-2018",
        "Week 52-2017",
        "Nov-2018",
        "Q3-2018",
    )
    assert actual[date(2020, 3, 31)] == (
        "Tue",
        "Week 14-2020",
        "Week 13-2020",
        "Feb-2020",
        "Q4-2019",
    )
    assert actual[date(2021, 1, 1)] == (
        "Fri",
        "Week 53-2021",
        "Week 52-2021",
        "Dec-2020",
        "Q4-2020",
    )


def test_detects_null_and_duplicate_primary_keys(frame):
    violations_df = integrity.find_primary_key_violations(
        frame("k int", (1,), (1,), (2,), (None,)), ["k"]
    )
    assert collect_sorted_rows(violations_df) == [
        (1, 2, "repeated"),
        (None, 1, "null_key"),
    ]


def test_delete_cascades_only_from_existing_parents(frame):
    def make_keys_df(*values):
        return frame("k string", *((value,) for value in values))

    remaining = integrity.cascade_delete(
        make_keys_df("1", "1", "2", "9", None),
        {"k": make_keys_df("1", "1", "2")},
        {"k": make_keys_df("1", "9", None)},
    )
    assert collect_sorted_rows(remaining.child) == [("2",), ("9",), (None,)]
    assert collect_sorted_rows(remaining.parents["k"]) == [("2",)]

    outcomes_df = integrity.restrict_delete(
        make_keys_df("1", "2"), make_keys_df("1", "9"), make_keys_df("1", "2", "9"), "k"
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("1", 1, "refused"),
        ("2", 0, "deleted"),
        ("9", 0, "not_found"),
    ]

"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from salesmart.geo import dissolve, enrichment, regions
from salesmart.operators import sales
from salesmart.plans import cleaning, geo, integrity, reports, targets
from salesmart.plans.targets import build_target_attainment
from salesmart.runtime import materialize
from salesmart.sources.inputs import Inputs
from tests.support import get_data_dir


@pytest.fixture
def plan(spark, configure, capsys):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(job):
        job(spark, get_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_attainment_scans_each_table_once_with_column_pruning(plan):
    plan_text = plan(
        lambda spark, data_dir: build_target_attainment(Inputs(spark, data_dir))
    )
    assert parse_plan_operators(plan_text).count("Scan") == 3
    assert "IsNotNull(sales_order_number)" in plan_text
    assert not re.search(
        "ReadSchema.*(unit_price|quantity|reseller_key|title)", plan_text
    )
    assert "partial_sum" in plan_text and not re.search(
        "Python|Broadcast|Window|SinglePartition", plan_text
    )


def test_foreign_key_checks_scan_sales_lines_once(plan):
    assert plan(integrity.foreign_key_violations).count("reseller_sales.parquet") == 1


def test_primary_key_checks_use_one_aggregation_and_no_join(plan):
    operators = parse_plan_operators(plan(integrity.primary_key_violations))
    assert (operators.count("Scan"), operators.count("Exchange")) == (6, 2)


@pytest.fixture
def stored_plans(plan, monkeypatch):
    """Return a function that captures the plans that given modules materialize, by purpose."""

    def capture_plans(*modules) -> dict[str, str]:
        plans = {}

        def explain_and_materialize(df, purpose):
            plans[purpose] = plan(lambda *_: df)
            return materialize(df, purpose)

        for module in modules:
            monkeypatch.setattr(module, "materialize", explain_and_materialize)
        return plans

    return capture_plans


def test_validation_scans_lines_twice_and_shuffles_full_rows_once(plan, stored_plans):
    def validate(spark, data_dir):
        inputs = Inputs(spark, data_dir)
        return sales.validate_lines(inputs["reseller_sales"], inputs.masters())

    plans = stored_plans(sales)
    plans["result"] = plan(validate)
    assert "".join(plans.values()).count("reseller_sales.parquet") == 2
    assert len(re.findall(r"Exchange\nInput.*unit_price", plans["marked-lines"])) == 1
    assert len(re.findall("ReadSchema.*unit_price", plans["marked-lines"])) == 1


def test_postal_shape_enrichment_scans_each_map_table_once(plan, stored_plans):
    def enrich(spark, data_dir):
        inputs = Inputs(spark, data_dir)
        return enrichment.enrich_postal_shapes(
            inputs["resellers"], geo.load_map_tables(inputs)
        )

    plans = stored_plans(enrichment, regions, dissolve)
    plan_text = plan(enrich) + "".join(plans.values())
    assert [
        plan_text.count(f"{name}.parquet")
        for name in enrichment.GeoReferenceTables._fields
    ] == [1, 1, 1]
    assert (
        parse_plan_operators(plan_text).count("Exchange") <= 39
        and parse_plan_operators(plan_text).count("ArrowEvalPython") == 1
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.retype_columns,
        cleaning.normalize_missing,
        geo.outer_rings,
        geo.simplify_boundaries,
    ],
)
def test_row_level_transformations_do_not_shuffle(plan, job):
    assert "Exchange" not in parse_plan_operators(plan(job))


@pytest.mark.parametrize(
    "job", [targets.salesperson_leaderboard, reports.top_products_per_band]
)
def test_top_n_applies_group_limit_before_shuffle(plan, job):
    assert parse_plan_operators(plan(job)).count("WindowGroupLimit") == 2


def test_admin_level_filter_is_pushed_down_to_map_tables(plan):
    for job in (geo.city_boundaries, geo.city_postal_codes):
        assert "EqualTo(area_admin_level,4)" in plan(job)

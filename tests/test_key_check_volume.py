"""Test that key checks aggregate by key before joining, so hot keys do not cause task skew."""

import pytest

from salesmart.plans import integrity
from tests.support import get_data_dir


def assert_aggregates_before_join(spark, capsys, job):
    job(spark, get_data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    aggregate_subplan = plan[
        plan.index("partial_count") : plan.index("Generate explode")
    ]
    assert "Join" not in aggregate_subplan


@pytest.mark.parametrize(
    "job", [integrity.foreign_key_violations, integrity.cascade_delete_impact]
)
def test_lines_are_aggregated_before_joining_small_master_tables(spark, capsys, job):
    assert_aggregates_before_join(spark, capsys, job)


def test_lines_are_aggregated_before_key_repair(spark, capsys):
    assert_aggregates_before_join(spark, capsys, integrity.repairable_keys)


def test_orphan_key_detection_avoids_sort_and_extra_joins(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    integrity.foreign_key_violations(spark, get_data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" not in plan

    integrity.repairable_keys(spark, get_data_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("Join") == 1

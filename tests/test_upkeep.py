"""Tests for applying the change log to a populated warehouse while enforcing key constraints."""

import functools
import random

import pyarrow.parquet as pq
import pytest
from salesmart.model import MASTER_TABLES, PRODUCT_MASTER
from salesmart.operators import integrity
from salesmart.operators.enforcement import PARENT_KEYS, TABLE_KEYS
from salesmart.operators.orders import ORDER_KEY, summarize_orders
from salesmart.operators.products import assign_cost_break
from salesmart.operators.sales import parse_sales
from salesmart.plans.changes import apply_change_log
from salesmart.plans.upkeep import apply_changes, read_master_tables
from tests.support import change, collect_sorted_rows, sale

LINES = [sale("A"), sale("B", "2"), sale("C", reseller_key="2"), sale("D")]


@pytest.fixture
def modelled(table, warehouse):
    """Return a warehouse with keys 1 and 2 in every master table and four single-line orders."""
    for master in MASTER_TABLES:
        master_df = table(master.table, {master.key: "1"}, {master.key: "2"})
        warehouse[master.name].replace(
            assign_cost_break(master_df) if master == PRODUCT_MASTER else master_df
        )
    fact_df = warehouse["Sales"].replace(parse_sales(table("reseller_sales", *LINES)))
    warehouse["SalesOrders"].replace(summarize_orders(fact_df))
    return warehouse


def test_validates_each_change_against_point_in_time_master_data(table, modelled):
    change_log = [
        change(1, "Sales", "update", "A.1", sale("A", quantity="many")),
        change(2, "Sales", "insert", None, sale("too early", "3")),
        change(
            3, "Product", "insert", None, {"product_key": "3", "standard_cost": "$30"}
        ),
        change(4, "Sales", "insert", None, sale("in time", "3")),
        change(5, "Product", "delete", "2"),
        change(6, "Product", "insert", None, {"product_key": "2"}),
        change(7, "Reseller", "delete", "2"),
        change(8, "Sales", "insert", None, sale("too late", reseller_key="2")),
        change(9, "SalesOrders", "delete", "D"),
        change(10, "Sales", "insert", None, sale("D", "3")),
        change(11, "Sales", "insert", None, sale(None)),
        change(12, "CostBreaks", "delete", "8"),
        change(13, "CostBreaks", "delete", "2"),
        change(
            14,
            "Product",
            "insert",
            None,
            {"product_key": "4", "standard_cost": "$2,000"},
        ),
        change(15, "Targets", "delete", "1"),
    ]
    validated_df = apply_changes(
        modelled, table("change_log", *reversed(change_log), *change_log)
    )

    assert sorted(
        collect_sorted_rows(validated_df.dropna(subset="reason"), "change_id", "reason")
    ) == [
        (1, "unreadable_value"),
        (2, "unknown_parent"),
        (8, "unknown_parent"),
        (11, "missing_order_number"),
        (13, "in_use"),
        (14, "unknown_parent"),
        (15, "other_table"),
    ]
    assert collect_sorted_rows(
        modelled["Sales"].read(), "sales_order_key", "quantity"
    ) == [
        ("A.1", 1),
        ("D.3", 1),
        ("in time.3", 1),
    ]
    assert collect_sorted_rows(
        modelled["CascadedSales"].read(), "sales_order_key", "removed_with"
    ) == [
        ("B.2", "Product"),
        ("C.1", "Reseller"),
        ("D.1", "SalesOrders"),
    ]
    assert collect_sorted_rows(modelled["SalesOrders"].read(), ORDER_KEY) == [
        ("A",),
        ("D",),
        ("in time",),
    ]
    assert collect_sorted_rows(modelled["Reseller"].read(), "reseller_key") == [("1",)]
    assert collect_sorted_rows(modelled["Product"].read(), "cost_break_id") == [
        (2,),
        (None,),
        (None,),
    ]
    assert modelled["CostBreaks"].read().count() == 7


def test_rejects_superseded_changes_referenced_key_updates_and_duplicate_keys(
    table, modelled
):
    first_batch = [
        change(12, "Sales", "update", "A.1", sale("A", quantity="200")),
        change(13, "Sales", "delete", "D.1"),
    ]
    second_batch = [
        change(5, "Sales", "update", "A.1", sale("A", quantity="50")),
        change(6, "Sales", "update", "D.1", sale("D")),
        change(20, "Product", "update", "2", {"product_key": "9"}),
        change(21, "Sales", "insert", None, sale("B", "2", quantity="7")),
    ]
    apply_changes(modelled, table("change_log", *first_batch))
    rejected_df = apply_changes(modelled, table("change_log", *second_batch)).dropna(
        subset="reason"
    )
    assert dict(collect_sorted_rows(rejected_df, "change_id", "reason")) == {
        5: "superseded",
        6: "superseded",
        20: "in_use",
        21: "duplicate_key",
    }
    quantities = dict(
        collect_sorted_rows(modelled["Sales"].read(), "sales_order_key", "quantity")
    )
    assert quantities == {"A.1": 200, "B.2": 1, "C.1": 1}


class ReferenceChangeModel:
    """In-memory reference implementation that validates and applies changes sequentially.

    ``rows`` maps each ``(entity, key)`` pair to the parent rows it references.
    """

    BANDS = {None: None, "$1": "1", "$30": "2", "$60": "3"}

    def __init__(self):
        self.rows = {
            (master.name, key): set() for master in MASTER_TABLES for key in "12"
        }
        self.rows |= {("CostBreaks", key): set() for key in "12345678"}
        self.rows |= dict(self.written("Sales", line) for line in LINES)
        self.applied = []

    def written(self, entity: str, row: dict | None) -> tuple:
        if row is None:
            return None, set()
        if entity == "Product":
            cost_break_id = self.BANDS[row["standard_cost"]]
            return (entity, row["product_key"]), (
                {("CostBreaks", cost_break_id)} if cost_break_id else set()
            )
        parents = {(parent, row[key]) for parent, key in PARENT_KEYS.items()}
        return (entity, f"{row[ORDER_KEY]}.{row['product_key']}"), parents

    def apply(
        self, change_id: int, entity: str, operation: str, old_key: str, row: dict
    ) -> str | None:
        new_id, parents = self.written(entity, row)
        old_id = None if operation == "insert" else (entity, old_key)
        affected = {old_id, new_id} - {None}
        removed = {old_id} - {new_id, None}
        for (
            other_change_id,
            other_affected,
            other_removed,
            other_parents,
        ) in self.applied:
            conflicts = (
                affected & other_affected
                or parents & other_removed
                or removed & other_parents
            )
            if other_change_id > change_id and conflicts:
                return "superseded"
        children = [
            row_id for row_id, row_parents in self.rows.items() if row_parents & removed
        ]
        if new_id != old_id and new_id in self.rows:
            return "duplicate_key"
        if children and (operation == "update" or entity == "CostBreaks"):
            return "in_use"
        if any(
            parent not in self.rows and parent[0] != "SalesOrders" for parent in parents
        ):
            return "unknown_parent"
        self.rows = {
            row_id: row_parents
            for row_id, row_parents in self.rows.items()
            if row_id not in {*removed, *children}
        }
        self.rows |= {new_id: parents} if new_id else {}
        self.applied.append((change_id, affected, removed, parents))
        return None


def random_change(rng: random.Random, change_id: int) -> tuple:
    entity = rng.choices(
        ["Sales", "Product", "SalesOrders", "CostBreaks"], [12, 6, 1, 1]
    )[0]
    operation = rng.choice(["insert", "insert", "update", "update", "delete"])
    pick_order = functools.partial(rng.choice, "ABCDE")
    pick_key = functools.partial(rng.choice, "123")
    if change_id == 50:
        return change_id, "Reseller", "delete", "2", None
    if entity == "Sales":
        old_key = f"{pick_order()}.{pick_key()}"
        row = sale(pick_order(), pick_key(), reseller_key=rng.choice("1112"))
    elif entity == "Product":
        old_key = pick_key()
        row = {
            "product_key": pick_key(),
            "standard_cost": rng.choice([*ReferenceChangeModel.BANDS]),
        }
    else:
        return (
            change_id,
            entity,
            "delete",
            pick_order() if entity == "SalesOrders" else pick_key(),
            None,
        )
    return change_id, entity, operation, old_key, None if operation == "delete" else row


@pytest.mark.parametrize("seed", [1, 2])
def test_random_change_log_in_two_batches_matches_reference_model(
    table, modelled, seed
):
    rng = random.Random(seed)
    reference_model = ReferenceChangeModel()
    expected_reasons = {}
    change_log = [random_change(rng, change_id) for change_id in range(90)]
    change_log.sort(key=lambda entry: entry[0] + 40 * (rng.random() < 0.2))
    for batch in (change_log[:45], change_log[45:]):
        validated_df = apply_changes(
            modelled, table("change_log", *(change(*entry) for entry in batch))
        )
        expected_reasons |= {
            entry[0]: reference_model.apply(*entry) for entry in sorted(batch)
        }

    assert (
        dict(collect_sorted_rows(validated_df, "change_id", "reason"))
        == expected_reasons
    )
    assert {"superseded", "duplicate_key", "unknown_parent", None} <= set(
        expected_reasons.values()
    )
    stored_keys = [
        (table_name, str(value))
        for table_name, key_column in TABLE_KEYS.items()
        for (value,) in collect_sorted_rows(modelled[table_name].read(), key_column)
    ]
    assert sorted(stored_keys) == sorted(reference_model.rows)
    expected_orders_df = summarize_orders(modelled["Sales"].read())
    assert collect_sorted_rows(modelled["SalesOrders"].read()) == collect_sorted_rows(
        expected_orders_df
    )


def test_key_constraints_hold_after_edge_case_change_log(
    spark, awkward_folder, warehouse
):
    fact_df = apply_change_log(spark, awkward_folder, warehouse.folder)
    parent_dfs = {
        master.key: master_df
        for master, master_df in read_master_tables(warehouse).items()
    }
    parent_dfs[ORDER_KEY] = warehouse["SalesOrders"].read()
    assert not fact_df.isEmpty()
    assert integrity.find_primary_key_violations(fact_df, ["sales_order_key"]).isEmpty()
    assert integrity.find_foreign_key_violations(fact_df, parent_dfs).isEmpty()

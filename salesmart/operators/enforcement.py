"""Enforce key constraints on the change log: reject violating changes and cascade deletes.

A database validates each change against the current table state, so each outcome depends only on
earlier ones. This module validates all changes in bulk against the history implied by the current
set of rejections, and iterates to a fixed point. The result matches sequential validation. The
iteration count is the length of the longest chain of outcomes that reverse one another, regardless
of log size. Checks that cannot depend on other outcomes are resolved up front and not iterated.

Rows are identified across tables by a qualified key of entity and key, such as ``Product:17``.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    transform,
    when,
)

from salesmart.model import MASTER_TABLES, PRODUCT_MASTER
from salesmart.operators.changes import (
    VERSION,
    get_delete_requests,
    derive_write_keys,
    get_sales_writes,
)
from salesmart.operators.joins import flag_key_in, lookup, with_key_in
from salesmart.operators.ordering import Ordering
from salesmart.operators.orders import ORDER_KEY
from salesmart.operators.rows import union_by_name
from salesmart.operators.sales import row_level_reject_reason
from salesmart.operators.sieve import split_by_keys
from salesmart.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    release_materialized,
)

SALES = "Sales"
ORDERS = "SalesOrders"
BANDS = "CostBreaks"
# Foreign key columns of a sales line, keyed by the parent's entity name in the change log.
PARENT_KEYS = {master.name: master.key for master in MASTER_TABLES} | {
    ORDERS: ORDER_KEY
}
# Primary keys of the base tables. Orders are excluded because they are derived from sales lines.
TABLE_KEYS = {SALES: "sales_order_key", BANDS: "cost_break_id"} | {
    m.name: m.key for m in MASTER_TABLES
}

_PARENT_KEYS_BY_ENTITY = {
    SALES: PARENT_KEYS,
    PRODUCT_MASTER.name: {BANDS: "cost_break_id"},
}
_INITIAL_CHANGE_ID = -(2**63)
_ASKS, _HAPPENS = 0, 1


def _qualified_key(entity: Column | str, key: Column | str) -> Column:
    return concat(lit(entity), lit(":"), key)


def _parent_refs(entity: str, prefix: str = "") -> Column:
    refs = (
        _qualified_key(parent, prefix + key)
        for parent, key in _PARENT_KEYS_BY_ENTITY.get(entity, {}).items()
    )
    return array_compact(array(*refs).cast("array<string>"))


def _build_tags(**keys_by_kind: Column | str) -> Column:
    """Build one array of tags by prefixing each qualified key with its kind, such as ``row``."""

    def prefix_keys(kind: str) -> Column:
        return transform(keys_by_kind[kind], lambda key: concat(lit(f"{kind} "), key))

    return array_compact(concat(*map(prefix_keys, keys_by_kind)))


def _build_change_steps(changes: DataFrame) -> DataFrame:
    """Return one step per change: the keys it ``removes`` and ``writes``, ``parents`` and ``fault``."""
    entity = col("entity")
    change_kind = col("change_kind")
    new_key = col("writes")
    sales_parents = _parent_refs(SALES, "new_sale.")
    product_parents = _parent_refs(PRODUCT_MASTER.name)
    parents = when(entity == SALES, sales_parents).otherwise(product_parents)
    write_keys = derive_write_keys(changes).select(
        "change_id",
        _qualified_key(entity, "row_key").alias("writes"),
        parents.alias("parents"),
    )
    lines = get_sales_writes(changes).select("change_id", "new_sale.*")
    old_key = _qualified_key(entity, "old_key")
    is_key_change = (change_kind == "update") & (old_key != new_key)
    reject_reason = (
        when(~entity.isin(*TABLE_KEYS, ORDERS), "other_table")
        .when((change_kind != "delete") & new_key.isNull(), "no_row")
        .otherwise(col("fault"))
    )
    return (
        changes.join(write_keys, "change_id", "left")
        .join(
            lines.select("change_id", row_level_reject_reason().alias("fault")),
            "change_id",
            "left",
        )
        .select(
            "change_id",
            when((change_kind == "delete") | is_key_change, old_key).alias("removes"),
            "writes",
            coalesce("parents", array()).alias("parents"),
            ((change_kind == "insert") | ~old_key.eqNullSafe(new_key)).alias(
                "needs_free_key"
            ),
            (
                (entity == BANDS) | ((entity == PRODUCT_MASTER.name) & is_key_change)
            ).alias("restricted"),
            reject_reason.alias("fault"),
        )
    )


def _reject_superseded(steps: DataFrame, applied: DataFrame) -> DataFrame:
    """Reject steps that would undo a newer applied change, on the same row or through a parent."""
    affected_keys = array("removes", "writes")
    removed_keys = array("removes")
    newer_changes = applied.where(
        col("change_id") > steps.agg(F.min("change_id")).scalar()
    )
    applied_tag = explode(
        _build_tags(row=affected_keys, gone=removed_keys, used="parents")
    ).alias("mark")
    latest_by_tag = (
        _build_change_steps(newer_changes)
        .select("change_id", applied_tag)
        .groupBy("mark")
        .max("change_id")
    )
    conflict_tag = explode(
        _build_tags(row=affected_keys, gone="parents", used=removed_keys)
    ).alias("mark")
    superseded = lookup(
        steps.select("change_id", conflict_tag),
        latest_by_tag.toDF("mark", "latest"),
        "mark",
    )
    superseded = superseded.where("latest > change_id").selectExpr(
        "change_id", "'superseded' AS late"
    )
    flagged = steps.join(superseded.distinct(), "change_id", "left")
    return flagged.withColumn("fault", coalesce("fault", "late")).drop("late")


def _build_constraint_checks(steps: DataFrame) -> DataFrame:
    """Return the tags to count as of each step, with the ``objection`` to report if a check fails."""
    required_parents = F.filter("parents", lambda ref: ~ref.startswith(f"{ORDERS}:"))
    tags_by_violation = {
        "duplicate_key": _build_tags(
            row=array(when(col("needs_free_key"), col("writes")))
        ),
        "in_use": _build_tags(used=array(when(col("restricted"), col("removes")))),
        "unknown_parent": _build_tags(row=required_parents),
    }
    check_map = map_from_arrays(
        lit(list(tags_by_violation)), array(*tags_by_violation.values())
    )
    return (
        steps.where("fault IS NULL")
        .select("change_id", explode(check_map).alias("objection", "marks"))
        .select("change_id", "objection", explode("marks").alias("mark"))
    )


def _build_end_events(steps: DataFrame) -> DataFrame:
    """Return the tags through which each step, if accepted, ends earlier row versions."""
    end_tag = explode(
        _build_tags(row=array("removes", "writes"), gone=array("removes"))
    )
    return steps.where("fault IS NULL").select("change_id", end_tag.alias("mark"))


def _filter_with_later_event(df: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows whose tag (``mark``) has an event with a higher ``change_id``."""
    latest_events = events.groupBy("mark").agg(F.max("change_id").alias("last"))
    candidates, _ = split_by_keys(df, events.select("mark"))
    return (
        lookup(candidates, latest_events, "mark", "inner")
        .where("change_id < last")
        .drop("last")
    )


def _versions(tables: Mapping[str, DataFrame], steps: DataFrame) -> DataFrame:
    """Return stored and written row versions, once per tag that is checked later, with unique IDs."""
    stored = union_by_name(
        tables[entity].select(
            _qualified_key(entity, key).alias("writes"),
            _parent_refs(entity).alias("parents"),
        )
        for entity, key in TABLE_KEYS.items()
    ).withColumns({"change_id": lit(_INITIAL_CHANGE_ID), "stored": lit(True)})
    written = steps.where("fault IS NULL AND writes IS NOT NULL").withColumn(
        "stored", lit(False)
    )
    rows = union_by_name([stored, written.select(*stored.columns)])
    checked = _filter_with_later_event(
        rows.withColumn("mark", explode(_count_tags())), _build_constraint_checks(steps)
    )
    return checked.withColumn("version", monotonically_increasing_id())


def _count_tags() -> Column:
    """Return the tags a row counts toward: its own key and each parent with a RESTRICT constraint."""
    restricted_parents = F.filter(
        "parents", lambda ref: ref.rlike(f"^({PRODUCT_MASTER.name}|{BANDS}):")
    )
    return _build_tags(row=array("writes"), used=restricted_parents)


def _build_version_dependencies(versions: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the tags through which a later step may end each version: its own key or a parent's."""
    # A band cannot be deleted while products reference it, so band deletes never cascade.
    cascading_parents = F.filter("parents", lambda ref: ~ref.startswith(f"{BANDS}:"))
    dependency_tag = explode(
        _build_tags(row=array("writes"), gone=cascading_parents)
    ).alias("mark")
    return _filter_with_later_event(
        versions.select("version", "change_id", dependency_tag),
        _build_end_events(steps),
    )


class _ConstraintChecks(NamedTuple):
    """Known violations (``certain``), unresolved checks (``questions``) and the data to resolve them."""

    certain: DataFrame
    questions: DataFrame
    versions: DataFrame
    watches: DataFrame
    causes: DataFrame


def _prepare_constraint_checks(
    tables: Mapping[str, DataFrame], steps: DataFrame
) -> _ConstraintChecks:
    """Resolve checks up front whose tag matches no row, or a stored row that no change can end."""
    versions = materialize(_versions(tables, steps), "versions")
    dependencies = materialize(_build_version_dependencies(versions, steps), "watches")
    versions = versions.drop("writes", "parents")
    tags = flag_key_in(versions, dependencies, "version", "watched").groupBy("mark")
    tags = materialize(
        tags.agg(expr("bool_or(stored AND NOT watched) AS lasting")), "marks"
    )
    may_fail = "NOT lasting OR (objection = 'unknown_parent') = (lasting IS NULL)"
    dfs_by_name = {
        "questions": lookup(_build_constraint_checks(steps), tags, "mark").where(
            may_fail
        ),
        "open-versions": with_key_in(versions, tags.where("NOT lasting"), "mark"),
        "causes": with_key_in(_build_end_events(steps), dependencies, "mark"),
    }
    checks, versions, end_events = run_concurrently(
        steps.sparkSession,
        *(partial(materialize, df, name) for name, df in dfs_by_name.items()),
    )
    is_unresolved = col("lasting").eqNullSafe(False)
    known_violations = checks.where(~is_unresolved).select("change_id", "objection")
    return _ConstraintChecks(
        known_violations,
        checks.where(is_unresolved).drop("lasting"),
        versions,
        dependencies,
        end_events,
    )


def _compute_version_lifetimes(
    dispute: _ConstraintChecks, refused: DataFrame
) -> DataFrame:
    """Return each non-rejected version with the accepted change that ``ends`` it, if any."""
    end_events = dispute.causes.join(refused, "change_id", "left_anti")
    events = [
        dispute.watches.withColumn("turn", lit(_ASKS)),
        end_events.withColumns({"turn": lit(_HAPPENS), "ender": col("change_id")}),
    ]
    newest_first = Ordering(["mark"], [bitwise_not("change_id"), "turn"])
    sliced = newest_first.slice(union_by_name(events, allow_missing=True))
    dependency_ends = newest_first.previous(sliced, "ender", "ends").where(
        col("turn") == _ASKS
    )
    version_ends = dependency_ends.groupBy("version").agg(F.min("ends").alias("ends"))
    written = dispute.versions.where("NOT stored").join(
        refused, "change_id", "left_anti"
    )
    return union_by_name([dispute.versions.where("stored"), written]).join(
        version_ends, "version", "left"
    )


def _find_violations(dispute: _ConstraintChecks, refused: DataFrame) -> DataFrame:
    """Return the first violation of each failing change, treating ``refused`` changes as no-ops."""
    count_deltas = (
        _compute_version_lifetimes(dispute, refused)
        .selectExpr("mark", "stack(2, change_id, 1, ends, -1) AS (change_id, step)")
        .where("change_id IS NOT NULL")
        .withColumn("turn", lit(_HAPPENS))
    )
    checks = dispute.questions.withColumns({"turn": lit(_ASKS), "step": lit(0)})
    oldest_first = Ordering(["mark"], ["change_id", "turn"])
    sliced = oldest_first.slice(
        union_by_name([count_deltas, checks], allow_missing=True)
    )
    return (
        oldest_first.running_sums(sliced, {"count": col("step")})
        .where("(objection = 'unknown_parent') = (count = 0)")
        .select("change_id", "objection")
        .unionByName(dispute.certain)
        .groupBy("change_id")
        .agg(F.min("objection").alias("objection"))
    )


def validate_changes(
    changes: DataFrame,
    tables: Mapping[str, DataFrame],
    applied: DataFrame | None = None,
) -> DataFrame:
    """Add a rejection ``reason`` to each change in a deduplicated log, or null if it is valid.

    ``tables`` holds the ``TABLE_KEYS`` tables as of the start of the log, and ``applied`` the
    changes already applied to them. The first matching reason is reported:

    - ``other_table``, ``no_row``, ``missing_order_number``, ``unreadable_value``;
    - ``superseded``: an applied change with a higher ID modified the same row, removed a parent of
      the row being written, or wrote a child of the row being removed;
    - ``duplicate_key``: the change inserts a row with, or updates a row to, an existing key;
    - ``in_use``: it changes the key of a product with sales lines, or deletes a band with products;
    - ``unknown_parent``: its row references a master row or band that does not exist at that point.

    Updates to missing rows are treated as upserts.
    """
    steps = materialize(_build_change_steps(changes), "steps")
    if applied is not None:
        steps = materialize(_reject_superseded(steps, applied), "steps")
    checks = _prepare_constraint_checks(tables, steps)

    previous_rejected = materialize(
        checks.certain.select("change_id").distinct(), "objections"
    )
    while True:
        run_checks = partial(_find_violations, checks, previous_rejected)
        rejected = materialize_result(changes.sparkSession, run_checks, "objections")
        combined_ids = rejected.select("change_id").union(
            previous_rejected.select("change_id")
        )
        converged = (
            combined_ids.groupBy("change_id").count().where("count = 1").isEmpty()
        )
        release_materialized(previous_rejected)
        if converged:
            break
        previous_rejected = rejected
    reasons = steps.join(rejected, "change_id", "left")
    reason = coalesce("fault", "objection").alias("reason")
    reasons = materialize(reasons.select("change_id", reason), "reasons")
    candidates, valid = split_by_keys(
        changes.dropna(subset="change_id"), reasons.dropna().select("change_id")
    )
    return union_by_name(
        [candidates.join(reasons, "change_id"), valid], allow_missing=True
    )


def flag_cascade_deletes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``removed_with``, the parent entity whose delete cascades to each line, if any.

    ``lines`` must have a ``last_change_id`` column. A delete cascades if it follows the line's last
    write in the log, even if the parent is later reinserted.
    """
    cascade_sources = []
    for entity, key in PARENT_KEYS.items():
        delete_id_col = f"_removed_{key}"
        deletes = get_delete_requests(changes, entity, key).groupBy(key)
        lines = lookup(lines, deletes.agg(F.max("change_id").alias(delete_id_col)), key)
        written_after_delete = coalesce(col(VERSION) > col(delete_id_col), lit(False))
        cascade_sources.append(
            when(col(delete_id_col).isNotNull() & ~written_after_delete, entity)
        )
    flagged = lines.withColumn("removed_with", coalesce(*cascade_sources))
    return flagged.drop(*(f"_removed_{key}" for key in PARENT_KEYS.values()))

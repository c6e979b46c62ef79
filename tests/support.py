"""Shared test helpers: test data access, row builders and result assertions."""

import math
import os
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.model import HEADERS, SALES_COLUMNS, SCHEMAS


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def build_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from dicts, using the named input table's schema."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def sale(
    order_number: str | None = "SO1",
    product_key: str | None = "1",
    **overrides: str | None,
) -> dict:
    """Build a raw sales line from valid defaults, with ``overrides`` applied."""
    defaults = (
        order_number,
        "Tuesday, March 5, 2019",
        product_key,
        "1",
        "1",
        "1",
        "1",
        "$10",
        "$10",
        "$6",
    )
    return dict(zip(SALES_COLUMNS, defaults)) | overrides


def random_text(seed: int, length: int) -> str:
    """Text that is made up for the test and hardly compresses."""
    return random.Random(seed).randbytes(length // 2).hex()


def change(
    change_id: int, entity: str, kind: str, old_key: str | None, row: dict | None = None
):
    """Build a change log row timestamped ``change_id`` minutes after a fixed base time."""
    return {
        "change_id": change_id,
        "changed_at": datetime(2022, 7, 1) + timedelta(minutes=change_id),
        "entity": entity,
        "change_kind": kind,
        "old_key": old_key,
        "new_sale" if entity == "Sales" else "new_product": row,
    }


def way(*points: tuple | None, role: str | None = "outer", kind: str = "way") -> dict:
    """Build a map relation member from ``(lon, lat)`` pairs."""
    coordinates = [point and dict(zip(("lon", "lat"), point)) for point in points]
    return {"member_type": kind, "member_role": role, "points": coordinates}


def square(x: float, y: float, size: float = 1) -> list[tuple]:
    """Return the vertices of a square as a closed ring."""
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files at paths relative to ``base_dir`` and return the directory's path."""
    for relative_path, contents in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            contents.encode() if isinstance(contents, str) else contents
        )
    return str(base_dir)


def to_delimited_text(table_name: str, *rows: dict | str) -> str:
    """Render dicts and raw lines as a tab-delimited landing file with the table's header."""
    headers = HEADERS[table_name]
    lines = (
        (
            row
            if isinstance(row, str)
            else "\t".join(row.get(column) or "" for column in headers)
        )
        for row in (headers, *rows)
    )
    return "\n".join(lines)


def brute_force_connected_components(edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as deterministically sorted tuples."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows: list[tuple] | list[Row]) -> list[tuple]:
    """Return rows as tuples, sorted in the order used by ``collect_sorted_rows``."""
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(actual: list[tuple] | list[Row], expected: list[tuple]) -> None:
    """Assert that rows match in any order. Only doubles may differ, within a small tolerance."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, column order and rows as a DuckDB query."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns, f"{df.columns} != {expected_columns}"
    assert_same_rows(df.collect(), expected_rows)

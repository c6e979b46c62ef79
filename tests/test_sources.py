"""Tests for warehouse tables, imports, exports, catalog and JDBC. Corrupt files are synthetic."""

import csv
import json
import os
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from salesmart.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    release_materialized,
    new_scratch_path,
    scratch_scope,
)
from salesmart.sources import catalog, exports, landing
from salesmart.sources.database import Database, create_embedded_database
from salesmart.sources.delimited import quarantine_malformed, make_unique_column_names
from salesmart.sources.map_features import import_map_features
from salesmart.sources.warehouse import Warehouse
from tests.support import sort_rows, collect_sorted_rows, write_files

EDGE_CASE_STRINGS = [
    " padded ",
    "a,b",
    "a\tb",
    "a|b",
    'say "hi"',
    '"',
    '""',
    "\\",
    'end\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\r",
    "é😀",
    "NA",
    "NULL",
    "#note",
    "nul\0",
    "\ufeffmark",
    "x" * 100_000,
]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(3), "earlier")
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "inner"))
        assert exists(inner_df)
    assert exists(outer_df) and not exists(inner_df)


def test_materialize_result_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def compute():
        intermediates.append(materialize(spark.range(3), "step"))
        return intermediates[0]

    result_df = materialize_result(spark, compute, "result")
    intermediate_file, result_file = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (intermediates[0], result_df)
    )
    assert result_df.count() == 3 and not intermediate_file.exists()
    release_materialized(result_df)
    assert not result_file.exists()
    with pytest.raises(KeyError):
        release_materialized(spark.range(1))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse["Numbers"]
    table.replace(spark.range(4))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            table.read().select(expr("if(id < 3, id, raise_error('made up')) AS id"))
        )
    assert table.read().count() == 4
    assert table.replace(table.read().where("id > 0")).count() == 3
    assert len(warehouse.obsolete_files()) == 2
    assert not any(
        table.commits()[-1].path in pattern for pattern in warehouse.obsolete_files()
    )


def test_labeled_append_is_idempotent(spark, warehouse):
    table = warehouse["odd [name] 100%"]
    for label in ("a-1", "b/2", "a-1", None, None):
        table.append(spark.range(1), label)
    reopened = Warehouse(spark, warehouse.folder)
    assert reopened.table_names() == ["odd [name] 100%"]
    assert reopened["odd [name] 100%"].read().count() == 4


def test_quarantines_lines_with_extra_fields_and_pads_short_lines(spark, tmp_path):
    text = '\ufeff \na,b,c\r\n1,x,y,z\n007,x,y\r\n2,x\n\n4,NA,\n5,"p,q","r""s"\n6,x,y,\na,b,c'
    write_files(tmp_path, {"T.csv": text})
    valid_df, malformed_df = quarantine_malformed(spark, [str(tmp_path / "T.csv")], ",")
    assert valid_df.columns == ["a", "b", "c"]
    assert collect_sorted_rows(valid_df) == [
        ("007", "x", "y"),
        ("2", "x", None),
        ("4", None, None),
        ("5", "p,q", 'r"s'),
        ("a", "b", "c"),
    ]
    assert collect_sorted_rows(
        malformed_df, "id", "table_name", "line_number", "contents", "error_message"
    ) == [
        (1, "T", 1, "1,x,y,z", "Malformed line detected."),
        (2, "T", 2, "6,x,y,", "Malformed line detected."),
    ]


def test_defects_are_numbered_sequentially_across_file_splits(
    spark, configure, tmp_path, warehouse
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = (
        [" " * 50] * 30 + ["a,b"] + [f"{n},x" + ",y" * (n % 3 == 0) for n in range(900)]
    )
    root = write_files(
        tmp_path / "in", {f"{day}/T.csv": "\n".join(lines) for day in ("d1", "d2")}
    )
    report_df = landing.import_files(
        warehouse, landing.delivered_files(spark, root), ","
    )
    assert (
        collect_sorted_rows(report_df, "loaded_rows", "defect_rows") == [(600, 300)] * 2
    )
    defects = sorted(
        warehouse["defects"].read().select("id", "line_number", "contents").collect()
    )
    assert defects == [(i + 1, i % 300 + 1, f"{i % 300 * 3},x,y") for i in range(600)]


def test_multiline_records_can_span_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rng = random.Random(9)
    records = [
        (str(n), *("x" + "".join(rng.choices('a", \n\n\r', k=n % 9)) for _ in range(2)))
        for n in range(300)
    ]
    with (tmp_path / "T.csv").open("w", newline="") as file:
        file.write('n,a,b\nstray,27.5",x\n')
        csv.writer(file).writerows([*records, ("too", "long\nby", "one", "field")])
    valid_df, malformed_df = quarantine_malformed(
        spark, [str(tmp_path / "T.csv")], ",", multiline=True
    )
    assert collect_sorted_rows(valid_df) == sort_rows(
        [*records, ("stray", '27.5"', "x")]
    )
    assert collect_sorted_rows(malformed_df, "contents") == [
        ('too,"long\nby",one,field',)
    ]


def test_import_reports_status_per_file(spark, tmp_path, warehouse):
    root = write_files(
        tmp_path / "in [1]",
        {
            "0/T.csv": "",
            "1/T.csv": " \n\n",
            "2 a+b%20/T.csv": "a.1,b\n1,2\n1,2,3",
            "3/T.csv": "a,b,c\n3,4,5\n3,4,5,6",
            "4/T.csv": b"a,b\n8,9\n\xff,0\n1,2,3",
            "NA/T.csv": "other\n6",
            "NA/Ü {x}.csv": "only",
            "NA/defects.csv": "id\n1",
            "NA/T.CSV": "a\n0",
            "NA/T.csv.bak": "a\n0",
            "NA/old/T.csv": "a\n0",
            "NA/folder.csv/T.csv": "a\n0",
        },
    )
    files = landing.delivered_files(spark, root)
    assert collect_sorted_rows(landing.import_files(warehouse, files, ",")) == [
        ("0", "T.csv", "T", "no_header", 0, 0),
        ("1", "T.csv", "T", "no_header", 0, 0),
        ("2 a+b%20", "T.csv", "T", "loaded", 1, 1),
        ("3", "T.csv", "T", "too_wide", 0, 1),
        ("4", "T.csv", "T", "failed", 0, 0),
        ("NA", "T.csv", "T", "loaded", 1, 0),
        ("NA", "defects.csv", "defects", "failed", 0, 0),
        ("NA", "Ü {x}.csv", "Ü {x}", "loaded", 0, 0),
    ]
    assert warehouse["T"].read().columns == ["a.1", "b"]
    assert collect_sorted_rows(warehouse["T"].read()) == [("1", "2"), ("6", None)]

    landing.import_files(warehouse, files, ",")
    assert warehouse["T"].read().count() == 4
    assert collect_sorted_rows(warehouse["defects"].read(), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]

    landing.import_files(
        warehouse, landing.files_in(spark, f"{root}/3"), ",", overwrite=True
    )
    assert collect_sorted_rows(warehouse["T"].read()) == [("3", "4", "5")]


@pytest.mark.parametrize("damage", ["vanished", "checksum"])
def test_unreadable_file_does_not_block_other_files(spark, tmp_path, warehouse, damage):
    root = write_files(tmp_path / "in", {"Good.csv": "a\n1", "Bad.csv": "a\n2"})
    files = landing.files_in(spark, root)
    if damage == "vanished":
        files[0] = files[0]._replace(path=files[0].path.replace("/in/", "/gone/"))
    else:
        write_files(tmp_path / "in", {".Bad.csv.crc": b"crc\0\0\0\2\0\1\2\3\4"})
    report_df = landing.import_files(warehouse, files, ",")
    assert collect_sorted_rows(report_df, "table_name", "status") == [
        ("Bad", "failed"),
        ("Good", "loaded"),
    ]


def test_imports_hidden_files_and_paths_with_special_characters(
    spark, tmp_path, warehouse
):
    paths = ["2022-07-01T10:00/T.csv", "10:30 [b]/T.csv", "_late/T.csv"]
    paths += ["d/.T.csv", "d/_T.csv", "d/a:b.csv"]
    root = write_files(tmp_path / "in", dict.fromkeys(paths, "a\n1\n2,3"))
    report_df = landing.import_files(
        warehouse, landing.delivered_files(spark, root), ","
    )
    expected = [(*path.split("/"), "loaded", 1, 1) for path in paths]
    assert collect_sorted_rows(report_df.drop("table_name")) == sort_rows(expected)
    counts = {name: df.count() for name, df in warehouse.read_all().items()}
    assert counts == {"T": 3, ".T": 1, "_T": 1, "a:b": 1, "defects": 6}


def test_corrupt_file_does_not_trigger_reread_of_other_groups(
    spark, tmp_path, warehouse, monkeypatch
):
    paths_read = []
    original_read_lines = landing.read_lines
    monkeypatch.setattr(landing, "FILES_PER_GROUP", 2)
    monkeypatch.setattr(
        landing,
        "read_lines",
        lambda s, p: paths_read.extend(p) or original_read_lines(s, p),
    )
    files = {f"{name}.csv": f"{name}\n1\n2,3" for name in "ABCDE"}
    root = write_files(
        tmp_path / "in", files | {".E.csv.crc": b"crc\0\0\0\2\0\1\2\3\4"}
    )
    report_df = landing.import_files(warehouse, landing.files_in(spark, root), ",")
    assert collect_sorted_rows(report_df.where("status != 'loaded'"), "table_name") == [
        ("E",)
    ]
    assert sorted(path[-5:] for path in paths_read) == list(files)
    assert [warehouse[name].read().columns for name in "AD"] == [["A"], ["D"]]
    assert collect_sorted_rows(warehouse["defects"].read(), "id", "table_name") == [
        *enumerate("ABCD", 1)
    ]


def test_importing_no_files_produces_empty_report_and_defect_log(warehouse):
    assert landing.import_files(warehouse, [], ",").count() == 0
    assert warehouse["defects"].read().count() == 0


def test_header_names_are_made_unique():
    assert make_unique_column_names(["a", "A", "", "a"]) == [
        "a",
        "A.1",
        "Unnamed: 2",
        "a.2",
    ]


def test_append_matches_columns_by_position(frame, warehouse):
    landing.append_table(warehouse["T"], frame("a string, b string", ("1", "2")))
    assert collect_sorted_rows(
        landing.append_table(warehouse["T"], frame("b int", (3,)))
    ) == [("1", "2"), ("3", None)]
    with pytest.raises(ValueError):
        landing.append_table(warehouse["T"], frame("a int, b int, c int"))


@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
def test_exports_round_trip_losslessly(spark, frame, tmp_path, delimiter):
    rows = [
        (text, text, date(2019, 3, 5), Decimal("-0.0001"), 1e-7)
        for text in EDGE_CASE_STRINGS
    ]
    rows.append((None,) * 5)
    df = frame(
        "`Unit Price` string, b string, day date, amount decimal(19,4), lon double",
        *rows,
    )
    for _ in range(2):
        exports.export_tables(spark, {"T": df}, str(tmp_path), delimiter)
    for fmt in exports.FORMATS:
        result_df = exports.read_export(
            spark, f"{tmp_path}/{fmt}/T", fmt, df.schema, delimiter
        )
        assert collect_sorted_rows(result_df) == sort_rows(rows)

    records = []
    for path in tmp_path.glob("csv/T/part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, delimiter=delimiter)
        assert header == df.columns
        records += data_rows
    assert sorted(record[1] for record in records) == sorted(["", *EDGE_CASE_STRINGS])


def test_json_export_keeps_null_fields_and_empty_csv_keeps_header(frame, tmp_path):
    exports.export_json(frame("k string, v int", ("007", None)), f"{tmp_path}/json")
    exports.export_csv(frame("k string, v int"), f"{tmp_path}/csv", "\t")
    contents = {
        fmt: "".join(p.read_text() for p in tmp_path.glob(f"{fmt}/part-*"))
        for fmt in ("json", "csv")
    }
    assert (json.loads(contents["json"]), contents["csv"]) == (
        {"k": "007", "v": None},
        "k\tv\n",
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": "mine"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            exports.export_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "Numbers")
    exports.export_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="made up"):
        exports.export_parquet(
            spark.range(9).where("id < 8 OR raise_error('made up')"), path
        )
    assert spark.read.parquet(path).count() == 3


def test_republishing_refreshes_catalog_tables(spark, warehouse):
    for expected in (2, 4):
        warehouse["SalesOrders"].append(spark.range(2))
        catalog.publish_tables(warehouse, "published_twice")
        tables = catalog.schema_tables(spark, "published_twice")
        assert {name: df.count() for name, df in tables.items()} == {
            "SalesOrders": expected
        }


def test_publishes_warehouse_with_relative_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    warehouse["Numbers"].replace(spark.range(3))
    catalog.publish_tables(warehouse, "relative_path")
    assert catalog.scan_table(spark, "relative_path", "Numbers").count() == 3


def test_detects_header_drift_relative_to_first_file(spark, tmp_path):
    headers = ["a,b,c", '"a",b,c', "a,c,b", "a,B", "a,b,c,d"]
    root = write_files(
        tmp_path, {f"d{i}/T.csv": f"{h}\n1,2" for i, h in enumerate(headers)}
    )
    scanned, _ = landing.scan_files(spark, landing.delivered_files(spark, root), ",")
    assert collect_sorted_rows(scanned.header_drift().drop("file_name")) == [
        ("d2", 2, "b", "c", "moved"),
        ("d2", 3, "c", "b", "moved"),
        ("d3", 2, "b", "B", "renamed"),
        ("d3", 3, "c", None, "missing"),
        ("d4", 4, None, "d", "extra"),
    ]


def test_database_appends_by_position_and_reads_each_row_once(spark, frame):
    database = create_embedded_database(spark, "tests")
    rows = [(text, None) for text in EDGE_CASE_STRINGS] + [(None, None), ("", "007")]
    database.append(frame("`Unit Price` string, b string", *rows), "by_position")
    database.append(frame("b string", ("short",)), "by_position")
    assert collect_sorted_rows(database.read(spark, "by_position")) == sort_rows(
        [*rows, ("short", None)]
    )


def test_database_read_is_partitioned_by_key_range(spark, frame):
    database = create_embedded_database(spark, "ranges")
    rows = [*zip(range(-5, 50)), (None,)]
    database.append(frame("id bigint", *rows), "numbers")
    result_df = database.read_ranges(spark, "numbers", "id")
    assert collect_sorted_rows(result_df) == sort_rows(rows)
    assert (
        result_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )


def test_task_that_commits_twice_does_not_duplicate_rows(spark, frame, monkeypatch):
    database = create_embedded_database(spark, "retries")
    original_write = Database._write

    def write_with_one_retry(self, rows, table, mode):
        original_write(self, rows, table, mode)
        if mode == "append":
            monkeypatch.undo()
            original_write(self, rows, table, mode)

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    database.append(frame("a string", ("x",)), '"Once"')
    tables = database.schema_tables(spark, "APP")
    assert {name: collect_sorted_rows(df) for name, df in tables.items()} == {
        "Once": [("x",)]
    }


def test_database_settings_are_read_from_session_config(spark, configure):
    assert Database.from_session(spark) is None
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/sales",
        "password": "made-up",
        "connections": "3",
    }
    configure({f"spark.salesmart.jdbc.{key}": value for key, value in settings.items()})
    database = Database.from_session(spark)
    assert database == Database(settings["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)


def test_malformed_map_documents_are_quarantined(tmp_path, warehouse):
    malformed_docs = [
        "not JSON",
        '{"relation_id": 2, "tags":',
        '{"relation_id": "three"}',
    ]
    valid_doc = json.dumps(
        {"relation_id": 1, "tags": {"name": "Élan"}, "members": [None]}
    )
    root = write_files(
        tmp_path / "in", {"a.json": "\n".join([valid_doc, *malformed_docs])}
    )
    features_df = import_map_features(warehouse, root)
    assert collect_sorted_rows(features_df, "relation_id", "tags") == [
        (1, {"name": "Élan"})
    ]
    quarantined_df = warehouse["MapFeaturesQuarantine"].read()
    assert collect_sorted_rows(quarantined_df, "contents") == sort_rows(
        list(zip(malformed_docs))
    )

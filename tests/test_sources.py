"""Test CSV folders, the journal, keyed tables and scratch storage."""

import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.session import temporary_settings
from lapledger.sources.csv_folders import (
    MissingColumnError,
    read_csv,
    scan_csv,
    write_csv,
)
from lapledger.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tests.support import assert_same_rows, make_timestamp, collect_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = 'N\0\r\n"\\, #\t\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(4)
            for chars in product(special_chars, repeat=n)
        ),
    ]
    rows = [
        (text, index / 7, make_timestamp(index / 1e6), text)
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, number double, at timestamp, last string"
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), rows, tolerance=0)


def test_write_csv_overwrites_only_previous_exports(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path))
    assert read_csv(spark, str(tmp_path), "id bigint").count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("multiline", [False, True])
def test_scan_resolves_columns_from_each_file_header(spark, tmp_path, multiline):
    contents = {
        "plain.csv": 'a,b\n01,"x, ""y"""\n2,\n',
        "re ordered.csv": '\N{BYTE ORDER MARK}"b",extra,a\r\n\\N,-,3\r\nshort\r\nz,-,4,long\r\n',
        "header-only.csv": "a,b",
        "empty.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        ("01", 'x, "y"'),
        ("2", None),
        ("3", "\\N"),
        (None, "short"),
        ("4", "z"),
    ]
    assert_same_rows(scan_csv(spark, str(tmp_path), ["a", "b"], multiline), expected)


def test_scan_reports_file_with_missing_column(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_text("a,c\n1,2\n")
    with pytest.raises(MissingColumnError, match=r"no column b in .*bad\.csv"):
        scan_csv(spark, str(tmp_path), ["a", "b"])


def test_scan_raises_missing_column_error_for_empty_folder(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="no column a, b in"):
        scan_csv(spark, str(tmp_path), ["a", "b"])


def test_scan_reads_headers_without_reading_entire_file(spark, tmp_path):
    # The file is deliberately truncated, so a full read would fail.
    lines = "a,b\n" + "".join(f"{n},x\n" for n in range(2_000_000))
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(lines.encode(), 1)[:-100])
    assert scan_csv(spark, str(tmp_path), ["b", "a"]).first() == ("x", "0")


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "a,b\n" + "".join(f"{n},x\n" for n in range(5000))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = scan_csv(spark, str(tmp_path / "large.csv"), ["a"])
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(df, [(str(n),) for n in range(5000)])


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])


def test_keyed_table_is_correct_after_repeated_upserts_and_compaction(spark, table):
    expected = {}
    for batch in range(30):
        changes = [
            (batch % 7, batch, False),
            (None, batch, False),
            ((batch + 3) % 7, None, True),
        ]
        df = spark.createDataFrame(
            changes, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
        )
        table.upsert(df.coalesce(1), batch=batch)
        expected.update({batch % 7: batch, None: batch})
        expected.pop((batch + 3) % 7, None)
    assert_same_rows(table.read(), expected.items())
    assert len(table.read().inputFiles()) < 15

    table.compact()
    assert_same_rows(table.read(), expected.items())
    assert len(table.read().inputFiles()) == 1
    assert table.progress == {"batch": 29}


def test_failed_upsert_leaves_table_unchanged(spark, table):
    df = spark.range(100).selectExpr("int(id) AS key", "0 AS value")
    table.upsert(df, batch=1)
    failing_expr = F.when(F.col("key") < 90, 1).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(df.withColumn("value", failing_expr), batch=2)
    assert_same_rows(table.read(), collect_rows(df))
    assert table.progress == {"batch": 1}


@pytest.mark.parametrize("wanted", [[], [3, 3, 4], [None, 3], list(range(400))])
def test_read_matching_returns_rows_for_requested_keys(spark, table, wanted):
    stored_rows = [(key, 0) for key in (None, *range(0, 600, 3))]
    table.upsert(spark.createDataFrame(stored_rows, "key int, value int"))
    actual = table.read_matching(
        spark.createDataFrame([(key,) for key in wanted], "key int")
    )
    assert_same_rows(actual, [row for row in stored_rows if row[0] in wanted])


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone-elses.txt").write_text("keep me")
    snapshot_dir = Path(scratch.snapshot(spark.range(3)).folder.path)
    assert snapshot_dir.exists() and snapshot_dir.is_relative_to(checkpoint_dir)
    scratch.remove_scratch_folders(spark)
    assert not snapshot_dir.exists()
    assert (checkpoint_dir / "someone-elses.txt").exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))

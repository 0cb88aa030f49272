"""Tests for persisted tables under repeated, out-of-order and partial runs."""

import csv
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.plans.stores.amendments import AmendedResults, results_merge_amendments
from lapledger.plans.stores.current_stops import (
    MeanPitTimeStore,
    PitStopStore,
    avg_pit_stop_incremental,
    pit_stops_upsert,
)
from lapledger.plans.stores.exports import (
    EntryTable,
    entry_table_by_year,
    pit_stops_sorted_export,
)
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.tables import read_table
from lapledger.sql_statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_records,
)

BACKLOG_END = datetime(2021, 11, 20, tzinfo=UTC)
STOP_REPORT_COLUMNS = "race_id driver_id stop_no duration loaded_at"


def split_by_arrival(df: DataFrame, cutoff: datetime) -> list[DataFrame]:
    return [
        df.filter(F.col("loaded_at") < cutoff),
        df.filter(F.col("loaded_at") >= cutoff),
    ]


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_pit_stop_merge_is_idempotent_and_order_independent(
    spark, awkward_source, tmp_path
):
    early_df, late_df = split_by_arrival(
        read_table(spark, awkward_source, "pit_stops"), BACKLOG_END
    )
    for batch_df in (late_df, early_df, late_df):
        PitStopStore(spark, str(tmp_path)).merge(batch_df)

    store = PitStopStore(spark, str(tmp_path))
    assert_matches_sql(
        store.current.read(), awkward_source, load_statement(pit_stops_upsert)
    )
    null_key_clause = (
        "FROM pit_stops WHERE race_id IS NULL OR driver_id IS NULL OR stop_no IS NULL"
    )
    expected_sql = f"SELECT *, count(*) AS copies {null_key_clause} GROUP BY ALL"
    assert_matches_sql(store.quarantine.read(), awkward_source, expected_sql)


def test_refresh_rewrites_only_affected_means_and_is_idempotent(
    spark, make_source, tmp_path
):
    reports = make_records(
        STOP_REPORT_COLUMNS,
        (1, 1, 1, "20", make_timestamp(0)),
        (1, 1, 2, "90", make_timestamp(0)),
        (1, 2, 1, "25", make_timestamp(0)),
        (1, 1, 2, "30", make_timestamp(10)),
    )
    pit_stops_df = read_table(spark, make_source(pit_stops=reports), "pit_stops")
    store_dir = tmp_path / "store"
    early_df, _ = split_by_arrival(pit_stops_df, make_timestamp(10))
    MeanPitTimeStore(spark, str(store_dir)).catch_up(early_df)
    store = MeanPitTimeStore(spark, str(store_dir))
    initial_files = set(store.means.read().inputFiles())
    assert_same_rows(store.means.read(), [(1, 1, 2, 55.0, 1), (2, 1, 1, 25.0, 1)])

    store.catch_up(pit_stops_df)
    assert_same_rows(store.means.read(), [(1, 1, 2, 25.0, 2), (2, 1, 1, 25.0, 1)])
    assert (
        spark.read.parquet(
            *set(store.means.read().inputFiles()) - initial_files
        ).count()
        == 1
    )

    files_before_rerun = list_files(store_dir)
    store.catch_up(pit_stops_df)
    store.catch_up(early_df)
    assert list_files(store_dir) == files_before_rerun


@pytest.mark.parametrize("delay", [0, 5], ids=["same-instant", "later"])
def test_upsert_writes_only_changed_rows(spark, make_source, tmp_path, delay):
    initial_rows = [
        (1, driver_id, 1, "20", make_timestamp(0)) for driver_id in range(500)
    ]
    all_rows = [
        *initial_rows,
        (1, 7, 1, "21", make_timestamp(delay)),
        (1, None, 1, "22", make_timestamp(delay)),
    ]
    before_df, after_df = (
        pit_stops_upsert(
            spark,
            make_source(pit_stops=make_records(STOP_REPORT_COLUMNS, *rows)),
            str(tmp_path / "t"),
        )
        for rows in (initial_rows, all_rows)
    )
    assert_same_rows(after_df.groupBy("duration").count(), [("20", 499), ("21", 1)])
    assert (
        spark.read.parquet(
            *set(after_df.inputFiles()) - set(before_df.inputFiles())
        ).count()
        == 1
    )
    assert PitStopStore(spark, str(tmp_path / "t")).quarantine.read().count() == 1


def test_incremental_mean_includes_late_report_at_high_water_mark(
    spark, make_source, tmp_path
):
    initial_rows = [
        (1, 1, 1, "20", make_timestamp()),
        (1, 2, 1, "40", make_timestamp()),
        (1, 2, 1, "39", make_timestamp()),
    ]
    for rows in (initial_rows, [*initial_rows, (1, 1, 2, "30", make_timestamp())]):
        source = make_source(pit_stops=make_records(STOP_REPORT_COLUMNS, *rows))
        means_df = avg_pit_stop_incremental(spark, source, str(tmp_path / "store"))
    assert_same_rows(means_df, [(1, 1, 2, 25.0, 2), (2, 1, 1, 40.0, 1)])


def test_refresh_recovers_from_failure_between_table_writes(
    spark, make_source, tmp_path, monkeypatch
):
    reports = make_records(
        STOP_REPORT_COLUMNS,
        (1, 1, 1, "20", make_timestamp(0)),
        (1, 1, 2, "30", make_timestamp(0)),
    )
    store_dir = str(tmp_path / "store")
    avg_pit_stop_incremental(spark, make_source(pit_stops=reports[:1]), store_dir)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "merge")
        avg_pit_stop_incremental(spark, make_source(pit_stops=reports), store_dir)
    means_df = avg_pit_stop_incremental(
        spark, make_source(pit_stops=reports), store_dir
    )
    assert_same_rows(means_df, [(1, 1, 2, 25.0, 2)])


def test_merge_includes_late_results_and_amendments_at_high_water_mark(
    spark, make_source, tmp_path
):
    results = make_records(
        "result_id loaded_at",
        *((result_id, make_timestamp()) for result_id in (1, 2, 3)),
    )
    amendments = make_records(
        "amendment_id result_id kind position_order issued_at loaded_at",
        (1, 1, "upsert", "5", make_timestamp(), make_timestamp()),
        (2, 9, "upsert", "6", make_timestamp(), make_timestamp()),
        (3, 2, "delete", None, make_timestamp(), make_timestamp()),
    )
    for n_loaded in (2, 3):
        source = make_source(
            results=results[:n_loaded], result_amendments=amendments[:n_loaded]
        )
        amended_df = results_merge_amendments(spark, source, str(tmp_path / "store"))
    assert_same_rows(
        amended_df.select("result_id", "position_order"),
        [(1, "5"), (3, None), (9, "6")],
    )


@pytest.mark.parametrize("other_arrival", [None, make_timestamp()])
def test_initial_load_includes_rows_with_null_loaded_at(
    spark, make_source, other_arrival
):
    source = make_source(
        results=make_records("result_id loaded_at", (1, None), (2, other_arrival))
    )
    assert_same_rows(
        results_merge_amendments(spark, source).select("result_id"), [(1,), (2,)]
    )


def test_entry_table_rerun_detects_changed_year_partitions(
    spark, make_source, tmp_path
):
    table_dir = tmp_path / "entries"

    def refresh_entry_years(races: list[tuple], results: list[tuple]) -> DataFrame:
        source = make_source(
            races=make_records("race_id year", *races),
            results=make_records("result_id race_id", *results),
        )
        return entry_table_by_year(spark, source, str(table_dir)).select(
            "result_id", "year"
        )

    races, results = [(1, 2019), (2, 2020), (3, 2022)], [(1, 1), (2, 2)]
    refresh_entry_years(races, results)
    initial_partition_files = list_files(table_dir / "year=2019")

    results += [(3, 3), (4, 2), (5, 4)]
    matched_rows = [(1, 2019), (2, 2020), (3, 2022), (4, 2020)]
    assert_same_rows(refresh_entry_years(races, results), [*matched_rows, (5, None)])
    assert_same_rows(
        refresh_entry_years([*races, (4, 2022)], results), [*matched_rows, (5, 2022)]
    )
    assert list_files(table_dir / "year=2019") == initial_partition_files


def test_out_of_order_upsert_does_not_restore_deleted_result(
    spark, make_source, tmp_path
):
    amendments = make_records(
        "amendment_id result_id kind position_order issued_at loaded_at",
        (2, 1, "delete", None, make_timestamp(5), make_timestamp(10)),
        (1, 1, "upsert", "9", make_timestamp(4), make_timestamp(20)),
        (3, 3, "UPSERT", "3", make_timestamp(6), make_timestamp(20)),
        (4, 2, "note", "7", make_timestamp(7), make_timestamp(20)),
    )
    results = make_records("result_id position_order", (1, "1"), (2, "2"))
    source = make_source(results=results, result_amendments=amendments)
    store = AmendedResults(spark, str(tmp_path / "store"))
    for batch_df in split_by_arrival(
        read_table(spark, source, "result_amendments"), make_timestamp(15)
    ):
        store.load(read_table(spark, source, "results"))
        store.amend(batch_df)

    current_df = store.read().select("result_id", "position_order", "amended")
    assert_same_rows(current_df, [(2, "2", False), (3, "3", True)])
    assert_same_rows(
        store.quarantine.read().select("amendment_id", "kind"), [(4, "note")]
    )


def test_rebuilding_year_preserves_other_partitions(spark, make_source, tmp_path):
    races = make_records(
        "race_id year race_date",
        (1, 2020, date(2020, 5, 1)),
        (2, 2021, date(2021, 5, 1)),
    )

    def make_source_with_results(*results: tuple) -> str:
        return make_source(
            races=races, results=make_records("result_id race_id", *results)
        )

    table_dir = tmp_path / "entries"
    table = EntryTable(spark, str(table_dir))
    table.catch_up(make_source_with_results((1, 1), (2, 2), (3, None)))
    initial_partition_files = list_files(table_dir / "year=2020")

    table.rebuild(make_source_with_results((2, 2), (4, 2), (5, 1)), [2021])
    years_df = table.read().select("result_id", "year")
    assert_same_rows(years_df, [(1, 2020), (2, 2021), (3, None), (4, 2021)])

    table.rebuild(make_source_with_results(), [2021])
    assert_same_rows(table.read().select("result_id", "year"), [(1, 2020), (3, None)])
    assert list_files(table_dir / "year=2020") == initial_partition_files


@pytest.mark.usefixtures("large_data_plans")
def test_sorted_export_is_ordered_across_part_files(spark, sample_source, tmp_path):
    n_rows = pit_stops_sorted_export(spark, sample_source, str(tmp_path)).count()
    part_files = sorted(tmp_path.glob("part-*"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert [int(row["row_no"]) for row in rows] == list(range(1, n_rows + 1))

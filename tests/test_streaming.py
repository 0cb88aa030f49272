"""Tests for streaming jobs across micro-batches, restarts and replays."""

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapledger.session import temporary_settings
from lapledger.sources.tables import SCHEMAS, table_path
from lapledger.sql_statements import load_statement
from lapledger.streaming import classifications, pit_lane
from lapledger.streaming.ingest import ingest_pit_stop_files
from lapledger.streaming.job import (
    TRACK_STATE_ROWS_KEY,
    ROCKSDB_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    Pace,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_records,
)

SOURCE_TABLES_BY_JOB = {
    pit_lane.stream_avg_pit_stop: ["pit_stops"],
    pit_lane.stream_pit_stop_dedup: ["pit_stops"],
    pit_lane.stream_pit_lane_windows: ["pit_stops"],
    pit_lane.stream_pit_waves: ["pit_stops"],
    classifications.stream_wins_extremes: ["driver_standings"],
    classifications.stream_stops_with_results: ["pit_stops", "results"],
    classifications.stream_race_ages: ["results"],
    ingest_pit_stop_files: ["csv_files"],
}


class Landing:
    """A source directory that receives files one at a time, with a sibling job directory."""

    def __init__(self, root: Path):
        self.source = str(root / "source")
        self.folder = str(root / "job")
        Path(self.source).mkdir()

    def deliver(self, table_name: str, rows: pa.Table) -> None:
        table_dir = Path(table_path(self.source, table_name))
        table_dir.mkdir(exist_ok=True)
        pq.write_table(rows, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def deliver_stops(self, *rows: tuple) -> None:
        stops = make_records("race_id stopped_at loaded_at", *rows)
        self.deliver("pit_stops", make_arrow_table("pit_stops", stops))

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.folder).glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in [
                *commits_dir.glob(f"{last_batch_id}*"),
                *commits_dir.glob(f".{last_batch_id}.*"),
            ]:
                path.unlink()


@pytest.fixture
def landing(tmp_path: Path) -> Landing:
    return Landing(tmp_path)


@pytest.fixture
def started_queries(monkeypatch: pytest.MonkeyPatch) -> list[StreamingQuery]:
    """Capture the queries a test starts so their progress can be read after they terminate."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture(writer: DataStreamWriter, **options: str) -> StreamingQuery:
        queries.append(original_start(writer, **options))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture)
    return queries


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_output_matches_sql_across_batches_restarts_and_replay(
    spark, awkward_source, landing, job
):
    for table_name in SCHEMAS.keys() - SOURCE_TABLES_BY_JOB[job]:
        shutil.copy(table_path(awkward_source, table_name), landing.source)
    for start, end in pairwise([0, 0.3, 0.55, 1]):
        for table_name in SOURCE_TABLES_BY_JOB[job]:
            rows = pq.read_table(table_path(awkward_source, table_name))
            rows = rows.sort_by(
                "delivered_at" if table_name == "csv_files" else "loaded_at"
            )
            landing.deliver(
                table_name, rows[int(start * len(rows)) : int(end * len(rows))]
            )
        if end == 1:
            landing.forget_last_commit()
        result_df = job(spark, landing.source, landing.folder, Pace(files_per_batch=1))
    assert_matches_sql(result_df, awkward_source, load_statement(job))


def test_watermark_follows_arrival_time_despite_future_dated_stop(spark, landing):
    landing.deliver_stops((1, make_timestamp(hours=9000), make_timestamp(0)))
    landing.deliver_stops((1, make_timestamp(hours=4), make_timestamp(hours=4)))
    landing.deliver_stops((1, make_timestamp(hours=2), make_timestamp(hours=4)))
    windows_df = pit_lane.stream_pit_lane_windows(
        spark, landing.source, landing.folder, Pace(1)
    )
    assert windows_df.count() == 6

    offsets_dir = Path(landing.folder, "checkpoints", "updates", "offsets")
    second_watermark_ms, third_watermark_ms = (
        json.loads((offsets_dir / batch_id).read_text().splitlines()[1])[
            "batchWatermarkMs"
        ]
        for batch_id in ("1", "2")
    )
    assert third_watermark_ms - second_watermark_ms == 4 * 3_600_000


def test_running_job_ingests_new_files(spark, landing):
    def deliver_and_wait(query) -> None:
        landing.deliver_stops((1, make_timestamp(), make_timestamp()))
        query.processAllAvailable()

    landing.deliver_stops((1, make_timestamp(), make_timestamp()))
    trigger = Pace(interval="200 milliseconds")
    with temporary_settings(
        spark, {STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(
            pit_lane.stream_avg_pit_stop, spark, landing.source, landing.folder, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                deliver_and_wait(query)
                deliver_and_wait(query)
            finally:
                query.stop()
    assert_same_rows(future.result(), [(None, 1, 3, 0, None)])


def test_join_skips_state_store_read_before_write(
    spark, awkward_source, started_queries
):
    job = classifications.stream_stops_with_results
    for settings in ({TRACK_STATE_ROWS_KEY: "true"}, {}):
        with temporary_settings(
            spark, {STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER, **settings}
        ):
            assert_matches_sql(
                job(spark, awkward_source), awkward_source, load_statement(job)
            )
    tracked_metrics, untracked_metrics = (
        query.lastProgress.stateOperators[0].customMetrics for query in started_queries
    )
    assert (
        tracked_metrics["rocksdbGetCount"] - untracked_metrics["rocksdbGetCount"]
        == untracked_metrics["rocksdbPutCount"]
        > 0
    )


def test_join_resumes_from_row_tracked_state_with_null_keys_and_duplicates(
    spark, landing
):
    def deliver(table_name: str, extra_columns: str, *rows: tuple) -> None:
        records = make_records(f"race_id driver_id loaded_at {extra_columns}", *rows)
        landing.deliver(table_name, make_arrow_table(table_name, records))

    def run_join(settings: dict[str, str]):
        with temporary_settings(
            spark, {STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER, **settings}
        ):
            return classifications.stream_stops_with_results(
                spark, landing.source, landing.folder
            )

    stop = (1, 1, make_timestamp(), None)
    null_key_stop = (1, None, make_timestamp(), "20")
    deliver("pit_stops", "duration", stop, stop, null_key_stop)
    deliver("results", "result_id")
    assert_same_rows(run_join({TRACK_STATE_ROWS_KEY: "true"}), [])

    on_time_result = (1, 1, make_timestamp(hours=72), 7, "")
    late_result = (1, 1, make_timestamp(1, hours=72), 8, "2")
    deliver(
        "results",
        "result_id position_order",
        (1, None, make_timestamp(), 6, "1"),
        on_time_result,
        late_result,
    )
    assert_same_rows(run_join({}), [(7, 1, 1, None, None, None)] * 2)


def test_late_report_merges_two_pit_waves(spark, landing):
    def run_pit_waves():
        return pit_lane.stream_pit_waves(spark, landing.source, landing.folder)

    landing.deliver_stops(
        (1, make_timestamp(0), make_timestamp(0)),
        (1, make_timestamp(120), make_timestamp(120)),
    )
    assert run_pit_waves().count() == 2
    landing.deliver_stops(
        (1, make_timestamp(60), make_timestamp(500)),
        (1, make_timestamp(-60), make_timestamp(500)),
    )
    assert_same_rows(
        run_pit_waves(), [(1, make_timestamp(-60), make_timestamp(120), 4)]
    )


def test_late_and_undated_reports_are_routed_to_late_table(spark, landing):
    on_time_row = (1, make_timestamp(), make_timestamp(hours=168))
    late_rows = [
        (2, make_timestamp(), make_timestamp(1e-6, hours=168)),
        (3, None, make_timestamp()),
    ]
    landing.deliver_stops(on_time_row, *late_rows)
    assert (
        pit_lane.stream_pit_stop_dedup(spark, landing.source, landing.folder).count()
        == 1
    )
    late_df = spark.read.parquet(f"{landing.folder}/late")
    assert_same_rows(late_df.select("race_id", "stopped_at", "loaded_at"), late_rows)


def test_wins_extremes_applies_downward_correction_and_ignores_stale_row(
    spark, landing
):
    columns = "standing_id race_id driver_id wins loaded_at"
    for rows in (
        [(1, 1, 1, "10", make_timestamp(0)), (2, 1, 2, "9", make_timestamp(0))],
        [(4, 1, 1, "3", make_timestamp(20))],
        [(3, 1, 1, "12", make_timestamp(10))],
    ):
        standings = make_arrow_table("driver_standings", make_records(columns, *rows))
        landing.deliver("driver_standings", standings)
    extremes_df = classifications.stream_wins_extremes(
        spark, landing.source, landing.folder, Pace(1)
    )
    assert_same_rows(extremes_df, [(1, 2, 2, 9, 1, 3)])


def test_malformed_lines_are_quarantined_with_raw_text(spark, landing):
    # The malformed lines are synthetic test data.
    body = 'raceId,driverId,duration\n1,2,21.5\n\n1,"2,3\n1,2\nx,2,3\n'
    files = make_records("file_id dataset body", (7, "pit_stops", body))
    landing.deliver("csv_files", make_arrow_table("csv_files", files))
    ingest_pit_stop_files(spark, landing.source, landing.folder)
    assert_same_rows(
        spark.read.parquet(f"{landing.folder}/pit_stops"), [(7, 2, 1, 2, "21.5")]
    )
    rejected_lines = [
        (4, "bad_quoting", '1,"2,3'),
        (5, "bad_field_count", "1,2"),
        (6, "bad_id", "x,2,3"),
    ]
    quarantine_df = spark.read.parquet(f"{landing.folder}/quarantine")
    assert_same_rows(quarantine_df, [(7, *line) for line in rejected_lines])

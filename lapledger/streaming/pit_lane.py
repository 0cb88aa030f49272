"""Streaming metrics for pit-stop reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import floor_div
from lapledger.functions.parsing import parse_clock_millis
from lapledger.operators.timelines import sessionize_intervals
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.sources.keyed_table import TOMBSTONE_COLUMN
from lapledger.streaming.job import (
    CATCH_UP_TRIGGER,
    Pace,
    StreamJob,
    from_shifted_time,
    is_on_time,
    to_micros,
    filter_on_time_stops,
)

REDELIVERY_PERIOD = timedelta(hours=168)
MONITORING_LATENESS = timedelta(hours=2)
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
WAVE_GAP = timedelta(seconds=60)


def stream_avg_pit_stop(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each driver's mean pit time per race, including arbitrarily late rows."""
    job = StreamJob(spark, folder, pace)
    avg_pit_times = facts.aggregate_entry_pit_times(job.feed(source, "pit_stops"))
    columns = ["driver_id", "race_id", "n_rows", "n_readable", "avg_duration"]
    return job.keep_current(avg_pit_times.select(columns), ENTRY_KEY)


def stream_pit_stop_dedup(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate pit-stop reports, dropping redeliveries but keeping corrections.

    State is retained for a week after each stop. Rows that arrive later than that, or have no
    timestamp, cannot be deduplicated and go to the ``late`` side table.
    """
    job = StreamJob(spark, folder, pace)
    stream = job.feed(source, "pit_stops")
    reports = (
        filter_on_time_stops(stream, REDELIVERY_PERIOD)
        .drop("loaded_at")
        .dropDuplicates()
    )
    late_reports = stream.filter(~is_on_time(REDELIVERY_PERIOD))
    return job.append(reports=reports.drop("clock"), late=late_reports)["reports"]


def stream_pit_lane_windows(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Monitor pit-lane load per race in ten-minute windows that slide every five minutes.

    Reports more than two hours late are ignored. A window is upserted as soon as it has a row, and
    again whenever it changes.
    """
    job = StreamJob(spark, folder, pace)
    stream = job.feed(source, "pit_stops").filter(all_not_null("race_id"))
    windows = (
        filter_on_time_stops(stream, MONITORING_LATENESS)
        .withColumn("ms", parse_clock_millis("duration"))
        .groupBy("race_id", F.window("clock", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            F.count("*").alias("n_stops"),
            facts.mean_seconds().alias("avg_seconds"),
            (F.max("ms") / 1000).alias("max_seconds"),
        )
        .withColumn("window", from_shifted_time("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return job.keep_current(windows, ["race_id", "window_start"])


def stream_pit_waves(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize pit stops into waves in which consecutive stops are at most a minute apart.

    Reports more than two hours late are ignored. A session window would shuffle all of a race's
    stops to one task and delay its last wave. Instead, stops are pre-aggregated to one interval per
    minute, which cannot span two waves. The intervals are then sessionized with the race's stored
    waves, so a late report can merge two waves into one.
    """
    job = StreamJob(spark, folder, pace)
    schema = "race_id bigint, first_at timestamp, last_at timestamp, n_stops bigint"
    waves = job.table("result", schema, ["race_id", "first_at"])
    stream = job.feed(source, "pit_stops").filter(
        all_not_null("race_id") & is_on_time(MONITORING_LATENESS)
    )
    return job.accumulate(
        stream.select("race_id", "stopped_at"), waves, "race_id", _compute_wave_changes
    )


def _compute_wave_changes(stored: DataFrame, stops: DataFrame) -> DataFrame:
    """Return new or extended waves, plus tombstones for the stored waves merged into them."""
    gap = to_micros(WAVE_GAP)
    intervals = stops.groupBy(
        "race_id", floor_div(F.unix_micros("stopped_at"), gap).alias("slot")
    ).agg(
        F.min("stopped_at").alias("first_at"),
        F.max("stopped_at").alias("last_at"),
        F.count("*").alias("n_stops"),
    )
    intervals = intervals.unionByName(stored, allowMissingColumns=True)
    is_stored = F.col("slot").isNull()
    waves = (
        sessionize_intervals(
            intervals,
            ["race_id"],
            F.unix_micros("first_at"),
            F.unix_micros("last_at"),
            gap,
        )
        .groupBy("race_id", "chain")
        .agg(
            F.min("first_at").alias("start"),
            F.max("last_at").alias("last_at"),
            F.sum("n_stops").alias("n_stops"),
            F.bool_and(is_stored).alias("unchanged"),
            F.collect_list(F.when(is_stored, F.col("first_at"))).alias("absorbed"),
        )
        .filter(~F.col("unchanged"))
    )
    waves = waves.withColumn(
        "first_at", F.explode(F.array_union(F.array("start"), "absorbed"))
    )
    return waves.withColumn(TOMBSTONE_COLUMN, F.col("first_at") != F.col("start"))

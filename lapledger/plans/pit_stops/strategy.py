"""Pit strategy: stints, stop counts, positions lost and undercuts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.operators.joins import join_lookup, salted_join
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, LAP_KEY
from lapledger.sources.tables import Source, read_tables

UNDERCUT_LAP_OFFSETS = [1, 2, 3]
"""How many laps later the car ahead may stop for the earlier stop to count as an undercut."""


def stint_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Split each driver's race into stints, the runs of laps between pit stops.

    Races with no recorded stops are excluded because their stints are unknown.
    """
    results, pit_stops = read_tables(spark, source, "results", "pit_stops")
    distance = F.col("distance")
    starts = facts.starts(facts.filter_to_reported_races(results, pit_stops)).filter(
        distance >= 1
    )
    valid_stop_laps = F.filter("stop_laps", lambda lap: (lap >= 1) & (lap < distance))
    previous_end = F.coalesce(F.get("ends", F.col("index") - 1), F.lit(0))
    return (
        facts.with_stop_laps(starts, pit_stops)
        .withColumn("ends", F.array_append(valid_stop_laps, distance))
        .select(*ENTRY_KEY, "ends", F.posexplode("ends").alias("index", "last_lap"))
        .select(
            *ENTRY_KEY,
            (F.col("index") + 1).alias("stint_no"),
            (previous_end + 1).alias("first_lap"),
            "last_lap",
            (F.col("last_lap") - previous_end).alias("n_laps"),
        )
    )


def stop_strategy_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate finishers' results by circuit and number of pit stops."""
    results, pit_stops, races, statuses = read_tables(
        spark, source, "results", "pit_stops", "races", "finish_statuses"
    )
    reported_races = facts.filter_to_reported_races(
        races.filter(all_not_null("circuit_id")), pit_stops
    )
    finishers = (
        results.join(
            statuses.filter(F.col("category") == "finished"), "status_id", "semi"
        )
        .select(*ENTRY_KEY, facts.position().alias("position"))
        .filter(all_not_null("driver_id", "position"))
        .join(reported_races.select("race_id", "circuit_id"), "race_id")
    )
    stop_counts = facts.collect_entry_stop_laps(pit_stops).select(
        *ENTRY_KEY, F.size("stop_laps").alias("n_stops")
    )
    position = F.col("position")
    return (
        join_lookup(finishers, stop_counts, ENTRY_KEY, "left")
        .groupBy("circuit_id", F.coalesce("n_stops", F.lit(0)).alias("n_stops"))
        .agg(
            F.count("*").alias("n_results"),
            F.count_if(facts.is_win(position)).alias("n_wins"),
            F.count_if(facts.is_podium(position)).alias("n_podiums"),
            F.avg(position).alias("mean_position"),
        )
    )


def pit_stop_places_lost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the positions lost between the lap before and the lap after each pit stop."""
    before = _position_after_stop(-1)
    after = _position_after_stop(1)
    return _load_stops_with_positions(spark, source).select(
        *LAP_KEY,
        before.alias("place_before"),
        after.alias("place_after"),
        (after - before).alias("places_lost"),
    )


def undercut_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Find drivers who pitted just before the car ahead, and whether the undercut succeeded.

    Each stop is also exploded into candidate responses to a stop one to three laps earlier.
    Attempts and responses are then equi-joined on race, lap and position, which avoids a cross
    join of each race's stops.
    """
    max_lap_offset = max(UNDERCUT_LAP_OFFSETS) + 1
    nearby_positions = F.map_filter(
        "places", lambda lap, _: F.abs(lap - F.col("lap")) <= max_lap_offset
    )
    stops = scratch.materialize(
        _load_stops_with_positions(spark, source).withColumn("places", nearby_positions)
    )
    delay = F.col("delay")
    attempts = stops.select(
        *LAP_KEY,
        F.col("lap").cast("bigint").alias("attempt_lap"),
        (_position_after_stop(-1).cast("bigint") - 1).alias("place_ahead"),
        F.array(
            [_position_after_stop(offset + 1) for offset in UNDERCUT_LAP_OFFSETS]
        ).alias("later_places"),
    )
    attempt_lap = F.col("lap").cast("bigint") - delay
    responses = (
        stops.select(
            "*", F.posexplode(F.lit(UNDERCUT_LAP_OFFSETS)).alias("delay_index", "delay")
        )
        .filter(
            F.col("previous_stop").isNull() | (F.col("previous_stop") < attempt_lap)
        )
        .select(
            "race_id",
            attempt_lap.alias("attempt_lap"),
            _position_after_stop(-delay - 1).cast("bigint").alias("place_ahead"),
            F.col("driver_id").alias("rival_id"),
            F.col("lap").alias("rival_lap"),
            _position_after_stop(1).alias("rival_place"),
            "delay_index",
        )
    )
    passed = F.get("later_places", F.col("delay_index")) < F.col("rival_place")
    join_keys = ["race_id", "attempt_lap", "place_ahead"]
    return salted_join(
        attempts, responses, join_keys, may_repeat=(False, False)
    ).select(*LAP_KEY, "rival_id", "rival_lap", passed.alias("passed"))


def _load_stops_with_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Load pit stops with a lap-to-position map (``places``) and the ``previous_stop`` lap.

    Entries with no lap position data are excluded.
    """
    pit_stops, lap_times = read_tables(spark, source, "pit_stops", "lap_times")
    position_by_lap = F.map_from_entries(
        F.collect_list(F.struct(F.col("lap").cast("bigint"), "place"))
    )
    entry_positions = (
        facts.get_lap_positions(lap_times)
        .groupBy(ENTRY_KEY)
        .agg(position_by_lap.alias("places"))
    )
    return (
        facts.collect_entry_stop_laps(
            facts.filter_to_reported_races(pit_stops, lap_times)
        )
        .join(entry_positions, ENTRY_KEY)
        .select("*", F.posexplode("stop_laps").alias("index", "lap"))
        .select(
            *LAP_KEY,
            "places",
            F.get("stop_laps", F.col("index") - 1).alias("previous_stop"),
        )
    )


def _position_after_stop(lap_offset: int | Column) -> Column:
    """Return the driver's position exactly ``lap_offset`` laps after the stop; null if missing."""
    return F.try_element_at("places", F.col("lap").cast("bigint") + lap_offset)

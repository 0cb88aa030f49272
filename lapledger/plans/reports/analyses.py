"""The six standard analyses, as transformations of the typed tables in ``sources.dataset``.

They keep their established definitions, quirks included, so that new metrics stay comparable with
published ones. ``corrected`` provides versions without the quirks. Ages are calculated at
``as_of``, which defaults to the run date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import DAYS_PER_COMMON_YEAR, age_in_days, whole_years
from lapledger.functions.parsing import parse_decimal, lexicographic_sort_key
from lapledger.operators.extremes import (
    value_at_max,
    value_at_min,
    compute_group_bounds,
    join_on_bound,
)
from lapledger.operators.joins import join_lookup, salted_join, with_prefix
from lapledger.session import get_shuffle_partitions

DRIVER_NAME_COLUMNS = ["driver_id", "forename", "surname"]

# A driver's means are collected in hash buckets of about 1,024, then sliced into chunks of 64.
_MAX_COLLECTED_MEANS = 1024
_PACK_SIZE = 64

# Maximum number of identical results per batch row, so large groups can be split across tasks.
_BATCH_SIZE = 64


def mean_pit_times(pit_stops: DataFrame) -> DataFrame:
    """Average the durations per driver and race, excluding clock-format values such as 1:02.5."""
    mean = F.avg(parse_decimal("duration"))
    return pit_stops.groupBy("driver_id", "race_id").agg(mean.alias("avg_duration"))


def join_positions_with_means(results: DataFrame, means: DataFrame) -> DataFrame:
    """Join each result to all of the driver's mean pit times, sorted lexicographically by position.

    This many-to-many join has a high fan-out, so rows are exploded only after the sort. Until
    then, a driver's means are shuffled as small arrays, once per batch of identical results.
    """
    packed = salted_join(
        _batch_results(results),
        _pack_means(means),
        ["driver_id"],
        may_repeat=(False, False),
    )
    # Position has low cardinality; the extra keys let even identical results span partitions.
    sort_keys = [
        lexicographic_sort_key("position_order"),
        "driver_id",
        F.get("race_id", 0),
        "n_earlier",
    ]
    pairs = F.flatten(
        F.array_repeat(F.arrays_zip("race_id", "avg_duration"), F.col("n_results"))
    )
    return (
        packed.repartitionByRange(
            get_shuffle_partitions(results.sparkSession), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("driver_id", "position_order", F.inline(pairs))
    )


def _batch_results(results: DataFrame) -> DataFrame:
    counts = results.groupBy("driver_id", "position_order").count()
    batch_offsets = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_BATCH_SIZE))
    n_results = F.least(F.col("count") - F.col("n_earlier"), F.lit(_BATCH_SIZE)).cast(
        "int"
    )
    return counts.withColumn("n_earlier", F.explode(batch_offsets)).select(
        "driver_id", "position_order", "n_earlier", n_results.alias("n_results")
    )


def _pack_means(means: DataFrame) -> DataFrame:
    """Chunk each driver's means into two parallel arrays, half the size of an array of structs."""
    fields = ["race_id", "avg_duration"]
    n_buckets = F.ceil(F.count("*") / _MAX_COLLECTED_MEANS).alias("n_parts")
    skewed_drivers = means.groupBy("driver_id").agg(n_buckets).filter("n_parts > 1")
    bucketed_means = (
        join_lookup(means, skewed_drivers, ["driver_id"], "left")
        .groupBy("driver_id", F.pmod(F.xxhash64("race_id"), F.col("n_parts")))
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("means"))
    )
    chunk_starts = F.sequence(F.lit(1), F.size("means"), F.lit(_PACK_SIZE))
    chunk = F.slice("means", F.col("first"), _PACK_SIZE)
    return bucketed_means.withColumn("first", F.explode(chunk_starts)).select(
        "driver_id", *(chunk[name].alias(name) for name in fields)
    )


def join_coded_positions_with_means(
    drivers: DataFrame, results: DataFrame, means: DataFrame
) -> DataFrame:
    """Return unsorted ``join_positions_with_means`` rows for known drivers, with stored codes."""
    positions = results.join(drivers, "driver_id").select(
        "driver_id", "code", "position_order"
    )
    return salted_join(
        positions, means, ["driver_id"], may_repeat=(True, False)
    ).select("driver_id", "code", "position_order", "race_id", "avg_duration")


def get_driver_names_and_ages(
    drivers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each driver's id, names and ``age_days``."""
    return drivers.select(
        *DRIVER_NAME_COLUMNS, age_in_days("dob", as_of).alias("age_days")
    )


def compute_entrant_age_bounds(
    drivers: DataFrame, results: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the maximum and minimum entrant age in days for each race."""
    entrants = results.join(get_driver_names_and_ages(drivers, as_of), "driver_id")
    return compute_group_bounds(entrants, ["race_id"], "age_days")


def find_oldest_and_youngest(
    drivers: DataFrame, results: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Join each race's max and min entrant age in days to all drivers that age, entrant or not."""
    ages = get_driver_names_and_ages(drivers, as_of)
    bounds = compute_entrant_age_bounds(drivers, results, as_of)
    pairs = bounds.filter(all_not_null(*bounds.columns))
    for prefix, bound in (("oldest", "max_age_days"), ("youngest", "min_age_days")):
        pairs = join_on_bound(
            pairs, bound, with_prefix(ages, f"{prefix}_"), f"{prefix}_age_days"
        )
    return pairs.select(
        "race_id",
        whole_years("oldest_age_days", DAYS_PER_COMMON_YEAR).alias("max_age"),
        *(f"oldest_{name}" for name in DRIVER_NAME_COLUMNS),
        whole_years("youngest_age_days", DAYS_PER_COMMON_YEAR).alias("min_age"),
        *(f"youngest_{name}" for name in DRIVER_NAME_COLUMNS),
    )


def find_most_and_fewest_wins(
    drivers: DataFrame, standings: DataFrame, as_text: bool = True
) -> DataFrame:
    """Find each race's drivers with the most and fewest wins. With ``as_text``, "9" > "10"."""
    sort_key = lexicographic_sort_key("wins") if as_text else F.col("wins")
    standing = F.struct(*DRIVER_NAME_COLUMNS, "wins")
    return (
        standings.filter(all_not_null("race_id"))
        .join(drivers, "driver_id")
        .groupBy("race_id")
        .agg(
            value_at_max(standing, sort_key, "driver_id").alias("top"),
            value_at_min(standing, sort_key, "driver_id").alias("worst"),
        )
        .select(
            "race_id",
            *flatten_driver_struct("top"),
            F.col("top.wins").alias("top_wins"),
            *flatten_driver_struct("worst"),
            F.col("worst.wins").alias("fewest_wins"),
        )
    )


def compute_age_ranges(
    drivers: DataFrame,
    races: DataFrame,
    results: DataFrame,
    pit_stops: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compute each race's whole-year age range among drivers who pitted in it and have any result.

    Only the race and driver ids of ``pit_stops`` are used, so mean pit times can be passed instead.
    """
    with_results = drivers.join(
        results.select("driver_id").distinct(), "driver_id", "semi"
    )
    ages = with_results.select(
        "driver_id", whole_years(age_in_days("dob", as_of)).alias("age")
    )
    entries = pit_stops.select("driver_id", "race_id").distinct()
    bounds = compute_group_bounds(entries.join(ages, "driver_id"), ["race_id"], "age")
    return races.join(bounds, "race_id").withColumn(
        "age_range", F.col("max_age") - F.col("min_age")
    )


def flatten_driver_struct(struct_col: str) -> list[Column]:
    """Flatten the id and name fields of ``struct_col`` into ``<struct_col>_<field>`` columns."""
    return [
        F.col(struct_col)[name].alias(f"{struct_col}_{name}")
        for name in DRIVER_NAME_COLUMNS
    ]

"""Column expressions and source table transformations shared across jobs.

Most of them deduplicate repeated and conflicting rows to one row per natural key. After that, the
row count of a single entry (one driver in one race) is bounded by the race length, so jobs can
safely hold an entry's laps in a window or an array. There is no such bound per race, circuit,
year or driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName, as_column, is_finite, all_not_null
from lapledger.functions.dates import (
    DAYS_PER_MEAN_YEAR,
    is_calendar_year,
    midseason_age_in_days,
)
from lapledger.functions.parsing import (
    CLOCK_TIME_PATTERN,
    parse_validated_clock_millis,
    parse_clock_millis,
    iso_date,
    matches,
    whole_number,
)
from lapledger.operators.joins import join_lookup, generate_group_pairs

ENTRY_KEY = ["race_id", "driver_id"]
LAP_KEY = [*ENTRY_KEY, "lap"]
STOP_KEY = [*ENTRY_KEY, "stop_no"]
SEASON_KEY = ["series_id", "year"]


def position() -> Column:
    """Parse the finishing position as an integer; null for non-numeric values such as ``NC``."""
    return whole_number("position_order")


def is_win(finish_position: Column) -> Column:
    """Return true for first place. A null position returns false, not null."""
    return finish_position.eqNullSafe(1)


def is_podium(finish_position: Column) -> Column:
    """Return true for a top-three finish. A null position returns null."""
    return finish_position.between(1, 3)


def points_or_zero() -> Column:
    """Return ``points`` with null and non-finite values replaced by 0."""
    return F.when(is_finite("points"), F.col("points")).otherwise(0.0)


def mean_seconds() -> Column:
    """Average column ``ms`` and convert to seconds. Summing integers is order-independent."""
    return F.avg("ms") / 1000


def mean_age() -> Column:
    """Average column ``age_days`` and convert to years."""
    return F.avg("age_days") / DAYS_PER_MEAN_YEAR


def starts(results: DataFrame) -> DataFrame:
    """Return one row per entry with its best ``position``, lowest team id and max ``distance``."""
    return (
        results.filter(all_not_null(*ENTRY_KEY))
        .groupBy(ENTRY_KEY)
        .agg(
            F.min(position()).alias("position"),
            F.min("constructor_id").alias("constructor_id"),
            F.max("laps").alias("distance"),
        )
    )


def get_starts_with_position(results: DataFrame) -> DataFrame:
    """Return the starts with a non-null position."""
    return starts(results).filter(all_not_null("position")).drop("distance")


def get_starts_with_date(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return the starts whose race has a date, with ``position`` and ``race_date``."""
    return (
        starts(results)
        .select(*ENTRY_KEY, "position")
        .join(get_race_dates(races), "race_id")
    )


def get_race_dates(races: DataFrame) -> DataFrame:
    """Return each race's ``race_date``, excluding nulls."""
    return races.select("race_id", "race_date").filter(all_not_null("race_date"))


def get_race_years(races: DataFrame) -> DataFrame:
    """Return each race's ``year``, excluding nulls."""
    return races.select("race_id", "year").filter(all_not_null("year"))


def get_season_rounds(races: DataFrame) -> DataFrame:
    """Return each race's season key and ``round_no``, excluding races missing either."""
    return races.select("race_id", *SEASON_KEY, "round_no").filter(
        all_not_null(*SEASON_KEY, "round_no")
    )


def get_birth_dates(drivers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the drivers with a valid birth date, parsed into ``born``."""
    birth_date = iso_date("dob").alias("born")
    return drivers.select("driver_id", birth_date, *extra_cols).filter(
        all_not_null("born")
    )


def compute_entrant_ages(
    results: DataFrame,
    races: DataFrame,
    birth_dates: DataFrame,
    period_cols: Sequence[str] = ("year",),
) -> DataFrame:
    """Compute ``age_days`` as of 1 July, once per driver in ``birth_dates`` and period raced."""
    race_periods = races.filter(is_calendar_year("year")).select(
        "race_id", *period_cols
    )
    entrants = (
        results.join(race_periods, "race_id")
        .select("driver_id", *period_cols)
        .distinct()
    )
    age_days = midseason_age_in_days("born", "year")
    return entrants.join(birth_dates, "driver_id").withColumn("age_days", age_days)


def filter_valid_times(df: DataFrame, time_col: str) -> DataFrame:
    """Keep the rows with a valid time in ``time_col`` and parse it into ``ms``."""
    return df.filter(matches(time_col, CLOCK_TIME_PATTERN)).withColumn(
        "ms", parse_validated_clock_millis(time_col)
    )


def get_timed_stops(pit_stops: DataFrame) -> DataFrame:
    """Return the pit stops with a valid duration, parsed into ``ms``. Duplicates are kept."""
    return filter_valid_times(pit_stops, "duration")


def aggregate_entry_pit_times(pit_stops: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_readable`` and ``avg_duration`` per entry, including null keys."""
    return (
        pit_stops.withColumn("ms", parse_clock_millis("duration"))
        .groupBy(ENTRY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("ms").alias("n_readable"),
            mean_seconds().alias("avg_duration"),
        )
    )


def deduplicate_stops(pit_stops: DataFrame) -> DataFrame:
    """Deduplicate pit stops to one row per entry and lap."""
    return pit_stops.filter(all_not_null(*LAP_KEY)).select(LAP_KEY).distinct()


def collect_entry_stop_laps(pit_stops: DataFrame) -> DataFrame:
    """Return one row per entry that pitted, with its sorted, distinct ``stop_laps``."""
    laps = F.sort_array(F.collect_set("lap"))
    return (
        pit_stops.filter(all_not_null(*LAP_KEY))
        .groupBy(ENTRY_KEY)
        .agg(laps.alias("stop_laps"))
    )


def with_stop_laps(entries: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Add ``stop_laps`` by race and driver, using an empty array for entries without a stop."""
    joined = entries.join(collect_entry_stop_laps(pit_stops), ENTRY_KEY, "left")
    return joined.withColumn("stop_laps", F.coalesce("stop_laps", F.array()))


def filter_to_reported_races(df: DataFrame, lap_records: DataFrame) -> DataFrame:
    """Filter to races with a non-null driver and lap in ``lap_records`` (stops or lap times)."""
    reported_races = (
        lap_records.filter(all_not_null(*LAP_KEY)).select("race_id").distinct()
    )
    return join_lookup(df, reported_races, ["race_id"], "semi")


def get_timed_laps(lap_times: DataFrame) -> DataFrame:
    """Return one row per entry and lap with a valid time, keeping the minimum as ``ms``."""
    valid_laps = filter_valid_times(
        lap_times.filter(all_not_null(*LAP_KEY)), "lap_time"
    )
    return valid_laps.groupBy(LAP_KEY).agg(F.min("ms").alias("ms"))


def get_lap_positions(lap_times: DataFrame) -> DataFrame:
    """Return one row per entry and lap with a track position, keeping the best as ``place``."""
    valid_laps = lap_times.filter(all_not_null(*LAP_KEY, "track_position"))
    return valid_laps.groupBy(LAP_KEY).agg(F.min("track_position").alias("place"))


def build_teammate_pairs(results: DataFrame) -> DataFrame:
    """Return one row per race and pair of teammates who both have a position.

    The ``rival_`` columns hold the driver with the higher id. The output requires every pair, so
    a very large team is spread across many tasks.
    """
    team_keys = ["race_id", "constructor_id"]
    driver_cols = ["driver_id", "position"]
    entries = (
        get_starts_with_position(results)
        .filter(all_not_null("constructor_id"))
        .select(*team_keys, *driver_cols)
    )
    rival_cols = (F.col("higher")[name].alias(f"rival_{name}") for name in driver_cols)
    return generate_group_pairs(entries, team_keys).select(
        *team_keys, "lower.*", *rival_cols
    )


def build_graph_node(
    entity_id: ColumnOrName, detail: ColumnOrName | None = None
) -> Column:
    """Build a driver graph node: either a driver ``id``, or a race ``id`` with a ``detail``."""
    detail = F.lit(None) if detail is None else as_column(detail)
    return F.struct(
        as_column(entity_id).alias("id"), detail.cast("bigint").alias("detail")
    )

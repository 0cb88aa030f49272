"""Impact analysis of the known quirks in the standard reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import age_in_days, whole_years
from lapledger.functions.parsing import parse_clock_millis, parse_decimal
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.plans.reports import corrected, standard
from lapledger.sources.dataset import read_typed
from lapledger.sources.tables import Source, read_table, read_tables

_HALF_A_MILLISECOND = 0.0005


def report_quirk_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per quirk, the values that differ between the standard and corrected reports.

    Compares mean pit times, driver codes, and each race's most and fewest wins.
    """
    standard_avg = F.avg(parse_decimal("duration"))
    clock_avg = F.avg(parse_clock_millis("duration")) / 1000
    differs = F.coalesce(
        F.abs(standard_avg - clock_avg) > _HALF_A_MILLISECOND,
        ~standard_avg.eqNullSafe(clock_avg),
    )
    means = (
        read_table(spark, source, "pit_stops")
        .groupBy(ENTRY_KEY)
        .agg(differs.alias("changed"))
    )
    drivers = read_typed(spark, source, "drivers")
    comparisons = {
        "clock_times_skipped": means,
        "codes_left_missing": _compare_before_after(
            drivers, corrected.fill_driver_codes(spark, source), "driver_id", ["code"]
        ),
        "wins_compared_as_text": _compare_before_after(
            standard.wins_extremes(spark, source),
            corrected.wins_extremes_numeric(spark, source),
            "race_id",
            ["top_wins", "fewest_wins"],
        ),
    }
    counts = F.count("*").alias("n_figures"), F.count_if("changed").alias("n_changed")
    summaries = (
        df.agg(F.lit(quirk).alias("quirk"), *counts)
        for quirk, df in comparisons.items()
    )
    return reduce(DataFrame.union, summaries)


def _compare_before_after(
    before: DataFrame, after: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    before = before.select(key, F.struct(columns).alias("before"))
    after = after.select(key, F.struct(columns).alias("after"))
    return before.join(after, key).select(
        (F.col("before") != F.col("after")).alias("changed")
    )


def age_range_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Average per-race max and min entrant ages by year, as of the edition date and the race date.

    A fixed reference date makes each successive year's entrants appear a year younger. Ages as of
    the race date show whether drivers actually got younger.
    """
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    dob_cols = {"max": "first_born", "min": "last_born"}
    ages_in_days = {
        **{
            f"{bound}_age_fixed": age_in_days(dob_cols[bound], standard.EDITION_DATE)
            for bound in dob_cols
        },
        **{
            f"{bound}_age_racing": F.datediff("race_date", dob_cols[bound])
            for bound in dob_cols
        },
    }
    return (
        results.join(facts.get_birth_dates(drivers), "driver_id")
        .groupBy("race_id")
        .agg(F.min("born").alias("first_born"), F.max("born").alias("last_born"))
        .join(races.filter(all_not_null("year", "race_date")), "race_id")
        .groupBy("year")
        .agg(
            F.count("*").alias("n_races"),
            *(
                F.avg(whole_years(age)).alias(name)
                for name, age in ages_in_days.items()
            ),
        )
    )

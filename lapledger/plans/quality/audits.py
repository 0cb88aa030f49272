"""Data quality audits of the ids, keys, codes and published totals that the reports rely on."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.parsing import present, whole_number
from lapledger.operators.grouping import summarize_groups
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, SEASON_KEY, STOP_KEY
from lapledger.sources.tables import Source, read_table, read_tables

# Tables with foreign keys to races and drivers, mapped to (natural key, value column).
AUDITED_TABLES = {
    "pit_stops": (STOP_KEY, "duration"),
    "results": (ENTRY_KEY, "position_order"),
    "driver_standings": (ENTRY_KEY, "wins"),
}


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with a null or orphaned foreign key, which the report joins silently drop."""
    tables = (
        read_table(spark, source, name).select(*ENTRY_KEY, F.lit(name).alias("dataset"))
        for name in AUDITED_TABLES
    )
    foreign_keys = reduce(DataFrame.unionByName, tables)
    races, drivers = read_tables(spark, source, "races", "drivers")
    return _count_orphan_rows(foreign_keys, races, "race_id").unionByName(
        _count_orphan_rows(foreign_keys, drivers, "driver_id")
    )


def _count_orphan_rows(
    foreign_keys: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count null and orphaned ``key`` values, pre-aggregating so only one row per id is joined."""
    counts = foreign_keys.groupBy(key).agg(
        *(F.count_if(F.col("dataset") == name).alias(name) for name in AUDITED_TABLES)
    )
    is_orphan = all_not_null(key) & F.col("exists").isNull()

    def build_metrics(dataset: str) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(dataset))), F.lit(0))

        return F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(key).alias("column_name"),
            count_rows_where(F.lit(True)).alias("n_rows"),
            count_rows_where(~all_not_null(key)).alias("n_null"),
            count_rows_where(is_orphan).alias("n_orphan_rows"),
            F.count_if(is_orphan & (F.col(dataset) > 0)).alias("n_orphan_ids"),
        )

    return (
        counts.join(dimension.select(key, F.lit(True).alias("exists")), key, "left")
        .agg(F.array(*map(build_metrics, AUDITED_TABLES)).alias("all"))
        .select(F.inline("all"))
    )


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate natural keys; ``n_values`` above 1 indicates conflicting values."""
    tables = (
        read_table(spark, source, name)
        .filter(all_not_null(*key))
        .select(F.lit(name).alias("dataset"), *key, F.col(value_col).alias("value"))
        for name, (key, value_col) in AUDITED_TABLES.items()
    )
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return summarize_groups(records, ["dataset", *STOP_KEY], _find_duplicate_keys)


def _find_duplicate_keys(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy("dataset", *STOP_KEY, "value")
        .count()
        .groupBy("dataset", *STOP_KEY)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_values"))
        .filter(F.col("n_rows") > 1)
    )


def driver_code_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find races in which several entrants share a code, ignoring case and surrounding spaces."""
    drivers, results = read_tables(spark, source, "drivers", "results")
    codes = drivers.select("driver_id", F.upper(present(F.trim("code"))).alias("code"))
    return (
        facts.starts(results)
        .join(codes.filter(all_not_null("code")), "driver_id")
        .groupBy("race_id", "code")
        .agg(
            F.count("*").alias("n_drivers"),
            F.min("driver_id").alias("first_driver_id"),
            F.max("driver_id").alias("last_driver_id"),
        )
        .filter(F.col("n_drivers") > 1)
    )


def standings_wins_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find published standings whose win count is unparseable or does not match the results."""
    standings, results, races = read_tables(
        spark, source, "driver_standings", "results", "races"
    )
    season_rounds = facts.get_season_rounds(races)
    driver_season_key = [*SEASON_KEY, "driver_id"]
    season_window = Window.partitionBy(driver_season_key).orderBy("round_no")
    cumulative_wins = (
        facts.starts(results.filter(facts.position() == 1))
        .join(season_rounds, "race_id")
        .groupBy(*driver_season_key, "round_no")
        .count()
        .select(
            F.struct(*driver_season_key).alias("campaign"),
            F.col("round_no").alias("held_from"),
            F.lead("round_no").over(season_window).alias("held_until"),
            F.sum("count").over(season_window).cast("int").alias("n_wins"),
        )
    )
    round_no = F.col("round_no")
    valid_until = F.col("held_until")
    in_range = (round_no >= F.col("held_from")) & (
        valid_until.isNull() | (round_no < valid_until)
    )
    return (
        standings.filter(all_not_null("driver_id"))
        .join(season_rounds, "race_id")
        .join(
            cumulative_wins,
            (F.struct(*driver_season_key) == F.col("campaign")) & in_range,
            "left",
        )
        .select(
            "standing_id",
            *ENTRY_KEY,
            whole_number("wins").alias("stated_wins"),
            F.coalesce("n_wins", F.lit(0)).alias("counted_wins"),
        )
        .filter(~F.col("stated_wins").eqNullSafe(F.col("counted_wins")))
    )

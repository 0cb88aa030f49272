"""Duplicate detection and entity resolution for driver records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.functions.parsing import present
from lapledger.functions.people import (
    birth_year,
    normalize_birth_date,
    normalize_name,
    extract_first_surname,
    is_valid_birth_key,
)
from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import join_lookup, with_prefix
from lapledger.operators.similarity import find_similar_text_pairs
from lapledger.plans import facts
from lapledger.sources.tables import Source, read_table, read_tables

RACING_AGE_RANGE = (14, 65)
MAX_CAREER_YEARS = 35

_NAME_VARIANT_COLUMNS = ["text", "n_shortened", "nationality"]


def duplicate_driver_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find record pairs with the same birth date and full names within edit distance 2."""
    name = F.lower(
        F.concat(present(F.trim("forename")), F.lit(" "), present(F.trim("surname")))
    )
    drivers = (
        facts.get_birth_dates(
            read_table(spark, source, "drivers"), "forename", "surname"
        )
        .select("driver_id", "born", name.alias("text"))
        .filter(all_not_null("text"))
    )
    return (
        _fuzzy_join(drivers, drivers, ["born"])
        .select(
            F.col("left_driver_id").alias("driver_id_a"),
            F.col("right_driver_id").alias("driver_id_b"),
            "distance",
        )
        .filter(F.col("driver_id_a") < F.col("driver_id_b"))
    )


def driver_identity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve driver records to identities, allowing for name variants and missing birth dates.

    Returns every ``driver_id`` with its ``identity_id``, the lowest id of that person, and the
    person's ``n_registrations``. Records with compatible nationalities match if

    * their birth dates are equal ignoring format, century and swapped day and month, and their
      normalized names are within edit distance 2; or
    * one has no birth date and the match is unambiguous: all names within one typo of its own
      have at most one distinct birth date. For an invalid date such as 30 February, only the
      year is used.

    Full names are compared, except that one of the two may omit a second surname. Matches are
    clustered transitively and then validated against race results. A record is not merged if it
    shares a race with a lower id in its cluster, or has no birth date and an implausible debut age.
    Clusters whose debuts span more than ``MAX_CAREER_YEARS`` are split into separate identities.
    """
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    birth_key = normalize_birth_date("dob")
    normalized = scratch.materialize(
        drivers.withColumn("written", birth_key).select(
            *("driver_id", "written"),
            normalize_name("forename", "surname").alias("whole_name"),
            normalize_name("forename", extract_first_surname("surname")).alias(
                "short_name"
            ),
            F.when(is_valid_birth_key("written"), F.col("written")).alias("birth"),
            birth_year("written").alias("year_born"),
            present("nationality").alias("nationality"),
        )
    )
    names = F.posexplode(F.array_distinct(F.array("whole_name", "short_name")))
    variants = normalized.select("*", names.alias("n_shortened", "text")).filter(
        all_not_null("text")
    )
    edges = _match_by_birth_date(variants).unionByName(_match_by_name_only(variants))
    clusters = connected_components(
        normalized.select(F.col("driver_id").alias("node")), edges
    )
    clustered = normalized.join(
        clusters.filter("size > 1"), F.col("driver_id") == F.col("node")
    )
    candidates = scratch.materialize(
        clustered.select("driver_id", "birth", F.col("component").alias("cluster"))
    )
    validated = _validate_candidates(candidates, results, races)
    identity_key = ["cluster", "generation"]
    identities = validated.groupBy(identity_key).agg(
        F.min("driver_id").alias("identity_id"), F.count("*").alias("n_registrations")
    )
    return normalized.join(
        join_lookup(validated, identities, identity_key), "driver_id", "left"
    ).select(
        "driver_id",
        F.coalesce("identity_id", "driver_id").alias("identity_id"),
        F.coalesce("n_registrations", F.lit(1)).alias("n_registrations"),
    )


def _fuzzy_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` and similar ``text``, prefixing non-key columns ``left_`` and ``right_``."""
    return (
        find_similar_text_pairs(left, right, keys, "text")
        .join(with_prefix(left, "left_", keep=keys), [*keys, "left_text"])
        .join(with_prefix(right, "right_", keep=keys), [*keys, "right_text"])
    )


def _is_equal_or_null(name: str) -> Column:
    return F.coalesce(F.col(f"left_{name}") == F.col(f"right_{name}"), F.lit(True))


def _is_compatible_pair() -> Column:
    has_full_name = F.col("left_n_shortened") + F.col("right_n_shortened") < 2
    return has_full_name & _is_equal_or_null("nationality")


def _match_by_birth_date(drivers: DataFrame) -> DataFrame:
    """Link each record to the lowest id of every similar name variant with the same birth key."""
    with_dob = drivers.filter(all_not_null("written"))
    variants = with_dob.groupBy("written", *_NAME_VARIANT_COLUMNS).agg(
        F.min("driver_id").alias("first")
    )
    pairs = _fuzzy_join(with_dob, variants, ["written"]).filter(_is_compatible_pair())
    return pairs.select("left_driver_id", "right_first").toDF("source", "target")


def _match_by_name_only(drivers: DataFrame) -> DataFrame:
    """Link records without a valid birth date by name, skipping ambiguous matches."""
    variants = drivers.groupBy(*_NAME_VARIANT_COLUMNS, "year_born").agg(
        F.min("birth").alias("earliest"),
        F.max("birth").alias("latest"),
        F.min(F.when(all_not_null("birth"), F.col("driver_id"))).alias("first_dated"),
        F.min("driver_id").alias("first"),
    )
    left_letters, right_letters = (
        F.sort_array(F.split(name, "")) for name in ("left_text", "right_text")
    )
    is_near_match = (F.col("distance") <= 1) | (left_letters == right_letters)
    same_birth_date = F.min("right_earliest").eqNullSafe(F.max("right_latest"))
    same_birth_year = F.min("right_year_born").eqNullSafe(F.max("right_year_born"))
    return (
        _fuzzy_join(drivers.filter(~all_not_null("birth")), variants, [])
        .filter(is_near_match & _is_compatible_pair() & _is_equal_or_null("year_born"))
        .groupBy(F.col("left_driver_id").alias("source"))
        .agg(
            F.coalesce(F.min("right_first_dated"), F.min("right_first")).alias(
                "target"
            ),
            (same_birth_date & same_birth_year).alias("is_one_person"),
        )
        .filter("is_one_person")
        .drop("is_one_person")
    )


def _validate_candidates(
    candidates: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Keep candidates consistent with race results and assign a ``generation`` by debut year."""
    starts = results.filter(all_not_null("race_id")).join(candidates, "driver_id")
    join_key = ["cluster", "race_id"]
    min_ids = starts.groupBy(join_key).agg(F.min("driver_id").alias("earliest"))
    conflicts = join_lookup(starts, min_ids, join_key).filter(
        F.col("driver_id") > F.col("earliest")
    )

    debuts = (
        starts.join(facts.get_race_years(races), "race_id")
        .groupBy("driver_id")
        .agg(F.min("year").cast("bigint").alias("debut"))
    )
    eligible = candidates.join(conflicts, "driver_id", "anti").join(
        debuts, "driver_id", "left"
    )
    birth_keys = candidates.groupBy("cluster").agg(
        F.min("birth").alias("cluster_birth")
    )
    age = F.pmod(F.col("debut") - birth_year("cluster_birth"), F.lit(100))
    is_plausible = all_not_null("birth") | F.coalesce(
        age.between(*RACING_AGE_RANGE), F.lit(True)
    )
    eligible = scratch.materialize(
        join_lookup(eligible, birth_keys, ["cluster"]).filter(is_plausible)
    )

    cluster_debuts = eligible.groupBy("cluster").agg(
        F.min("debut").alias("cluster_debut")
    )
    debut_gap_years = F.coalesce(F.col("debut") - F.col("cluster_debut"), F.lit(0))
    generation = F.floor(debut_gap_years / (MAX_CAREER_YEARS + 1)).alias("generation")
    return join_lookup(eligible, cluster_debuts, ["cluster"]).select(
        "driver_id", "cluster", generation
    )

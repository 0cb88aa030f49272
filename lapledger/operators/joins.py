"""Skew-resistant joins that spread a hot key across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.session import get_shuffle_partitions

_COPIES_COLUMN = "_copies"
_SALT_COLUMNS = ["_left_salt", "_right_salt"]


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using null-safe equality.

    Adaptive execution splits a hot key only if both sides were shuffled for the join itself and no
    later step relies on that partitioning. A plain join next to an aggregate on the same keys shares
    its shuffle and cannot be split. Null-safe keys hash differently, so this join always can.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = 256,
    may_repeat: tuple[bool, bool] = (True, True),
) -> DataFrame:
    """Run a salted many-to-many inner join, where m left and n right rows of a key give m times n.

    Such a key can overload a task even when its input is small. Each side therefore salts a key in
    proportion to its row count, and each pair of salts is joined as a separate tile. Duplicate rows
    would hash to the same salt, so they are counted and the count is split across salts instead.
    Set ``may_repeat`` to false for a side whose rows are known to be distinct to skip that shuffle.
    """
    sides = [
        _with_duplicate_count(df.filter(all_not_null(*keys)), side_may_repeat)
        for df, side_may_repeat in zip((left, right), may_repeat, strict=True)
    ]
    left_df, right_df = (
        df.select(*keys, F.col(_COPIES_COLUMN).alias(salt))
        for df, salt in zip(sides, _SALT_COLUMNS)
    )
    hot_keys = (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.ceil(F.sum(salt) / rows_per_salt).alias(f"_n{salt}")
                for salt in _SALT_COLUMNS
            )
        )
        .filter("_n_left_salt * _n_right_salt > 1")
    )
    left_df, right_df = (
        _salt_and_replicate(join_lookup(df, hot_keys, keys, "left"), keys, *salts)
        for df, salts in zip(sides, (_SALT_COLUMNS, _SALT_COLUMNS[::-1]))
    )
    return left_df.join(right_df.hint("merge"), [*keys, *_SALT_COLUMNS]).drop(
        *_SALT_COLUMNS
    )


def generate_group_pairs(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Return each unordered pair of different rows in a group as structs ``lower`` and ``higher``.

    Large groups are salted, and each pair of salts, including a salt with itself, is processed as
    a separate tile.
    """
    member = F.struct(*(name for name in df.columns if name not in keys))
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_n_salt")
    )
    salted = join_lookup(df, salt_counts.filter("_n_salt > 1"), keys, "left").select(
        *keys,
        member.alias("_member"),
        F.pmod(F.xxhash64(member), _salt_count("_salt")).alias("_salt"),
        _explode_range(_salt_count("_salt")).alias("_other_salt"),
    )
    tile_keys = dict(
        zip(
            _SALT_COLUMNS,
            (F.least("_salt", "_other_salt"), F.greatest("_salt", "_other_salt")),
        )
    )
    member_lists = (
        F.collect_list(F.when(F.col("_salt") == F.col(s), F.col("_member")))
        for s in _SALT_COLUMNS
    )
    tiles = (
        repartition_for_fanout(salted.withColumns(tile_keys), [*keys, *_SALT_COLUMNS])
        .groupBy(*keys, *_SALT_COLUMNS)
        .agg(*member_lists)
    )
    n_skipped = F.when(
        F.col(_SALT_COLUMNS[0]) == F.col(_SALT_COLUMNS[1]), F.col("_place") + 1
    ).otherwise(0)
    return (
        tiles.toDF(*keys, *_SALT_COLUMNS, "_lefts", "_rights")
        .select("*", F.posexplode("_lefts").alias("_place", "_a"))
        .withColumn(
            "_b", F.explode(F.slice("_rights", n_skipped + 1, F.size("_rights")))
        )
        .select(
            *keys,
            F.least("_a", "_b").alias("lower"),
            F.greatest("_a", "_b").alias("higher"),
        )
    )


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before a fan-out, so that Spark does not coalesce partitions by input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except those in ``keep``, so a table can be joined twice."""
    renamed = [
        F.col(name).alias(name if name in keep else prefix + name)
        for name in df.columns
    ]
    return df.select(renamed)


def _with_duplicate_count(df: DataFrame, may_repeat: bool) -> DataFrame:
    if may_repeat:
        return df.groupBy(df.columns).agg(F.count("*").alias(_COPIES_COLUMN))
    return df.withColumn(_COPIES_COLUMN, F.lit(1))


def _salt_and_replicate(
    df: DataFrame, keys: Sequence[str], salt: str, other_salt: str
) -> DataFrame:
    """Assign each row's copies a ``salt`` round-robin, and replicate them per ``other_salt``."""
    columns = df.drop(_COPIES_COLUMN, f"_n{salt}", f"_n{other_salt}").columns
    n_salts = _salt_count(salt)
    salt_offset = F.col("_turn")
    salted = df.withColumn(
        "_turn", _explode_range(F.least(_COPIES_COLUMN, n_salts))
    ).select(
        *columns,
        ((F.pmod(F.xxhash64(*columns), n_salts) + salt_offset) % n_salts).alias(salt),
        _explode_range(_salt_count(other_salt)).alias(other_salt),
        F.ceil((F.col(_COPIES_COLUMN) - salt_offset) / n_salts).alias(_COPIES_COLUMN),
    )
    partitioned = repartition_for_fanout(salted, [*keys, *_SALT_COLUMNS])
    return partitioned.withColumn(
        _COPIES_COLUMN, _explode_range(F.col(_COPIES_COLUMN))
    ).drop(_COPIES_COLUMN)


def _salt_count(salt: str) -> Column:
    return F.coalesce(f"_n{salt}", F.lit(1))


def _explode_range(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), end - 1))

"""Scalable joins for cases a plain `join` handles poorly: skewed keys and substring matches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.session import shuffle_partitions
from filmstrata.sources.scratch import materialize

SAMPLED_ROWS_PER_PARTITION = 200
SALTS_PER_PARTITION = 32
PREFIX_LENGTHS = (0, 1, 2, 4, 8, 16, 32)
MAX_IN_LIST_KEYS = 256
KEY_BUCKET_BITS = 26


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys (`_key`) with too many rows for one task, and the number of salt values (`_salts`) for each.

    There are at most two hot keys per shuffle partition, which bounds the broadcast size.
    """

    columns: Sequence[str]
    salts: DataFrame

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column that assigns each row one of its key's salt values."""
        # The salt must be deterministic across task retries. Hashing the partition id spreads exact duplicates.
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_salts"))
        return self._marked(df).withColumn("_salt", salt).drop("_salts")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        return (
            self._marked(df)
            .withColumn("_salt", F.expr("explode(sequence(0L, _salts - 1))"))
            .drop("_salts")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with a hot key and all remaining rows."""
        with_salt_counts = self._marked(df)
        return with_salt_counts.where("_salts > 1").drop(
            "_salts"
        ), with_salt_counts.where("_salts = 1").drop("_salts")

    def _marked(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(self.salts), F.struct(*self.columns) == F.col("_key"), "left"
        )
        return joined.drop("_key").fillna({"_salts": 1})


def find_hot_keys(keys: DataFrame) -> HotKeys | None:
    """Find keys with over half an average shuffle partition's rows, in a table too large to broadcast.

    Key frequencies are estimated from a sample, which affects only partitioning; every row is still joined. Each
    key gets many small salt buckets rather than a few large ones, because salts are hash-partitioned and can collide.
    """
    if fits_broadcast(keys) or not (row_count := keys.count()):
        return None
    spark = keys.sparkSession
    num_partitions = shuffle_partitions(spark)
    sample_size = min(row_count, num_partitions * SAMPLED_ROWS_PER_PARTITION)
    counts = (
        keys.sample(sample_size / row_count, seed=0)
        .groupBy(*keys.columns)
        .agg(F.count("*").alias("_rows"))
    )
    partition_load = F.col("_rows") * (num_partitions / sample_size)
    hot_keys = counts.where((partition_load > 0.5) & (F.col("_rows") > 1)).select(
        F.struct(*keys.columns).alias("_key"),
        F.ceil(partition_load * SALTS_PER_PARTITION).alias("_salts"),
    )
    # Collect once, because both sides of a join must use the same salt counts.
    collected = hot_keys.toArrow()
    return (
        HotKeys(keys.columns, spark.createDataFrame(collected, hot_keys.schema))
        if len(collected)
        else None
    )


@dataclass
class SkewedJoiner:
    """A reusable `join_skewed` for fact tables with the given `keys`. Hot key detection runs at most once."""

    keys: DataFrame

    @cached_property
    def hot(self) -> HotKeys | None:
        return find_hot_keys(self.keys)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        if fits_broadcast(lookup):
            return facts.join(F.broadcast(lookup), self.keys.columns, how)
        if self.hot is None:
            return facts.join(lookup, self.keys.columns, how)
        return (
            self.hot.deal(facts)
            .join(self.hot.copy(lookup), [*self.keys.columns, "_salt"], how)
            .drop("_salt")
        )


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Compute `facts.join(lookup, on, how)` when `facts` may be heavily skewed on a join key, including null.

    A lookup within Spark's broadcast threshold is broadcast to avoid shuffling `facts`. Otherwise, unless `facts`
    is itself within the threshold, the hot keys are salted: their fact rows are spread across tasks in proportion
    to their frequency, and only their lookup rows are replicated. `probe` is a DataFrame with the same key
    distribution as `facts` that is cheaper to scan for hot keys. `how` is inner, left, left_semi or left_anti.

    Adaptive query execution handles lookup-side skew in an inner join. For other join types, the lookup should
    have only a few rows per key; see `left_join_skewed_lookup`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return SkewedJoiner((facts if probe is None else probe).select(*join_keys)).join(
        facts, lookup, how
    )


def left_join_skewed_lookup(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run a left `join_skewed` when the lookup may also be skewed on the join key.

    Adaptive query execution cannot split the right side of a left join. However, a key that is hot in the lookup
    is guaranteed to match, so those keys use an inner join.
    """
    lookup = lookup.where(F.col(key).isNotNull())
    if not fits_broadcast(lookup):
        lookup = materialize(
            lookup.join(facts.select(key).distinct(), key, "left_semi")
        )
    if (hot_keys := find_hot_keys(lookup.select(key))) is None:
        return join_skewed(facts, lookup, key, "left")
    (hot_facts, other_facts), (hot_lookup, other_lookup) = hot_keys.split(
        facts
    ), hot_keys.split(lookup)
    return join_skewed(other_facts, other_lookup, key, "left").unionByName(
        join_skewed(hot_lookup, hot_facts, key)
    )


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large history table to the materialized `keys` without a full shuffle.

    If the first key column (numeric or string) has few distinct values, they are pushed down to the scan, enabling
    data skipping on tables sorted by that column. If `keys` is too large to broadcast, its hash buckets are recorded
    in a bitmap of at most 2^20 words, and only rows in those buckets reach the join.
    """
    bucket_sql = f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys.columns)}), {2**KEY_BUCKET_BITS})"
    word_index = f"shiftright({bucket_sql}, 6)"
    bit_mask = f"shiftleft(1L, INT({bucket_sql} & 63))"

    @cache
    def build_pushdown_predicate() -> Column:
        key_values = [
            row[0]
            for row in keys.select(keys.columns[0])
            .distinct()
            .take(MAX_IN_LIST_KEYS + 1)
        ]
        return (
            F.col(keys.columns[0]).isin(key_values)
            if len(key_values) <= MAX_IN_LIST_KEYS
            else F.lit(True)
        )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        df = df.where(build_pushdown_predicate())
        if fits_broadcast(keys):
            return df.join(F.broadcast(keys), keys.columns, "left_semi")
        bitmap = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _marks")
        )
        # Use a semi join, since Catalyst would push the next join and its shuffle ahead of an inner join.
        candidates = df.join(
            F.broadcast(bitmap),
            F.expr(f"_word = {word_index} AND (_marks & {bit_mask}) != 0"),
            "left_semi",
        )
        return candidates.join(keys.distinct(), keys.columns, "left_semi")

    return filter_by_keys


def join_on_substring(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each row of `texts` to each distinct literal pattern that its `text_col` contains, without a cross join.

    Each pattern is keyed by its longest prefix of 0, 1, 2, 4 ... 32 characters. Each distinct text is exploded into
    its n-grams of those lengths, an equi-join finds the candidates and `contains` verifies the full match.
    The n-grams carry only a hash of their text, so the cost is linear in text length.
    """
    lengths_sql = f"array({', '.join(map(str, PREFIX_LENGTHS))})"
    ngrams_sql = (
        f"array_distinct(flatten(transform(filter({lengths_sql}, n -> n <= size(letters)),"
        " n -> transform(sequence(1, size(letters) - n + 1), i -> array_join(slice(letters, i, n), '')))))"
    )
    prefix_sql = f"left(`{pattern_col}`, array_max(filter({lengths_sql}, n -> n <= length(`{pattern_col}`))))"
    hashed = texts.where(F.col(text_col).isNotNull()).withColumn(
        "_text", F.xxhash64(text_col)
    )
    text_chars = (
        hashed.select("_text", text_col)
        .distinct()
        .select("_text", F.split(text_col, "").alias("letters"))
    )
    ngrams = text_chars.selectExpr("_text", f"explode({ngrams_sql}) AS _anchor")
    candidates = ngrams.join(
        patterns.selectExpr(f"`{pattern_col}`", f"{prefix_sql} AS _anchor"), "_anchor"
    )
    matched = hashed.join(candidates.select("_text", pattern_col).distinct(), "_text")
    return matched.where(F.contains(text_col, pattern_col)).drop("_text")

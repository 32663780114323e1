"""Mix sources to target weights by weighted fair queueing, using only built-in Spark functions.

Each source is a randomly ordered queue of its documents, repeated up to `max_epochs` times. A document's virtual
finish time is its source's cumulative word count divided by the source's target. The mix is all queues sorted by
finish time and truncated at the budget, so any contiguous range of it has the sources in their target proportions.

Both running totals use range partitioning with one offset per partition, so a skewed source is spread over many tasks.
The join to the targets is salted if there are too many sources to broadcast. Only ids and sizes are sorted, and
neither documents nor sources are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.corpus import ROW_KEY, pack_with_row_key, row_key, store
from filmstrata.operators.joins import join_skewed
from filmstrata.operators.ranking import ascending, cumulative_counts, add_row_number
from filmstrata.operators.rows import union_all

MAX_EPOCHS = 3
SEED = 0
_WORD = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    """`shares` has each row's `doc_id`, `source`, `size`, `source_size`, its source's `target` and the words `taken`.

    `draws` is the mix itself: one row per draw, with the document's key, the `epoch` and its word `offset` in the mix.
    """

    shares: DataFrame
    draws: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> Mix:
    """Allocate a word `budget`, by default the corpus size, across sources by their `weight` in `weights`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed by weight.
    Documents are never split, so a source falls short of its target by less than one of its documents, and the mix
    never exceeds the budget. The result is deterministic for given rows and seed, regardless of partitioning.

    Words are split on ASCII whitespace. A null or empty text has size 0 and is never sampled. Null is a valid source.
    Sources without a positive weight get no budget, and duplicate entries in `weights` are summed. Duplicate rows
    are treated as separate documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    sizes = store(
        documents.select(
            "doc_id", *row_key(), _source_key(F.col("source")), size.alias("size")
        )
    )
    shuffled = sizes.withColumn(
        "order",
        F.struct("queue", F.xxhash64(F.lit(seed), *ROW_KEY).alias("dice"), *ROW_KEY),
    )
    # `slot` is a document's end offset, in words, within the concatenation of all queues.
    queued = store(
        cumulative_counts(shuffled, "order", "size").selectExpr(
            *sizes.columns, "count_so_far AS slot"
        )
    )

    totals = queued.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.expr("min(slot - size) AS first_slot")
    )
    grouped_weights = weights.where("weight > 0").groupBy(_source_key(F.col("source")))
    source_weights = grouped_weights.agg(_exact_sum(F.col("weight")).alias("weight"))
    sources = store(
        totals.join(source_weights, "queue", "left").fillna({"weight": 0.0})
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    max_words = F.col("source_size") * max_epochs
    target = F.least(
        max_words, F.col("weight") * _solve_words_per_weight(sources, max_words, budget)
    )
    with_targets = join_skewed(queued, sources.withColumn("target", target), "queue")

    epochs = with_targets.where("size > 0 AND target > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    finish_time = F.expr("(epoch * source_size + slot - first_slot) / target AS finish")
    schedule = epochs.select(
        *ROW_KEY,
        "queue",
        "slot",
        "size",
        "epoch",
        F.struct(finish_time, "epoch", "slot").alias("order"),
    )
    within_budget = cumulative_counts(schedule, "order", "size").where(
        F.col("count_so_far") <= budget
    )
    draws = within_budget.selectExpr(
        *ROW_KEY, "queue", "slot", "epoch", "count_so_far - size AS offset"
    )
    # Exclude empty documents from this join, since any number of them can share a slot.
    with_counts = with_targets.where("size > 0").join(
        draws.groupBy("slot").count(), "slot", "left"
    )
    shares = union_all([with_counts, with_targets.where("size = 0")]).selectExpr(
        "doc_id",
        "queue.source",
        "size",
        "source_size",
        "target",
        "coalesce(count, 0) * size AS taken",
    )
    return Mix(shares, draws.drop("slot"))


def select_mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of `documents` sampled by `mix`, once per draw. Sort by `offset` to read them in mix order.

    Adds `epoch` and `offset`, replacing any existing columns with those names. Input rows are deduplicated on id,
    text and source before the join.
    """
    join_keys = [*ROW_KEY, "queue"]
    rows = (
        pack_with_row_key(documents)
        .select("*", _source_key(F.col("row.source")))
        .dropDuplicates(join_keys)
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ("epoch", "offset")
    ]
    return rows.join(mix.draws, join_keys).select(*columns, "epoch", "offset")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point, nulls last."""
    numbered = add_row_number(
        documents.select("source").distinct(), ascending("source"), "number", start=0
    )
    return numbered.select(
        "source",
        F.lit(list(pattern))[(F.col("number") % len(pattern)).cast("int")].alias(
            "weight"
        ),
    )


def _source_key(source: Column) -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return F.struct(source.alias("source")).alias("queue")


def _exact_sum(weight: Column) -> Column:
    # Sum as decimals, because a floating-point sum depends on row order.
    return F.sum(weight.cast("decimal(38, 18)")).cast("double")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: int
) -> float:
    """Find words per unit weight by water-filling. Each pass caps all saturated sources, so it converges quickly."""
    level = 0.0
    while True:
        capped = max_words <= F.col("weight") * level
        allocated, remaining_weight = sources.agg(
            F.sum(F.when(capped, max_words)),
            _exact_sum(F.when(~capped, F.col("weight"))),
        ).first()
        if (
            not remaining_weight
            or (next_level := (budget - (allocated or 0)) / remaining_weight) <= level
        ):
            return level
        level = next_level

"""Change data capture (CDC): incrementally update the keyed silver tables from new bronze rows."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.arithmetic import mean_of_tenths, to_tenths
from filmstrata.functions.times import at, utc_now
from filmstrata.jobs.logs import audit_entry, log_merges
from filmstrata.jobs.targets import TARGETS, Target
from filmstrata.operators.joins import build_key_filter
from filmstrata.operators.rows import union_all
from filmstrata.plans import keyed, silver
from filmstrata.sources.scratch import materialize
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.batches import start_foreach_batch

POSITION_SCHEMA = "feed string, delivered_at timestamp_ntz, feed_rows bigint"
RATERS_SCHEMA = "movie_id bigint, delivery timestamp_ntz, word bigint, users bigint, rating_count bigint, rating_tenths bigint"
CORRECTIONS_SCHEMA = "movie_id bigint, unrated bigint, unique_users bigint"

RowFilter = Callable[[DataFrame], DataFrame]


class ChangeCapture(ABC):
    """Base class for the CDC stream of one keyed table.

    Each batch is aggregated to one row per key with `max` or `sum` and appended to a state table stored next to
    the stream's checkpoint. Both aggregates are independent of order and batching, and the state retains keys that
    have no match in the other feed yet. The batch's keys are then upserted with values computed from the full
    state, so the scheduled refresh can write to the same table without double counting. Shuffle and write volumes
    scale with the batch size rather than the table size.
    """

    name: str
    target: Target
    feeds: tuple[str, ...]
    folds: dict[str, str]

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime] = utc_now):
        self.warehouse = warehouse
        self._clock = clock

    @abstractmethod
    def changes(self, *feeds: DataFrame) -> DataFrame:
        """Combine the relevant rows and columns of the feeds into one stream."""

    def summarise(self, batch: DataFrame, label: str) -> DataFrame:
        """Transform a batch into the key columns and the columns listed in `folds`."""
        return batch

    @abstractmethod
    def current_rows(self, state: DataFrame) -> DataFrame:
        """Build the target rows for keys whose state is complete."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Merge unconsumed changes once, or on every `trigger_interval` until stopped."""
        feeds = {feed: self.warehouse.bronze_changes(feed) for feed in self.feeds}
        stream = union_all([self.changes(*feeds.values()), _to_position_rows(feeds)])
        return start_foreach_batch(
            stream,
            self.warehouse.checkpoint(self.name),
            self.merge_batch,
            trigger_interval,
        )

    def catch_up(self) -> DataFrame:
        """Merge all pending changes and return the keyed table."""
        self.start().awaitTermination()
        return self.target.stored(self.warehouse).read()

    def pending(self) -> DataFrame:
        """Return the backlog's row count (`pending_rows`) and earliest delivery time (`oldest_pending`).

        The position tracks the number of rows consumed per delivery, so late-arriving rows are included.
        """
        bronze = self.warehouse.bronze()
        consumed = (
            self._table("position", POSITION_SCHEMA)
            .read()
            .withColumn("feed_rows", -F.col("feed_rows"))
        )
        backlog = _sum_rows_per_delivery(
            _to_position_rows({feed: bronze[feed] for feed in self.feeds}).union(
                consumed
            )
        )
        return backlog.where("feed_rows > 0").selectExpr(
            "coalesce(sum(feed_rows), 0) AS pending_rows",
            "min(delivered_at) AS oldest_pending",
        )

    def merge_batch(self, batch: DataFrame, label: str) -> None:
        """Merge a batch, advancing the position only after the merge succeeds."""
        _, consumed = run_in_parallel(
            batch.sparkSession,
            [
                lambda: self._merge(
                    batch.where("feed IS NULL").drop(
                        "feed", "delivered_at", "feed_rows"
                    ),
                    label,
                ),
                lambda: materialize(
                    _sum_rows_per_delivery(batch.where("feed IS NOT NULL"))
                ),
            ],
        )
        position_table = self._table("position", POSITION_SCHEMA)
        position_table.append(consumed, label)
        position_table.compact(_sum_rows_per_delivery)

    def corrections(self, key_filter: RowFilter) -> list[DataFrame]:
        """Return additional rows to aggregate into the state of the keys selected by `key_filter`."""
        return []

    def _merge(self, changes: DataFrame, label: str) -> None:
        now = self._clock()
        start_time = time.monotonic()
        keys = self.target.keys
        summary = self._fold(self.summarise(changes, label))
        state_table = self._table("state", summary.schema.toDDL())
        aggregated = state_table.append(summary.sortWithinPartitions(*keys), label)
        key_filter = build_key_filter(aggregated.select(*keys))
        if state_table.version(label):
            aggregated = self._fold(
                union_all(
                    [state_table.read(only=key_filter), *self.corrections(key_filter)]
                )
            )
        source = self.current_rows(aggregated).withColumn("last_updated", at(now))
        counts = self.target.merge_few(self.warehouse, source, label, key_filter)
        entry = audit_entry(
            self.name,
            now,
            self.target.name,
            "SUCCESS",
            counts,
            time.monotonic() - start_time,
        )
        log_merges(self.warehouse, [entry], label)
        state_table.compact(lambda rows: self._fold(rows).sortWithinPartitions(*keys))

    def _table(self, name: str, schema: str | None = None) -> Table:
        return self.warehouse.table("streams", f"{self.name}/{name}", schema)

    def _fold(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({column}) AS {column}")
            for column, agg_func in self.folds.items()
        )
        return rows.groupBy(*self.target.keys).agg(*agg_exprs)


def _to_position_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Map every feed row, valid or not, to a `POSITION_SCHEMA` row."""
    return union_all(
        rows.selectExpr(
            f"'{feed}' AS feed", "loaded_at AS delivered_at", "1L AS feed_rows"
        )
        for feed, rows in feeds.items()
    )


def _sum_rows_per_delivery(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", "delivered_at").agg(
        F.sum("feed_rows").alias("feed_rows")
    )


def _to_version_structs(rows: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Select the key and a struct of the other columns, with `loaded_at` first so `max` picks the latest version."""
    value_columns = [
        column for column in rows.columns if column not in (key, "loaded_at")
    ]
    return rows.select(key, F.struct("loaded_at", *value_columns).alias(struct_name))


class MovieCapture(ChangeCapture):
    """Upserts movies from title and rating changes, regardless of which arrives first."""

    name = "capture_imdb_movies"
    target = TARGETS["imdb_movies"]
    feeds = ("title_basics", "title_ratings")
    folds = {"movie": "max", "score": "max"}

    def changes(self, titles: DataFrame, ratings: DataFrame) -> DataFrame:
        movies = silver.movies_with_year(titles)
        scores = silver.scores_with_min_votes(ratings)
        return union_all(
            [
                _to_version_structs(movies, "tconst", "movie"),
                _to_version_structs(scores, "tconst", "score"),
            ]
        )

    def current_rows(self, state: DataFrame) -> DataFrame:
        matched = state.where("movie IS NOT NULL AND score IS NOT NULL")
        return matched.select("tconst", "movie.*", "score.*").drop("loaded_at")


class MetadataCapture(ChangeCapture):
    """Upserts typed metadata from changes to the raw feed."""

    name = "capture_movies_metadata"
    target = TARGETS["movies_metadata"]
    feeds = ("movies_metadata",)
    folds = {"version": "max"}

    def changes(self, raw_metadata: DataFrame) -> DataFrame:
        return _to_version_structs(
            keyed.metadata_versions(raw_metadata), "movie_id", "version"
        )

    def current_rows(self, state: DataFrame) -> DataFrame:
        return state.select("movie_id", "version.*").drop("loaded_at")


class RatingCapture(ChangeCapture):
    """Maintains running rating statistics per movie. The mean is derived from an exact sum, so it cannot drift.

    Distinct user counts are summed across deliveries with a non-null rating for the movie, so a returning user is
    counted again. A delivery can span several batches, so its user ids are stored in a bitmap of 64-bit words.
    Ratings that arrive before their movie's listing are included as soon as the listing arrives.
    """

    name = "capture_rating_stats"
    target = TARGETS["rating_stats"]
    feeds = ("ml_ratings", "ml_movies")
    folds = {
        "listing": "max",
        "rating_count": "sum",
        "rating_tenths": "sum",
        "unique_users": "sum",
        "unrated": "sum",
    }

    # User deduplication scope, minimum non-null ratings for users to count, and lookup keys for the stored bitmaps.
    delivery = "loaded_at"
    min_ratings = 1
    rater_keys = ("movie_id", "delivery")

    def changes(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        valid_ratings = ratings.where("movie_id IS NOT NULL").select(
            "movie_id", "user_id", "rating", "loaded_at"
        )
        return union_all(
            [
                valid_ratings,
                _to_version_structs(
                    keyed.listing_versions(movies), "movie_id", "listing"
                ),
            ]
        )

    def summarise(self, batch: DataFrame, label: str) -> DataFrame:
        listings = batch.where("listing IS NOT NULL").select("movie_id", "listing")
        raters = self._table("raters", RATERS_SCHEMA)
        bitmaps = self._raters(batch.where("listing IS NULL")).sortWithinPartitions(
            *self.rater_keys
        )
        incoming = raters.append(bitmaps, label)
        existing = (
            raters.read(label, build_key_filter(incoming.select(*self.rater_keys)))
            if raters.version(label)
            else None
        )
        raters.compact(lambda rows: rows.sortWithinPartitions(*self.rater_keys))
        return union_all([listings, self._gains(incoming, existing)])

    def rebase(self, ml_ratings: DataFrame, label: str) -> None:
        """Reconcile any existing capture state with the totals that a refresh computes for `ml_ratings`.

        The refresh includes `unrated` rows and counts each user once. The difference between its totals and the
        capture's for the same rows is stored and applied in every later merge, so either one can process a row first.
        """
        if self._table("state").version():
            capture_totals = self._gains(
                self._raters(ml_ratings.where("movie_id IS NOT NULL"))
            )
            signed_totals = (
                keyed.rating_totals(ml_ratings)
                .selectExpr("movie_id", "row_count", "unique_users")
                .union(
                    capture_totals.selectExpr(
                        "movie_id", "-rating_count", "-unique_users"
                    )
                )
            )
            deltas = signed_totals.groupBy("movie_id").agg(
                F.sum("row_count").alias("unrated"),
                F.sum("unique_users").alias("unique_users"),
            )
            self._table("corrections").replace(
                deltas.where("unrated != 0 OR unique_users != 0"), label
            )

    def corrections(self, key_filter: RowFilter) -> list[DataFrame]:
        corrections_table = self._table("corrections", CORRECTIONS_SCHEMA)
        return (
            [corrections_table.read(only=key_filter)]
            if corrections_table.version()
            else []
        )

    def current_rows(self, state: DataFrame) -> DataFrame:
        return state.where("listing IS NOT NULL AND rating_count > 0").select(
            "movie_id",
            "listing.title",
            "listing.genres",
            mean_of_tenths(F.col("rating_tenths"), F.col("rating_count")).alias(
                "avg_rating"
            ),
            F.expr("rating_count + zeroifnull(unrated) AS rating_count"),
            F.zeroifnull("unique_users").alias("unique_users"),
        )

    def _raters(self, ratings: DataFrame) -> DataFrame:
        group_keys = [
            "movie_id",
            F.expr(f"{self.delivery} AS delivery"),
            F.expr("shiftright(user_id, 6) AS word"),
        ]
        return ratings.groupBy(*group_keys).agg(
            F.expr("bit_or(shiftleft(1L, INT(user_id & 63))) AS users"),
            F.count("rating").alias("rating_count"),
            F.sum(to_tenths("rating")).alias("rating_tenths"),
        )

    def _gains(
        self, incoming: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Compute increments per movie and delivery from the `incoming` rater bitmaps, relative to `existing`."""
        bitmaps = incoming.selectExpr("*", "0L AS known", "0L AS had")
        if existing is not None:
            prior = existing.selectExpr(
                "movie_id",
                "delivery",
                "word",
                "users",
                "users AS known",
                "rating_count AS had",
            )
            bitmaps = (
                union_all([bitmaps, prior])
                .groupBy("movie_id", "delivery", "word")
                .agg(
                    *(F.bit_or(column).alias(column) for column in ("users", "known")),
                    *(
                        F.zeroifnull(F.sum(column)).alias(column)
                        for column in ("rating_count", "rating_tenths", "had")
                    ),
                )
            )
        users_after = f"IF(sum(had + rating_count) >= {self.min_ratings}, zeroifnull(sum(bit_count(users))), 0)"
        users_before = (
            f"IF(sum(had) >= {self.min_ratings}, zeroifnull(sum(bit_count(known))), 0)"
        )
        increments = bitmaps.groupBy("movie_id", "delivery").agg(
            F.expr("sum(rating_count) AS rating_count"),
            F.expr("sum(rating_tenths) AS rating_tenths"),
            F.expr(f"{users_after} - {users_before} AS unique_users"),
            F.expr("0L AS unrated"),
        )
        return increments.where("rating_count > 0 OR unique_users > 0").drop("delivery")


class ExactRatingCapture(RatingCapture):
    """A `RatingCapture` that counts each user once per movie by treating all ratings as a single delivery."""

    name = "capture_exact_rating_stats"
    delivery = "CAST(NULL AS TIMESTAMP_NTZ)"
    min_ratings = 0
    rater_keys = ("movie_id", "word")


CAPTURES: dict[str, type[ChangeCapture]] = {
    "imdb_movies": MovieCapture,
    "movies_metadata": MetadataCapture,
    "rating_stats": RatingCapture,
    "exact_rating_stats": ExactRatingCapture,
}

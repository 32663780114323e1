"""Keyed silver and gold tables maintained by change data capture and the scheduled refresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from filmstrata.jobs.logs import merge_audit
from filmstrata.operators.mutations import (
    MERGE_COLUMNS,
    RowCounts,
    count_merge_actions,
    upsert,
)
from filmstrata.plans import keyed, star
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Target:
    """A target table and the definition of how to refresh it.

    `source` computes the current rows from `reads`: bronze tables for a silver target, or other targets for a
    gold one. New rows in `triggers` trigger a refresh of a silver target. A refresh does not update `insert_only`
    columns for existing keys. A target without `keys` is fully rebuilt instead of merged.
    """

    name: str
    layer: str
    table: str
    columns: str
    keys: tuple[str, ...]
    source: Callable[..., DataFrame]
    reads: tuple[str, ...]
    triggers: tuple[str, ...] = ()
    insert_only: tuple[str, ...] = ()

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.table}"

    @property
    def upstream(self) -> tuple[str, ...]:
        """The targets that must be refreshed before this one."""
        return self.reads if self.layer == "gold" else ()

    @property
    def feeds(self) -> frozenset[str]:
        """The bronze tables whose new rows trigger a refresh of this target, directly or through upstream targets."""
        return frozenset(self.triggers).union(
            *(TARGETS[name].feeds for name in self.upstream)
        )

    def stored(self, warehouse: Warehouse) -> Table:
        schema = f"{self.columns}, {MERGE_COLUMNS}" if self.keys else self.columns
        return warehouse.table(self.layer, self.table, schema, keys=self.keys)

    def size(self, warehouse: Warehouse, before_label: str | None = None) -> int:
        """Return the row count, currently or prior to `before_label`. Scan only if that version has no audit entry."""
        table = self.stored(warehouse)
        if not (version := table.version(before_label)):
            return 0
        entries = (
            merge_audit(warehouse)
            .read()
            .where(f"target_table = '{self.name}' AND version = {version}")
            .collect()
        )
        return entries[0].rows_after if entries else table.read(before_label).count()

    def merge(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        label: str | None,
        insert_only: Sequence[str] = (),
    ) -> RowCounts:
        """Upsert a `source_df` that covers most keys by rewriting the table, unless already committed under `label`."""
        table = self.stored(warehouse)
        with table.exclusive():
            version = table.version(label) + 1
            merged_df = table.rewrite(
                lambda target_df: upsert(target_df, source_df, self.keys, insert_only),
                label,
            )
        return replace(count_merge_actions(merged_df), version=version)

    def merge_few(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        label: str | None,
        filter_affected: Callable[[DataFrame], DataFrame],
    ) -> RowCounts:
        """Upsert a small set of keys, shuffling and writing only their rows, which `filter_affected` selects from the table."""
        table = self.stored(warehouse)
        with table.exclusive():
            if not (version := table.version(label)):
                return replace(
                    count_merge_actions(
                        table.replace(upsert(table.read(), source_df, self.keys), label)
                    ),
                    version=1,
                )
            rows_before = self.size(warehouse, label)
            changed_df = upsert(
                table.read(label, filter_affected), source_df, self.keys
            ).where("merge_action != 'KEPT'")
            counts = count_merge_actions(table.append(changed_df, label))
            table.compact(lambda df: df.sortWithinPartitions(*self.keys))
            return replace(counts, rows_before=rows_before, version=version + 1)

    def rebuild(
        self, warehouse: Warehouse, source_df: DataFrame, label: str
    ) -> RowCounts:
        """Overwrite the table, counting all existing rows as deleted and all new rows as inserted."""
        table = self.stored(warehouse)
        with table.exclusive():
            rows_before = self.size(warehouse, label)
            version = table.version(label) + 1
            return RowCounts(
                rows_before,
                table.replace(source_df, label).count(),
                rows_deleted=rows_before,
                version=version,
            )


_TARGETS = (
    Target(
        "imdb_movies",
        "silver",
        "imdb_movies_incremental",
        "tconst string, title string, originaltitle string, genres string, release_year bigint, runtime bigint, "
        "imdb_rating decimal(38,1), numvotes bigint",
        keys=("tconst",),
        source=keyed.imdb_movies,
        reads=("title_basics", "title_ratings"),
        triggers=("title_basics", "title_ratings"),
        insert_only=("originaltitle",),
    ),
    Target(
        "movies_metadata",
        "silver",
        "movies_metadata_incremental",
        "movie_id bigint, title string, budget bigint, revenue bigint, popularity double, vote_average double, "
        "vote_count bigint, genres string, production_companies string, runtime bigint, release_date date, "
        "release_year bigint, original_language string, status string, imdb_id string",
        keys=("movie_id",),
        source=keyed.movies_metadata,
        reads=("movies_metadata",),
        triggers=("movies_metadata",),
    ),
    Target(
        "rating_stats",
        "silver",
        "movielens_ratings_incremental",
        "movie_id bigint, title string, genres string, avg_rating double, rating_count bigint, unique_users bigint",
        keys=("movie_id",),
        source=keyed.rating_stats,
        reads=("ml_ratings", "ml_movies"),
        triggers=("ml_ratings",),
        insert_only=("title", "genres"),
    ),
    # Stored separately from the star schema's `dim_movies`, whose surrogate keys the published fact tables reference.
    Target(
        "dim_movies",
        "gold",
        "dim_movies_current",
        "movie_sk bigint, movie_id bigint, title string, original_language string, status string, runtime bigint, "
        "release_date date, release_year bigint, budget bigint, revenue bigint, imdb_id string, tconst string, "
        "imdb_rating decimal(38,1), numvotes bigint, tmdb_popularity double, tmdb_vote_average double, "
        "tmdb_vote_count bigint, production_companies string, genres_json string",
        keys=(),
        source=star.dim_movies,
        reads=("movies_metadata", "imdb_movies"),
    ),
    Target(
        "movie_popularity",
        "gold",
        "movie_popularity",
        "tconst string, title string, genres string, release_year bigint, imdb_rating decimal(38,1), "
        "numvotes bigint, movielens_avg_rating double, movielens_rating_count bigint, tmdb_popularity double, "
        "tmdb_vote_average double",
        keys=("tconst",),
        source=keyed.movie_popularity,
        reads=("imdb_movies", "rating_stats", "movies_metadata"),
    ),
    Target(
        "financial_performance",
        "gold",
        "financial_performance",
        "movie_id bigint, title string, budget bigint, revenue bigint, profit bigint, roi double, "
        "profit_margin double, release_year bigint, genres string, production_companies string",
        keys=("movie_id",),
        source=keyed.financial_performance,
        reads=("movies_metadata",),
    ),
    Target(
        "genre_financials",
        "gold",
        "genre_financials",
        "genre string, release_year bigint, total_movies bigint, avg_roi double, avg_revenue double, "
        "avg_budget double, avg_profit double, total_revenue bigint",
        keys=("genre", "release_year"),
        source=keyed.genre_financials,
        reads=("financial_performance",),
    ),
)

TARGETS = {target.name: target for target in _TARGETS}


def drop_merge_metadata(df: DataFrame) -> DataFrame:
    """Drop the merge metadata columns from a keyed table."""
    return df.drop("inserted_at", "last_updated", "merge_action")

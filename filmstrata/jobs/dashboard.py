"""Precompute and publish dashboard panel data so that a front end only has to read small tables."""

from __future__ import annotations

import uuid
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from filmstrata.concurrency import run_in_parallel
from filmstrata.jobs.logs import Entry
from filmstrata.jobs.publishing import publish
from filmstrata.plans.dashboard import TABS
from filmstrata.plans.datasets import MARTS, SILVER
from filmstrata.session import create_small_df
from filmstrata.sources.schemas import BRONZE_FIELDS
from filmstrata.sources.scratch import scratch_scope
from filmstrata.sources.tables import run_label
from filmstrata.sources.warehouse import Warehouse

CONTENTS_SCHEMA = "tab string, panel string, row_count bigint, published_at timestamp_ntz, folder string"
_STAR_TABLES = (
    "dim_movies",
    "dim_genres",
    "dim_date",
    "fact_movie_financials",
    "bridge_movie_genre",
)


@dataclass(frozen=True)
class Choices:
    """User-selectable dashboard filters. Unset filters fall back to each panel's default.

    The genre trend panel uses all `genres`, while single-genre panels use only the first.
    """

    years: tuple[int, int] | None = None
    genres: Sequence[str] = ()
    tag: str | None = None

    def of(self, panel: str) -> dict[str, object]:
        panel_kwargs: dict[str, object] = {}
        if self.years and panel in ("year_winners", "genre_trend", "revenue_trend"):
            panel_kwargs["first"], panel_kwargs["last"] = self.years
        if self.genres and panel == "genre_trend":
            panel_kwargs["genres"] = self.genres
        if self.genres and panel in ("popular_in_genre", "best_in_genre"):
            panel_kwargs["genre"] = self.genres[0]
        if self.tag is not None and panel == "movies_for_tag":
            panel_kwargs["tag"] = self.tag
        return panel_kwargs


def publish_dashboard(
    warehouse: Warehouse, now: datetime, filters: Choices = Choices()
) -> DataFrame:
    """Rebuild gold from a single bronze snapshot and write each panel of the nine tabs to a `dashboard` table.

    Returns the `contents` manifest, which is written last and lists each panel's directory. Readers that use the
    manifest never mix panels from different runs.
    """
    bronze = warehouse.bronze()
    label = run_label(now, uuid.uuid4().hex)
    bronze_snapshot = {name: bronze[name] for name in BRONZE_FIELDS}
    datasets = ChainMap(
        publish(warehouse, [*SILVER, *MARTS, *_STAR_TABLES], now, bronze),
        bronze_snapshot,
    )

    def write_panel(tab: str, panel: str) -> Entry:
        table = warehouse.table("dashboard", panel)
        with table.exclusive():
            panel_df = table.replace(
                TABS[tab][panel](datasets, **filters.of(panel)), label
            )
            (folder,) = table.live_folders()
        return {
            "tab": tab,
            "panel": panel,
            "row_count": panel_df.count(),
            "published_at": now,
            "folder": folder,
        }

    with scratch_scope():
        entries = run_in_parallel(
            warehouse.spark,
            (partial(write_panel, tab, panel) for tab in TABS for panel in TABS[tab]),
        )
    return warehouse.table("dashboard", "contents").replace(
        create_small_df(warehouse.spark, entries, CONTENTS_SCHEMA).coalesce(1)
    )

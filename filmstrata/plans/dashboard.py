"""Dashboard panel registry. Each panel takes the datasets, plus keyword arguments for user-selected options."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.ranking import ascending
from filmstrata.plans import health, star
from filmstrata.plans.marts import (
    audience,
    catalog,
    finance,
    genres,
    movies,
    people,
    shortlists,
    tags,
)

Datasets = Mapping[str, DataFrame]
Panel = Callable[..., DataFrame]


def _dataset_panel(
    dataset_name: str,
    report: Callable[..., DataFrame] = lambda rows: rows,
    **defaults: object,
) -> Panel:
    return lambda datasets, **options: report(
        datasets[dataset_name], **{**defaults, **options}
    )


def _multi_dataset_panel(
    dataset_names: Sequence[str], report: Callable[..., DataFrame]
) -> Panel:
    return lambda datasets, **options: report(
        *(datasets[name] for name in dataset_names), **options
    )


def _top_rated_panel(report: Callable[..., DataFrame], **defaults: object) -> Panel:
    def run_top_rated_report(movie_ratings: DataFrame, **options: object) -> DataFrame:
        return report(shortlists.top_rated(movie_ratings), **options)

    return _dataset_panel("silver_movie_ratings", run_top_rated_report, **defaults)


def _top_k_from_list(lists: DataFrame, name: str, k: int = 10) -> DataFrame:
    return (
        lists.where((F.col("list_name") == name) & (F.col("position") <= k))
        .drop("list_name")
        .orderBy("position")
    )


def _sort_and_limit(rows: DataFrame, k: int) -> DataFrame:
    return rows.orderBy(*ascending(*rows.columns)).limit(k)


def _movies_for_tag(
    by_tag: DataFrame, tag: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` movies for `tag`, defaulting to the most used tag."""
    return (
        tags.top_tag_movies(by_tag, tags=1, titles=k)
        if tag is None
        else tags.movies_for_tag(by_tag, tag, k)
    )


def _source_health(datasets: Datasets) -> DataFrame:
    return health.source_health(datasets, health.MONITORED_FIELDS).withColumn(
        "rows_m", F.col("row_count") / 1e6
    )


TABS: dict[str, dict[str, Panel]] = {
    "popularity": {
        "top_rated_titles": _dataset_panel(
            "top_movies", _top_k_from_list, name="by_rating"
        ),
        "top_voted_titles": _dataset_panel(
            "top_movies", _top_k_from_list, name="by_votes"
        ),
        "compared_ratings": _dataset_panel("rating_comparison", _sort_and_limit, k=200),
        "linked_ratings": _multi_dataset_panel(
            ["title_basics", "title_ratings", "silver_movie_ratings", "ml_links"],
            movies.rating_comparison_by_links,
        ),
        "year_winners": _dataset_panel("most_popular_by_year", movies.year_winners),
        "genre_options": _dataset_panel("genre_by_year", genres.genre_options),
        "popular_in_genre": _dataset_panel(
            "silver_imdb_movies", movies.popular_in_genre, genre="Drama"
        ),
    },
    "genres": {
        "genre_stats": _dataset_panel("genre_by_year", genres.genre_stats),
        "genre_headlines": _dataset_panel("genre_by_year", genres.genre_headlines),
        "best_rated_genres": _dataset_panel(
            "genre_by_year", genres.top_genres, measure="avg_rating"
        ),
        "best_earning_genres": _dataset_panel(
            "genre_by_year", genres.top_genres, measure="avg_revenue"
        ),
        "largest_genres": _dataset_panel(
            "genre_by_year", genres.top_genres, measure="total_movies"
        ),
        "genre_trend": _dataset_panel("genre_by_year", genres.genre_trend_matrix),
    },
    "finance": {
        "financial_summary": _dataset_panel(
            "movie_financials", finance.financial_summary
        ),
        "top_revenue": _dataset_panel(
            "movie_financials", finance.top_earners, measure="revenue"
        ),
        "top_profit": _dataset_panel(
            "movie_financials", finance.top_earners, measure="profit"
        ),
        "top_roi": _dataset_panel(
            "movie_financials",
            finance.top_earners,
            measure="roi",
            min_budget=finance.MIN_ROI_BUDGET,
        ),
        "budget_against_revenue": _dataset_panel(
            "movie_financials", finance.budget_against_revenue
        ),
        "revenue_trend": _dataset_panel("movie_financials", finance.revenue_trend),
        "roi_quartiles": _dataset_panel("movie_financials", finance.roi_quartiles),
        "profit_by_genre_and_quarter": _multi_dataset_panel(
            ["fact_movie_financials", "bridge_movie_genre", "dim_movies", "dim_date"],
            star.profit_by_genre_and_quarter,
        ),
    },
    "catalog": {
        "catalog_totals": _dataset_panel("catalog_summary"),
        "catalog_type_counts": _dataset_panel("catalog_summary", catalog.type_counts),
        "catalog_growth": _dataset_panel("catalog_added_by_year", catalog.growth),
        "top_countries": _dataset_panel(
            "catalog_breakdown", catalog.leading_labels, facet="country", k=15
        ),
        "top_catalog_genres": _dataset_panel(
            "catalog_breakdown", catalog.leading_labels, facet="genre", k=15
        ),
        "top_maturity_ratings": _dataset_panel(
            "catalog_breakdown", catalog.leading_labels, facet="maturity", k=10
        ),
    },
    "users": {
        "rating_totals": _dataset_panel("user_activity", audience.rating_totals),
        "rating_histogram": _dataset_panel(
            "rating_distribution", lambda rows: rows.orderBy(*ascending("rating"))
        ),
        "most_rated": _top_rated_panel(shortlists.shortlist, name="most_rated", k=10),
        "top_users": _dataset_panel("user_activity", audience.top_users),
        "activity_trend": _dataset_panel("ratings_by_year", audience.activity_trend),
        "popular_but_disliked": _top_rated_panel(
            shortlists.shortlist, name="popular_but_disliked"
        ),
    },
    "recommendations": {
        "rated_genres": _top_rated_panel(shortlists.rated_genres),
        "best_in_genre": _top_rated_panel(shortlists.best_in_genre, genre="Drama"),
        "top_tags": _dataset_panel("movies_by_tag", tags.top_tags),
        "movies_for_tag": _dataset_panel("movies_by_tag", _movies_for_tag),
        "best_movies": _top_rated_panel(shortlists.shortlist, name="best"),
        "hidden_gems": _top_rated_panel(shortlists.shortlist, name="hidden_gems"),
    },
    "people": {
        "people_counts": _dataset_panel("people_performance", people.people_counts),
        "top_actors": _dataset_panel(
            "people_performance", people.top_people, role="actor", measure="avg_rating"
        ),
        "top_directors": _dataset_panel(
            "people_performance",
            people.top_people,
            role="director",
            measure="avg_rating",
        ),
        "popular_directors": _dataset_panel(
            "people_performance",
            people.top_people,
            role="director",
            measure="total_votes",
        ),
        "top_pairs": _dataset_panel("actor_director_combos", people.top_pairs),
        "collaboration_groups": _multi_dataset_panel(
            ["silver_cast_crew", "name_basics"], people.collaboration_groups
        ),
    },
    "engagement": {
        "most_viewed": _top_rated_panel(shortlists.most_viewed),
        "most_tagged": _dataset_panel("movies_by_tag", tags.most_tagged_movies),
        "most_engaging_genres": _dataset_panel(
            "engagement_by_genre", audience.most_engaging_genres
        ),
    },
    "health": {
        "source_health": _source_health,
        "null_breakdown": lambda datasets: health.null_breakdown(
            _source_health(datasets)
        ),
        "source_duplicates": health.source_duplicates,
    },
}

PANELS = {name: panel for panels in TABS.values() for name, panel in panels.items()}

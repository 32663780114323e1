"""Tests for the published marts and star schema, and the dashboard, lineage and CLI built on them."""

from collections import ChainMap

import pytest

from filmstrata import cli
from filmstrata.jobs import lineage, publishing
from filmstrata.jobs.dashboard import Choices, publish_dashboard
from filmstrata.plans.dashboard import PANELS
from filmstrata.plans.datasets import SILVER, STAR
from filmstrata.queries import (
    audience_sql,
    catalog_sql,
    movies_sql,
    operations_sql,
    people_sql,
    quality_sql,
    silver_sql,
    star_sql,
)
from filmstrata.queries.ingestion import load
from filmstrata.sources.exports import read_table
from filmstrata.sources.routing import route_files
from filmstrata.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_matches_sql,
    data_folder,
    append_to_bronze,
    run_sql,
    collect_sorted,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("built")), data_folder("sf0.01")
    )
    publishing.build_gold_marts(warehouse)
    publishing.build_star_schema(warehouse)
    return warehouse


@pytest.mark.parametrize("name", [*SILVER, *operations_sql.MARTS, *STAR])
def test_published_dataset_matches_reference_sql(built, name):
    sql = operations_sql.MARTS.get(name) or getattr(
        silver_sql if name in SILVER else star_sql, name.upper()
    )
    columns, _ = run_sql(built.seed, sql)
    published_df = publishing.read_published_tables(built)[name]
    assert sorted(published_df.columns) == sorted(columns)
    assert_matches_sql(published_df.select(*columns), built.seed, sql)


def test_republishing_replaces_dataset_and_updates_catalog(spark, warehouse):
    for country in ("Peru", "Chile"):
        append_to_bronze(
            warehouse, "show_catalog", {"title": "Alpha", "country": country}
        )
        publishing.publish(warehouse, ["dim_countries"])
    assert collect_sorted(
        publishing.read_published_tables(warehouse)["dim_countries"]
    ) == [(1, "Chile"), (2, "Peru")]
    assert collect_sorted(spark.table("dim_countries")) == [(1, "Chile"), (2, "Peru")]


def test_empty_partitioned_fact_table_preserves_column_types(warehouse):
    written_df = publishing.publish(warehouse, ["fact_ratings"])["fact_ratings"]
    assert sorted(
        publishing.read_published_tables(warehouse)["fact_ratings"].dtypes
    ) == sorted(written_df.dtypes)


def part(sql, condition, *excluded_columns):
    return f"SELECT * EXCLUDE ({', '.join(excluded_columns)}) FROM ({sql}) WHERE {condition}"


def ranked_list_sql(sql, list_name, k=15):
    return part(sql, f"list_name = '{list_name}' AND position <= {k}", "list_name")


def top_genres_sql(metric):
    columns = "genre, total_movies, avg_rating, avg_revenue, avg_revenue / 1e6 AS avg_revenue_m"
    return f"SELECT {columns} FROM ({movies_sql.GENRE_LEADERS}) WHERE {metric}_position <= 15"


PANEL_ROWS = {
    "top_rated_titles": ranked_list_sql(movies_sql.TOP_MOVIES, "by_rating", 10),
    "top_voted_titles": ranked_list_sql(movies_sql.TOP_MOVIES, "by_votes", 10),
    "compared_ratings": f"{movies_sql.RATING_COMPARISON} ORDER BY ALL LIMIT 200",
    "popular_in_genre": part(movies_sql.POPULAR_IN_GENRE, "genre = 'Drama'", "genre"),
    "best_rated_genres": top_genres_sql("rating"),
    "best_earning_genres": top_genres_sql("revenue"),
    "largest_genres": top_genres_sql("movies"),
    "top_revenue": ranked_list_sql(movies_sql.FINANCIAL_LEADERS, "revenue", 10),
    "top_profit": ranked_list_sql(movies_sql.FINANCIAL_LEADERS, "profit"),
    "top_roi": ranked_list_sql(movies_sql.FINANCIAL_LEADERS, "roi"),
    "top_countries": part(
        catalog_sql.CATALOG_BREAKDOWN, "facet = 'country' AND position <= 15", "facet"
    ),
    "top_catalog_genres": part(
        catalog_sql.CATALOG_BREAKDOWN, "facet = 'genre' AND position <= 15", "facet"
    ),
    "top_maturity_ratings": part(
        catalog_sql.CATALOG_BREAKDOWN, "facet = 'maturity' AND position <= 10", "facet"
    ),
    "most_rated": ranked_list_sql(audience_sql.MOVIE_SHORTLISTS, "most_rated", 10),
    "most_viewed": f"""
        SELECT * RENAME (rating_count AS view_count) FROM ({ranked_list_sql(audience_sql.MOVIE_SHORTLISTS, "most_rated")})""",
    "popular_but_disliked": ranked_list_sql(
        audience_sql.MOVIE_SHORTLISTS, "popular_but_disliked"
    ),
    "best_movies": ranked_list_sql(audience_sql.MOVIE_SHORTLISTS, "best"),
    "hidden_gems": ranked_list_sql(audience_sql.MOVIE_SHORTLISTS, "hidden_gems"),
    "best_in_genre": part(audience_sql.RECOMMEND_BY_GENRE, "genre = 'Drama'", "genre"),
    "top_actors": ranked_list_sql(people_sql.PEOPLE_LEADERS, "actors_by_rating"),
    "top_directors": ranked_list_sql(people_sql.PEOPLE_LEADERS, "directors_by_rating"),
    "popular_directors": ranked_list_sql(
        people_sql.PEOPLE_LEADERS, "directors_by_votes"
    ),
    "collaboration_groups": people_sql.COLLABORATION_GROUPS,
    "profit_by_genre_and_quarter": star_sql.STAR_PROFIT_BY_GENRE_QUARTER,
    "linked_ratings": movies_sql.RATING_COMPARISON_BY_LINKS,
    "year_winners": movies_sql.YEAR_WINNERS,
    "genre_options": movies_sql.GENRE_OPTIONS,
    "genre_stats": f"SELECT genre, total_movies, avg_rating, avg_revenue FROM ({movies_sql.GENRE_LEADERS})",
    "genre_headlines": movies_sql.GENRE_HEADLINES,
    "genre_trend": movies_sql.GENRE_TREND_MATRIX,
    "financial_summary": movies_sql.FINANCIAL_SUMMARY,
    "budget_against_revenue": movies_sql.BUDGET_AGAINST_REVENUE,
    "revenue_trend": movies_sql.REVENUE_TREND,
    "catalog_totals": catalog_sql.CATALOG_SUMMARY,
    "catalog_type_counts": catalog_sql.CATALOG_TYPE_COUNTS,
    "catalog_growth": catalog_sql.CATALOG_GROWTH,
    "rating_totals": audience_sql.RATING_TOTALS,
    "rating_histogram": audience_sql.RATING_DISTRIBUTION,
    "top_users": audience_sql.TOP_USERS,
    "activity_trend": audience_sql.ACTIVITY_TREND,
    "rated_genres": audience_sql.RATED_GENRES,
    "top_tags": f"SELECT DISTINCT tag_position, tag, tag_total FROM ({audience_sql.TOP_TAG_MOVIES})",
    "movies_for_tag": f"FROM ({audience_sql.TOP_TAG_MOVIES}) WHERE tag_position = 1",
    "people_counts": people_sql.PEOPLE_COUNTS,
    "top_pairs": people_sql.TOP_PAIRS,
    "most_tagged": audience_sql.MOST_TAGGED_MOVIES,
    "most_engaging_genres": audience_sql.MOST_ENGAGING_GENRES,
    "source_health": f"SELECT *, row_count / 1e6 AS rows_m FROM ({quality_sql.SOURCE_HEALTH_WITH_CREDITS})",
    "null_breakdown": f"""
        SELECT source_table, unnest(['key', 'secondary']) AS field_kind,
            unnest([null_key_field, null_secondary_field]) AS null_count
        FROM ({quality_sql.SOURCE_HEALTH_WITH_CREDITS}) WHERE source_table NOT IN ('ALL')""",
    "source_duplicates": quality_sql.SOURCE_DUPLICATES,
    # Approximate percentiles are exact at this data size.
    "roi_quartiles": f"""
        SELECT period, len(r) AS movie_count, r[ceil(len(r) * 0.25)::INT] AS roi_p25,
            r[ceil(len(r) * 0.5)::INT] AS roi_median, r[ceil(len(r) * 0.75)::INT] AS roi_p75
        FROM ({movies_sql.SORTED_RETURNS}) _(period, r)""",
}


@pytest.fixture(scope="module")
def datasets(spark, built):
    """Return the published tables plus the ID mapping and credits, which exports only contain as staged files."""
    files = route_files(read_table(spark, built.seed, "staged_files")).where(
        "target_table IN ('ml_links', 'credits')"
    )
    bronze = load(files).warehouse.bronze()
    return ChainMap(
        {name: bronze[name] for name in ("ml_links", "credits")},
        publishing.read_published_tables(built),
    )


@pytest.mark.parametrize("name", PANELS)
def test_dashboard_panels(built, datasets, name):
    assert_matches_sql(PANELS[name](datasets), built.seed, PANEL_ROWS[name])


def test_published_dashboard_includes_all_panels_and_applies_filters(spark, tmp_path):
    seed = data_folder("sf0.01")
    filters = Choices(years=(2005, 2010), genres=["Comedy", "Drama"], tag="no such tag")
    manifest_df = publish_dashboard(Warehouse(spark, str(tmp_path), seed), NOW, filters)
    panels = {row.panel: row for row in manifest_df.collect()}
    assert panels.keys() == PANELS.keys()
    assert len({row.tab for row in panels.values()}) == 9
    assert panels["movies_for_tag"].row_count == 0
    expected = {
        "most_viewed": PANEL_ROWS["most_viewed"],
        "year_winners": f"FROM ({movies_sql.YEAR_WINNERS}) WHERE release_year BETWEEN 2005 AND 2010",
        "popular_in_genre": part(
            movies_sql.POPULAR_IN_GENRE, "genre = 'Comedy'", "genre"
        ),
        "genre_trend": f"""SELECT release_year, comedy, drama FROM ({movies_sql.GENRE_TREND_MATRIX})
            WHERE release_year BETWEEN 2005 AND 2010 AND comedy + drama > 0""",
    }
    for name, sql in expected.items():
        assert_matches_sql(spark.read.parquet(panels[name].folder), seed, sql)


def test_tag_filter_is_safe_from_sql_injection(built):
    _, [(tag,)] = run_sql(
        built.seed,
        f"SELECT DISTINCT tag FROM ({audience_sql.TOP_TAG_MOVIES}) WHERE tag_position = 1",
    )
    expected = part(
        audience_sql.TOP_TAG_MOVIES,
        "tag_position = 1",
        "tag_position",
        "tag",
        "tag_total",
    )
    assert_matches_sql(
        PANELS["movies_for_tag"](publishing.read_published_tables(built), tag=tag),
        built.seed,
        expected,
    )
    assert PANELS["movies_for_tag"](
        publishing.read_published_tables(built), tag="' OR 1 = 1 --"
    ).isEmpty()


def test_lineage_matches_stored_tables(built):
    edges = lineage.record_lineage(built)
    stats = lineage.collect_table_stats(built)
    assert not edges.where("NOT is_active").isEmpty()
    metrics = lineage.lineage_metrics(edges, stats)
    assert (
        metrics.where("table_size_bytes > 0 AND last_modified IS NOT NULL").count()
        == 44
    )
    assert dict(collect_sorted(lineage.overview(edges, stats))) == {
        "data_sources": 2,
        "source_stages": 7,
        "file_routes": 29,
        "change_feeds": 5,
        "bronze_tables": 9,
        "silver_tables": 7,
        "gold_tables": 27,
    }
    assert collect_sorted(lineage.downstream_of(edges, "ml_tags")) == [
        ("movies_by_tag", 2),
        ("silver_tags", 1),
    ]


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    seed = data_folder("sf0.001")
    inbox = tmp_path / "inbox"
    (inbox / "ml").mkdir(parents=True)
    (inbox / "ml" / "tags.csv").write_text("header\n1,1,from the inbox,5\n")

    def run(*command):
        options = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--seed",
            seed,
            "--now",
            "2024-01-31T12:00",
        ]
        assert cli.main([*options, *command]) == 0
        return capsys.readouterr().out

    run("ingest", str(inbox))
    assert "SUCCESS" in run("files-to-gold", f"{seed}/staged_files.parquet")
    run("load-staged", f"{seed}/staged_files.parquet", "--clear")
    assert "SUCCESS" not in run("refresh")
    run("capture", "imdb_movies", "movies_metadata", "exact_rating_stats")
    assert "movies_by_tag" in run("marts")
    assert (
        run("report", "movies_for_tag", "tag=from the inbox", "k=1").count("\n|") == 2
    )
    assert "comedy" in run("report", "genre_trend", 'genres=["Comedy"]')
    for command in (
        "safe-merge",
        "star",
        "audience",
        "recommend",
        "check",
        "rules",
        "sweep",
        "close-runs",
        "overview",
    ):
        run(command)
    assert "genre_financials" in run("--rows", "100", "check", "--all")
    assert ".full." in run("superseded", "quality/test_results")
    assert run("superseded", "quality/test_results") in run("superseded")
    assert "true" in run("pending", "2024-01-25")
    assert "pending_rows" in run("pending")
    assert "SUSPENDED" in run("poll", "--suspend", "rating_stats")
    assert "kaggle_links_small" in run("check-tables", "bronze")
    assert "FAIL" not in run("check-tables", "gold")
    assert "resolved" in run("resolve")
    assert "INSERT" in run("changes", "2024-01-01")
    assert "model_rmse" in run("backtest", "2024-01-01T01:00+01:00")
    assert all(
        f" {task}|" in run("--rows", "500", "status", "sla")
        for task in ("ingest", "capture", "safe_merge")
    )
    assert "retried" in run("reprocess", "ml_ratings")
    assert "load_failure" in run("alerts")
    assert "BRONZE" in run("lineage")
    assert "ordinal_position" in run("dictionary")
    for view in cli.STATUS_VIEWS:
        assert run("status", view)


def test_report_on_unpublished_mart_exits_with_error(spark, tmp_path, capsys):
    assert cli.main(["--warehouse", str(tmp_path), "report", "top_users"]) == 1
    assert "user_activity has not been written yet" in capsys.readouterr().err

"""Movie budget, revenue and profitability metrics, built from the typed metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import rounded_mean, rounded_ratio, to_wide_decimal
from filmstrata.operators.ranking import (
    TopKSpec,
    cumulative_counts,
    median_bounds,
    build_top_k_lists,
)

MIN_ROI_BUDGET = 1_000_000
_LEADER_COLUMNS = (
    "movie_id",
    "title",
    "budget",
    "revenue",
    "profit",
    "roi",
    "release_year",
)
_LEADER_TIEBREAKERS = ("movie_id", "title", "budget", "revenue", "release_year")


def with_profit(movies: DataFrame) -> DataFrame:
    """Filter to movies with a known (positive) budget and revenue, and add `profit`."""
    return movies.where("budget > 0 AND revenue > 0").withColumn(
        "profit", F.expr("revenue - budget")
    )


def with_roi_and_margin(movies: DataFrame) -> DataFrame:
    """Apply `with_profit` and add profit as a percentage of budget (`roi`) and of revenue, to two decimal places."""
    scaled_profit = to_wide_decimal("profit") * 100
    return with_profit(movies).withColumns(
        {
            "roi": rounded_ratio(scaled_profit, F.col("budget"), 2),
            "profit_margin": rounded_ratio(scaled_profit, F.col("revenue"), 2),
        }
    )


def movie_financials(metadata: DataFrame) -> DataFrame:
    """Compute profit, ROI, revenue-to-budget ratio and margin for each movie with a known budget and revenue."""
    revenue_ratio = rounded_ratio(to_wide_decimal("revenue"), F.col("budget"), 2).alias(
        "revenue_to_budget_ratio"
    )
    return with_roi_and_margin(metadata).select(
        "movie_id",
        "title",
        "budget",
        "revenue",
        "profit",
        "roi",
        revenue_ratio,
        "profit_margin",
        "release_year",
        "genres",
        "production_companies",
    )


def financial_summary(financials: DataFrame) -> DataFrame:
    """Compute the movie count, mean revenue, mean profit and exact median ROI.

    Spark's `median` collects every distinct value in a single task. To avoid that, this derives the median from
    range-partitioned cumulative counts of ROI values, counted in the same pass over the movies as the sums.
    """
    totals_by_roi = financials.groupBy("roi").agg(
        F.count("*").alias("movies"),
        F.sum(to_wide_decimal("revenue")).alias("revenue"),
        F.sum(to_wide_decimal("profit")).alias("profit"),
    )
    lower, upper = median_bounds(F.col("roi").cast("decimal(30,2)"))
    return cumulative_counts(totals_by_roi, "roi", "movies").agg(
        F.zeroifnull(F.sum("movies")).alias("total"),
        rounded_ratio(F.sum("revenue"), F.sum("movies"), 0).alias("avg_rev"),
        rounded_ratio(F.sum("profit"), F.sum("movies"), 0).alias("avg_profit"),
        rounded_ratio(lower + upper, F.lit(2), 0).alias("med_roi"),
    )


def top_earners(
    financials: DataFrame, measure: str, k: int = 10, min_budget: int = 0
) -> DataFrame:
    """Return the top `k` movies by `measure`: revenue, profit or roi."""
    return TopKSpec(measure, k, f"budget >= {min_budget:d}").of(
        financials.select(*_LEADER_COLUMNS), _LEADER_TIEBREAKERS
    )


def financial_leaders(
    financials: DataFrame, min_budget: int = MIN_ROI_BUDGET
) -> DataFrame:
    """Return the top 500 movies by revenue and the top 10 by profit and by ROI. `min_budget` applies only to ROI."""
    specs = {
        "revenue": TopKSpec("revenue", 500),
        "profit": TopKSpec("profit", 10),
        "roi": TopKSpec("roi", 10, f"budget >= {min_budget:d}"),
    }
    return build_top_k_lists(
        financials.select(*_LEADER_COLUMNS), specs, _LEADER_TIEBREAKERS
    )


def budget_against_revenue(financials: DataFrame, k: int = 500) -> DataFrame:
    """Return scatter plot data for the top `k` movies by revenue: budget and revenue, unscaled and in millions."""
    return top_earners(financials, "revenue", k).selectExpr(
        "position",
        "budget",
        "revenue",
        "budget / 1e6 AS budget_m",
        "revenue / 1e6 AS revenue_m",
    )


def revenue_trend(
    financials: DataFrame, first: int = 1980, last: int = 2023
) -> DataFrame:
    """Compute mean revenue per release year, unscaled and in millions."""
    by_year = financials.where(F.col("release_year").between(first, last)).groupBy(
        "release_year"
    )
    yearly_means = by_year.agg(
        rounded_mean(to_wide_decimal("revenue"), 0).alias("avg_revenue")
    )
    return yearly_means.withColumn("avg_revenue_m", F.col("avg_revenue") / 1e6)


def roi_quartiles(financials: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate ROI quartiles per release year and for `ALL`, with a rank error of at most 1 / `accuracy`."""
    periods = financials.selectExpr(
        "roi", "explode(array_compact(array(STRING(release_year), 'ALL'))) AS period"
    )
    quartiles = periods.groupBy("period").agg(
        F.count("*").alias("movie_count"),
        F.percentile_approx("roi", [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
    )
    return quartiles.selectExpr(
        "period",
        "movie_count",
        "quartiles[0] AS roi_p25",
        "quartiles[1] AS roi_median",
        "quartiles[2] AS roi_p75",
    )

"""Column registry: descriptions, data quality rules and violation counts for important columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.parsing import try_number_sql
from filmstrata.operators.joins import join_skewed
from filmstrata.operators.rows import union_all
from filmstrata.session import create_small_df

REGISTRY_SCHEMA = (
    "table_name string, column_name string, description string, business_rule string, rule_sql string, "
    "parent_table string, is_primary_key boolean, may_be_null boolean"
)


@dataclass(frozen=True)
class ColumnRule:
    """A data quality rule. A non-null value passes if `rule_sql` is not false and it is in `parent_table`, if set."""

    table_name: str
    column_name: str
    description: str
    business_rule: str
    rule_sql: str = "true"
    parent_table: str | None = None
    is_primary_key: bool = False
    may_be_null: bool = False


STANDARD_RULES = (
    ColumnRule(
        "title_basics",
        "tconst",
        "The title database's id of a title",
        "The letters tt, then only digits",
        r"tconst RLIKE r'^tt[0-9]+\z'",
        is_primary_key=True,
    ),
    ColumnRule(
        "title_ratings",
        "averagerating",
        "The title's public score",
        "From 1 to 10",
        "averagerating BETWEEN 1 AND 10",
    ),
    ColumnRule(
        "title_ratings",
        "numvotes",
        "How many people voted on the score",
        "Positive",
        "numvotes > 0",
    ),
    ColumnRule(
        "ml_ratings",
        "rating",
        "The stars that one user gave one movie",
        "Half steps from 0.5 to 5",
        "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)",
    ),
    ColumnRule(
        "ml_ratings",
        "user_id",
        "The rating site's number for a user",
        "Positive",
        "user_id > 0",
    ),
    ColumnRule(
        "movies_metadata",
        "id",
        "The metadata feed's number for a movie, as text",
        "Reads as a number",
        f"{try_number_sql('id', 'bigint')} IS NOT NULL",
        is_primary_key=True,
    ),
    ColumnRule(
        "movie_popularity",
        "tconst",
        "The movie that the figures describe",
        "Known to the movie dimension",
        parent_table="dim_movies",
        is_primary_key=True,
    ),
    ColumnRule(
        "financial_performance",
        "roi",
        "Profit as a percentage of budget",
        "Absent without a budget",
        "budget != 0",
        may_be_null=True,
    ),
)


def rule_violations(
    tables: Mapping[str, DataFrame], rules: Iterable[ColumnRule]
) -> DataFrame:
    """Count rows, nulls, duplicate keys and violations for each rule. Rules on the same table share one scan."""
    rules_by_table = defaultdict(list)
    for rule in rules:
        rules_by_table[rule.table_name].append(rule)

    def count_violations(table_name: str, table_rules: list[ColumnRule]) -> DataFrame:
        df = tables[table_name]
        for rule in table_rules:
            if rule.parent_table:
                parent_keys = tables[rule.parent_table].select(
                    rule.column_name, F.lit(True).alias(_parent_match_column(rule))
                )
                df = join_skewed(df, parent_keys.distinct(), rule.column_name, "left")
        return df.agg(
            F.array(*map(_rule_counts_struct, table_rules)).alias("rules")
        ).select(F.inline("rules"))

    return union_all(
        count_violations(table_name, table_rules)
        for table_name, table_rules in rules_by_table.items()
    )


def data_dictionary(tables: Mapping[str, DataFrame], registry: DataFrame) -> DataFrame:
    """List every column in `tables` with its ordinal position, data type and registry metadata."""
    columns = (
        {
            "table_name": table_name.lower(),
            "column_name": field.name.lower(),
            "ordinal_position": position,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }
        for table_name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    )
    schema = "table_name string, column_name string, ordinal_position int, data_type string, is_nullable boolean"
    metadata_df = registry.select(
        "table_name", "column_name", "is_primary_key", "description", "business_rule"
    )
    columns_df = create_small_df(registry.sparkSession, columns, schema)
    return columns_df.join(metadata_df, ["table_name", "column_name"], "left").orderBy(
        "table_name", "ordinal_position"
    )


def _parent_match_column(rule: ColumnRule) -> str:
    return f"_{rule.column_name}_known"


def _rule_counts_struct(rule: ColumnRule) -> Column:
    column = f"`{rule.column_name}`"
    is_valid = (
        f"({rule.rule_sql}) AND {_parent_match_column(rule)} IS NOT NULL"
        if rule.parent_table
        else rule.rule_sql
    )
    duplicate_count = (
        f"count({column}) - count(DISTINCT {column})"
        if rule.is_primary_key
        else "BIGINT(NULL)"
    )
    return F.struct(
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.column_name).alias("column_name"),
        F.expr("count(*) AS rows_checked"),
        F.expr(f"count_if({column} IS NULL) AS null_count"),
        F.expr(f"{duplicate_count} AS duplicate_count"),
        F.expr(
            f"count_if({column} IS NOT NULL AND NOT ({is_valid})) AS rule_violations"
        ),
    )

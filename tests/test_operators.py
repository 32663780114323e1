"""Compare the generic operators with brute-force results, using the code paths for large inputs."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmstrata.functions.times import at
from filmstrata.operators import ranking
from filmstrata.operators.changes import apply_changes, change_feed
from filmstrata.operators.distinct import totals_with_distinct
from filmstrata.operators.graph import connected_components, find_reachable_nodes
from filmstrata.operators.joins import (
    join_on_substring,
    left_join_skewed_lookup,
    join_skewed,
)
from filmstrata.operators.mutations import (
    MERGE_COLUMNS,
    RowCounts,
    delete_where,
    count_merge_actions,
    update_where,
    upsert,
)
from filmstrata.operators.overlap import join_on_shared_items
from filmstrata.operators.rows import COPIES_PER_CHUNK, latest_per_key, repeat_rows
from tests.plan_checks import counting_rows, largest_partition_share
from tests.support import (
    DECEMBER,
    JANUARY,
    sort_rows,
    make_df,
    settings,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(0)
    keys = (
        [1] * 700 + [None] * 400 + [99] * 400 + [rng.randrange(60) for _ in range(500)]
    )
    facts_df = make_df(
        spark, "k int, v int", [(key, rng.randrange(300)) for key in keys]
    )
    lookup_df = make_df(
        spark, "k int, w int", [(None, 0), (1, -1), *((key, key) for key in range(40))]
    )
    assert collect_sorted(join_skewed(facts_df, lookup_df, "k", how)) == collect_sorted(
        facts_df.join(lookup_df, "k", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr("IF(id % 3 > 0, 0, id) AS k", "id AS v")
    lookup_df = spark.range(30_000).selectExpr("id AS k", "-id AS w")
    assert largest_partition_share(facts_df.join(lookup_df, "k")) > 0.66
    assert largest_partition_share(join_skewed(facts_df, lookup_df, "k")) < 0.3


def test_left_join_spreads_hot_lookup_key_across_partitions(spark):
    facts_df = make_df(
        spark, "k bigint, v int", [(0, 1), (0, 2), (3, 3), (4, 4), (None, 5)]
    )
    lookup_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 0 END AS k", "id AS w"
    )
    joined_df = left_join_skewed_lookup(facts_df, lookup_df, "k")
    baseline_df = facts_df.join(lookup_df, "k", "left")
    assert collect_sorted(joined_df) == collect_sorted(baseline_df)
    assert (
        largest_partition_share(joined_df)
        < 0.3
        < 0.99
        < largest_partition_share(baseline_df)
    )


def test_join_on_substring(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "Musical|Drama",
        "😀é%_",
        *("".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(40)),
    ]
    substrings = {
        "",
        "Music",
        "music",
        "l|D",
        "é%",
        "_",
        *(text[rng.randrange(5) :] for text in texts[4:]),
    }
    joined_df = join_on_substring(
        make_df(spark, "text string", zip(texts)),
        "text",
        make_df(spark, "needle string", zip([None, *substrings])),
        "needle",
    )
    expected = [
        (text, substring)
        for text in texts[1:]
        for substring in substrings
        if substring in text
    ]
    assert collect_sorted(joined_df, "text", "needle") == sort_rows(expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_and_ordered_for_any_partitioning(
    spark, partitions
):
    values = (
        [None] * 5
        + ["same"] * 300
        + ["～", "😀", "Z", "a"]
        + [str(n) for n in range(400)]
    )
    df = make_df(spark, "v string", zip(values)).repartition(partitions)
    expected = sorted(values, key=lambda value: (value is None, value))
    assert collect_sorted(
        ranking.add_row_number(df, ranking.ascending("v"), "n", start=11)
    ) == list(enumerate(expected, 11))


@pytest.mark.parametrize("k", [3, 500])
def test_top_k_rows_are_numbered_in_order_even_when_k_exceeds_row_count(spark, k):
    df = make_df(spark, "v int", zip(random.Random(0).sample(range(100), 100)))
    assert (
        collect_sorted(ranking.top_k_rows(df, [F.desc("v")], k))
        == list(enumerate(range(99, -1, -1), 1))[:k]
    )


def test_row_numbers_within_groups(spark):
    df = make_df(
        spark,
        "g string, v int",
        [(group, v) for group in (None, "a", "b") for v in range(0, 200, 2)],
    )
    numbered_df = ranking.add_group_row_number(df, "g", [F.desc("v")], "n")
    assert collect_sorted(numbered_df) == sort_rows(
        (group, v, (200 - v) // 2) for group, v in collect_sorted(df)
    )


def test_ties_share_rank_and_leave_gaps(spark):
    ranked_df = ranking.rank_descending(
        make_df(spark, "v int", zip([40, 5, None, 40, 7, None])), "v", "rank"
    )
    assert collect_sorted(ranked_df) == [
        (None, 1),
        (None, 1),
        (5, 6),
        (7, 5),
        (40, 3),
        (40, 3),
    ]


@pytest.mark.parametrize("size", [1, 2, 500, 501])
def test_exact_median(spark, size):
    rng = random.Random(size)
    values = [rng.randrange(-200, 200) for _ in range(size)]
    counts_df = ranking.cumulative_counts(
        make_df(spark, "v int, n bigint", Counter(values).items()), "v", "n"
    )
    assert sum(
        counts_df.agg(*ranking.median_bounds(F.col("v"))).first()
    ) / 2 == statistics.median(values)


def test_distinct_count_is_exact_across_bigint_range(spark):
    rng = random.Random(2)
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    rows = [
        ("none", None),
        *((rng.choice([None, "a", "b"]), rng.choice(ids)) for _ in range(1500)),
    ]
    df = make_df(spark, "g string, id bigint", rows + [("all", value) for value in ids])
    totals_df = totals_with_distinct(df, ["g"], {"n": F.count("*")}, "id", "ids")
    assert collect_sorted(totals_df) == collect_sorted(
        df.groupBy("g").agg(F.count("*"), F.count_distinct("id"))
    )


@pytest.mark.parametrize("keys", [["g"], ["g", "part"]])
@pytest.mark.parametrize("hot", [[], ["7"], [None], ["7", "8", None]])
def test_long_tail_aggregation_is_exact_regardless_of_skew(
    spark, as_if_large, keys, hot
):
    rng = random.Random(3)
    ids = [None, -(2**63), 2**63 - 1, *range(-70, 70, 5)]
    groups = [None, "", *map(str, range(100)), *hot * 60]
    rows = [
        (
            rng.choice(groups),
            rng.choice([None, 1]),
            rng.choice(ids),
            rng.choice([None, 2, 3]),
        )
        for _ in range(3000)
    ]
    df = make_df(
        spark,
        "g string, part int, id bigint, v bigint",
        rows + [("none", 1, None, None)] * 2,
    )
    aggregates = {"n": F.count("*"), "given": F.count("v"), "total": F.sum("v")}
    totals_df = totals_with_distinct(df, keys, aggregates, "id", "ids", long_tail=True)
    assert collect_sorted(totals_df) == collect_sorted(
        df.groupBy(*keys).agg(*aggregates.values(), F.count_distinct("id"))
    )


def test_latest_per_key_keeps_whole_row_and_breaks_ties_by_greatest_value(spark):
    versions = [
        (1, "old", 9, DECEMBER),
        (1, None, 1, JANUARY),
        (2, None, 9, JANUARY),
        (2, "a", 2, JANUARY),
        (2, "a", 3, JANUARY),
    ]
    latest_df = latest_per_key(
        make_df(spark, "k int, a string, b int, loaded_at timestamp_ntz", versions),
        ["k"],
    )
    assert collect_sorted(latest_df, "k", "a", "b") == [(1, None, 1), (2, "a", 3)]


def test_repeat_rows_spreads_copies_across_partitions(spark):
    copy_count = 12 * COPIES_PER_CHUNK + 1
    repeated_df = repeat_rows(
        make_df(spark, "k int, n bigint", [(1, copy_count), (2, 2), (3, 0), (4, -1)]),
        "n",
        number="i",
    )
    assert collect_sorted(
        repeated_df.groupBy("k").agg(F.count("*"), F.count_distinct("i"), F.max("i"))
    ) == [(1, copy_count, copy_count, copy_count), (2, 2, 2, 2)]
    assert largest_partition_share(repeated_df) < 0.5


@pytest.mark.parametrize("seed", range(3))
def test_change_feed_is_minimal_and_reproduces_new_snapshot(spark, seed):
    rng = random.Random(seed)
    old_rows, new_rows = (
        [(rng.randrange(12), rng.choice([None, "a", "b"])) for _ in range(30)]
        for _ in range(2)
    )
    old_df = make_df(spark, "k int, v string", old_rows)
    changes_df = change_feed(old_df, make_df(spark, "k int, v string", new_rows), "k")
    inserted = Counter(new_rows) - Counter(old_rows)
    deleted = Counter(old_rows) - Counter(new_rows)
    updated_keys = {key for key, _ in inserted} & {key for key, _ in deleted}
    rows_by_action = {"INSERT": inserted, "DELETE": deleted}
    assert collect_sorted(changes_df) == sort_rows(
        (*row, action, row[0] in updated_keys)
        for action in rows_by_action
        for row in rows_by_action[action].elements()
    )
    assert collect_sorted(apply_changes(old_df, changes_df)) == sort_rows(new_rows)


def test_upsert(spark):
    def make_source_df(rows, updated_at):
        return make_df(spark, "k int, fixed string, v string", rows).withColumn(
            "last_updated", at(updated_at)
        )

    empty_df = make_df(spark, f"k int, fixed string, v string, {MERGE_COLUMNS}", [])
    initial_df = upsert(
        empty_df,
        make_source_df([(1, None, "a"), (2, "x", "b"), (3, "x", None)], DECEMBER),
        ["k"],
        ["fixed"],
    )
    merged_df = upsert(
        initial_df,
        make_source_df([(1, "y", None), (3, "y", None), (4, "y", "d")], JANUARY),
        ["k"],
        ["fixed"],
    )
    assert collect_sorted(merged_df) == [
        (1, None, None, DECEMBER, JANUARY, "CHANGED"),
        (2, "x", "b", DECEMBER, DECEMBER, "KEPT"),
        (3, "x", None, DECEMBER, JANUARY, "CONFIRMED"),
        (4, "y", "d", JANUARY, JANUARY, "INSERTED"),
    ]
    assert count_merge_actions(merged_df) == RowCounts(
        rows_before=3, rows_inserted=1, rows_updated=2
    )


def test_update_and_delete_use_original_values_and_skip_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 3), (5, 6)])
    swapped_df = update_where(
        df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")}, flag="hit"
    )
    assert collect_sorted(swapped_df) == [(None, 3, False), (2, 1, True), (5, 6, False)]
    assert collect_sorted(delete_where(df, F.col("a") < 3)) == [(None, 3), (5, 6)]


@pytest.mark.parametrize(
    ("min_shared", "few_crowds"), [(1, 32), (2, 32), (3, 32), (2, 2)]
)
def test_shared_items_join_returns_all_items_for_each_qualifying_pair(
    spark, min_shared, few_crowds
):
    rng = random.Random(min_shared)
    left_rows, right_rows = (
        {
            (item, member)
            for item in range(25)
            for member in range(30)
            if rng.random() < (0.6 if item < 4 else 0.08)
        }
        for _ in range(2)
    )
    expected = defaultdict(list)
    actual = defaultdict(list)
    for item, left_member in sorted(left_rows):
        for right_member in (
            member for right_item, member in right_rows if right_item == item
        ):
            expected[left_member, right_member].append(item)
    left_df = make_df(spark, "item int, a int", left_rows)
    right_df = make_df(spark, "item int, b int", right_rows)
    joined_df = join_on_shared_items(
        left_df, "a", right_df, "b", "item", min_shared, 20, few_crowds
    )
    for item, left_member, right_member in collect_sorted(joined_df, "item", "a", "b"):
        actual[left_member, right_member].append(item)
    assert all(
        actual[pair] == items
        for pair, items in expected.items()
        if pair in actual or len(items) >= min_shared
    )
    assert actual.keys() <= expected.keys()


def test_single_hot_item_does_not_cause_cross_product(spark):
    def make_members_df(member_column):
        return spark.range(20_000).selectExpr(
            f"id AS {member_column}", "explode(array(-1, id)) AS item"
        )

    assert (
        join_on_shared_items(
            make_members_df("a"), "a", make_members_df("b"), "b", "item", 2
        ).count()
        == 40_000
    )


def test_groups_sharing_only_one_hot_item_are_not_paired(spark):
    def make_members_df(member_column, own_item, other_item):
        """Build 400 members of shared item 0 and own_item, plus 500 others that make other_item hotter than item 0."""
        group_df = spark.range(400).selectExpr(
            f"id AS {member_column}", f"explode(array(0, {own_item})) AS item"
        )
        return group_df.union(spark.range(400, 900).selectExpr("id", f"{other_item}"))

    with counting_rows(spark) as row_counts:
        assert (
            join_on_shared_items(
                make_members_df("a", 1, 2),
                "a",
                make_members_df("b", 2, 1),
                "b",
                "item",
                2,
            ).count()
            == 0
        )
    assert row_counts.stored < 3000
    assert row_counts.shuffled < 30_000


def bfs_depths(edges, root):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    depths, queue = {root: 0}, [root]
    for node in queue:
        for target in adjacency[node]:
            if target not in depths:
                depths[target] = depths[node] + 1
                queue.append(target)
    return depths


@pytest.mark.parametrize(("length", "max_shortcuts"), [(20, 0), (400, 10**6)])
def test_reachability_with_cycles_shortcuts_and_long_chain(
    spark, length, max_shortcuts
):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(length)] + [
        (length, 0),
        (3, 7),
        (5, 5),
        (150, 190),
        (300, 120),
    ]
    edges += [(rng.randrange(30, 60), rng.randrange(15, 60)) for _ in range(50)]
    roots = [0, 31, 40, 999]
    edges_df = make_df(spark, "source int, target int", [*edges, (None, 1), (1, None)])
    reachable_df = find_reachable_nodes(
        edges_df, make_df(spark, "root int", zip(roots * 2)), max_shortcuts
    )
    assert collect_sorted(reachable_df) == sort_rows(
        (root, *node_depth)
        for root in roots
        for node_depth in bfs_depths(edges, root).items()
    )


def test_reachability_through_hub_node(spark):
    edges = [
        (0, 1),
        (5, 0),
        (-1, 0),
        *((1, n) for n in range(2, 600)),
        *((n, n + 1000) for n in range(2, 600)),
    ]
    roots = [-1, 1, 7]
    reachable_df = find_reachable_nodes(
        make_df(spark, "source int, target int", edges),
        make_df(spark, "root int", zip(roots)),
    )
    assert collect_sorted(reachable_df) == sort_rows(
        (root, *node_depth)
        for root in roots
        for node_depth in bfs_depths(edges, root).items()
    )


def test_traversal_does_not_shuffle_visited_nodes_on_every_iteration(spark):
    leaf_edges = [(0, n) for n in range(100, 2100)]
    chain_edges = [(n, n + 1) for n in range(9)]
    edges_df = make_df(spark, "source int, target int", leaf_edges + chain_edges)
    roots_df = make_df(spark, "root int", [(0,), (None,)])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ), counting_rows(spark) as row_counts:
        reachable_df = find_reachable_nodes(edges_df, roots_df)
    assert collect_sorted(reachable_df) == sort_rows(
        (0, *node_depth)
        for node_depth in bfs_depths(leaf_edges + chain_edges, 0).items()
    )
    assert row_counts.shuffled < 6 * len(leaf_edges)


@pytest.mark.parametrize("edges_per_chunk", [5, 10_000])
def test_connected_components_with_long_chain_hub_and_small_groups(
    spark, edges_per_chunk
):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(300, 700))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_node = {}
    for node, _ in undirected_edges:
        if node not in component_by_node:
            members = bfs_depths(undirected_edges, node)
            component_by_node.update(
                dict.fromkeys(members, (min(members), len(members)))
            )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components_df = connected_components(
            make_df(spark, "source int, target int", [*edges, (5000, 5000)]),
            edges_per_chunk,
        )
    assert collect_sorted(components_df) == sort_rows(
        (node, *component) for node, component in component_by_node.items()
    )

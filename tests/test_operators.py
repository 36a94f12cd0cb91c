import random
import re
import statistics

import pyarrow as pa
import pytest

from formflow.operators import layouts
from formflow.operators.components import connected_components, build_edges_from_links
from formflow.operators.joins import (
    estimate_size_bytes,
    skew_safe_join,
    filter_new_rows,
)
from formflow.operators.ordering import with_median, with_row_number, with_previous_row
from formflow.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.plans import executed_plan, session_without_broadcast_or_coalesce
from tests.support.tables import LAYOUTS


@pytest.fixture
def cluster_like(spark):
    return session_without_broadcast_or_coalesce(spark)


def test_row_numbers_are_contiguous_and_hot_key_spans_partitions(cluster_like):
    skewed_value_expr = (
        "CASE WHEN id % 10 > 1 THEN 5 WHEN id % 10 = 1 THEN id END AS value"
    )
    df = cluster_like.range(3000).selectExpr("id", skewed_value_expr)
    numbered_df = with_row_number(df, ["value", "id"])
    sorted_rows = sorted(
        map(tuple, df.collect()), key=lambda row: (row[1] is None, row[1] or 0, row[0])
    )
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )
    assert (
        numbered_df.filter("value = 5")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        > 2
    )


def test_previous_row_comes_from_same_group(cluster_like):
    df = cluster_like.range(300).selectExpr("id", "id % 3 AS kind")
    pairs_df = with_previous_row(df, ["kind"], ["id"]).select("id", "previous.id")
    assert_same_rows(
        pairs_df.collect(), [(row_id, row_id - 3) for row_id in range(3, 300)]
    )


def test_medians_are_exact(cluster_like):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([1.0, rng.random()]) for _ in range(size)]
        for size in (0, 1, 2, 7, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    table = pa.table(
        [range(len(rows)), *map(list, zip(*rows))], names=["id", "size", "value"]
    )
    actual_df = with_median(
        cluster_like.createDataFrame(table), ["size"], "value", ["id"], "median"
    )
    expected = [
        (size, value, statistics.median(groups[size]) if size else None)
        for size, value in rows
    ]
    assert_same_rows(actual_df.drop("id"), expected)


def test_connected_components_of_long_chains_hubs_and_random_links(spark):
    rng = random.Random(5)
    chain = rng.sample(range(400), 400)
    node_links = [
        (node, f"chain {link}")
        for link in range(399)
        for node in chain[link : link + 2]
    ]
    node_links += [
        (node, f"rising {link}")
        for link in range(1000, 1200)
        for node in (link, link + 1)
    ]
    node_links += [(node, "hub") for node in range(2000, 3000)]
    node_links += [
        (rng.randrange(5000, 5600), f"random {rng.randrange(500)}") for _ in range(600)
    ]

    components = {}
    for node, link in node_links:
        merged = components.get(node, {node}) | components.get(link, {link})
        components.update(dict.fromkeys(merged, merged))
    roots = {
        node: min(member for member in components[node] if isinstance(member, int))
        for node, _ in node_links
    }

    links_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*node_links))), names=["node", "link"])
    )
    actual_df = connected_components(build_edges_from_links(links_df))
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_skew_join_splits_hot_key_joined_to_its_aggregate(cluster_like):
    df = cluster_like.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in executed_plan(joined_df)


def test_filter_new_rows_prunes_large_table_with_broadcast_semi_join(cluster_like):
    table_df = cluster_like.range(100_000)
    batch_df = cluster_like.range(99_998, 100_002)
    cluster_like.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(batch_df)
    )
    new_rows_df = filter_new_rows(table_df, batch_df, ["id"])
    assert re.search("BroadcastHashJoin .*LeftSemi", executed_plan(new_rows_df))
    assert_same_rows(new_rows_df, [(100_000,), (100_001,)])


def test_broadcasts_standard_layouts_but_not_oversized_layouts(cluster_like):
    assert_same_rows(layouts.Layouts.of(cluster_like).ranges, LAYOUTS)
    cells_df = cluster_like.range(5).selectExpr("int(id) AS row_no")
    oversized = [layouts.KeyRange("MM_Bil", "Gas", 1, 60_000, first_row=1, first_col=1)]
    assert "Broadcast" in executed_plan(
        cells_df.join(layouts.Layouts.of(cluster_like).keys(), "row_no")
    )
    assert "Broadcast" not in executed_plan(
        cells_df.join(layouts.Layouts.of(cluster_like, oversized).keys(), "row_no")
    )

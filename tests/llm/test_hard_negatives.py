import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formflow.llm import gnat, hard_negatives, queries
from formflow.llm.hard_negatives import (
    IndexConfig,
    build_index,
    quantize_embeddings,
    mine_hard_negatives,
)
from formflow.storage.scratch import ScratchDirectory
from tests.support.compare import assert_same_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
SMALL_TREE_SHAPE = IndexConfig(degree=3, leaf_rows=4, shard_rows=60, block_queries=5)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def brute_force_triplets(rows, anchor_step):
    """Yield the expected triplets by scoring every anchor against every row with exact Python integer arithmetic."""
    valid_rows = {
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    }
    for anchor_id, anchor_label, anchor in (
        row for row in valid_rows if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, label, vector in valid_rows
        )
        positives = [
            (-score, vec_id)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (-score, vec_id) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_score, positive_id in positives[:5]:
            candidates = [
                (score, vec_id)
                for score, vec_id in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(candidates[:10], start=1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def generate_clustered_rows(count, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, 4))[rng.integers(12, size=count)] + rng.normal(
        0, 0.05, (count, 4)
    )
    return [
        (vec_id, vector.tolist(), int(rng.integers(3)))
        for vec_id, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "huge",
    [[], [(990, [8e6, -1e6], 1), (991, [7e6 + 0.01, 3], 1), (992, [5e6, 0.01], 2)]],
)
def test_matches_brute_force_with_edge_cases_and_many_duplicates(spark, huge):
    duplicates = [
        (vec_id, [0.5, -0.25, 1.0, 0.0], vec_id % 3) for vec_id in range(300, 450)
    ]
    invalid = [
        (500, None, 1),
        (510, [1.0, None], 1),
        (520, [math.nan], 1),
        (530, [math.inf], 1),
        (540, [1.0], None),
    ]
    invalid += [(None, [1.0, 1.0], 0), (550, [1e30], 0)]
    edge_cases = [
        (560, [], 0),
        (570, [0.0] * 4, 1),
        (580, [2.0], 1),
        (590, [1.0] * 6, 2),
        (600, [1.0, 0.0], 77),
    ]
    rows = [
        *generate_clustered_rows(300),
        *generate_clustered_rows(3),
        *duplicates,
        *invalid,
        *edge_cases,
        *huge,
        (-10, [0.1] * 4, 0),
        (-10, [0.3] * 4, 0),
    ]
    embeddings = make_embeddings_df(spark, rows).withColumns(
        dict.fromkeys(["id", "query", "vector", "cell", "a.b"], F.lit("mine"))
    )
    assert_same_rows(
        mine_hard_negatives(
            embeddings, F.col("vec_id") % 10 == 0, shape=SMALL_TREE_SHAPE
        ),
        list(brute_force_triplets(rows, 10)),
    )


def test_empty_input_returns_no_triplets(spark):
    triplets = mine_hard_negatives(make_embeddings_df(spark, []), F.lit(True))
    assert triplets.isEmpty() and dict(triplets.dtypes)["rank"] == "int"


def test_duplicates_are_split_into_bounded_shards_and_narrow_range_prunes_cells(spark):
    rows = [
        *generate_clustered_rows(2000),
        *((vec_id, [1.0] * 4, 0) for vec_id in range(2000, 3000)),
    ]
    with ScratchDirectory(spark) as scratch:
        vectors = scratch.store(
            quantize_embeddings(
                make_embeddings_df(spark, rows), F.col("vec_id") < 50, 256
            )
        )
        index = build_index(vectors, scratch, IndexConfig(leaf_rows=16, shard_rows=200))
        assert (
            max(
                size
                for *_, size in index.rows.groupBy("cell", "shard").count().collect()
            )
            < 260
        )
        assert index.nodes.agg(F.sum(F.size("ids"))).first()[0] == len(rows)
        range_queries = vectors.filter("is_anchor").selectExpr(
            "*", "array(struct(400000L AS low, 410000L AS high)) AS windows"
        )
        routed_batches = hard_negatives._route_queries(
            index.sphere, index.root, range_queries.toArrow().to_batches()
        )
        assert sum(map(len, routed_batches)) < 50 * len(index.shards) / 3


def test_tree_search_prunes_most_rows_and_returns_exact_top_k():
    ids, vectors, labels = map(np.array, zip(*generate_clustered_rows(5000)))
    rows = gnat.LabeledVectors(ids, labels, np.floor(256 * vectors).astype(np.int64))
    space = gnat.VectorSpace(4, float(np.square(rows.vectors).sum(axis=1).max()))
    anchors = rows.take(np.arange(100))
    scores = anchors.vectors @ rows.vectors.T
    low = scores.max(axis=1) * 3 // 10
    high = scores.max(axis=1) * 9 // 10
    tree = gnat.build_tree(space, rows, degree=8, leaf_rows=16)
    result = gnat.search_tree(
        tree, gnat.RangeQueries(space, anchors, low, high), 10, same_label=False
    )
    assert result.scored < scores.size / 4
    for anchor, anchor_scores in enumerate(scores):
        candidates = np.flatnonzero(
            (anchor_scores >= low[anchor])
            & (anchor_scores <= high[anchor])
            & (labels != labels[anchor])
        )
        expected_ids = candidates[
            np.argsort(-anchor_scores[candidates], kind="stable")[:10]
        ]
        assert (
            result.ids[anchor][result.scores[anchor] != gnat.NO_SCORE].tolist()
            == expected_ids.tolist()
        )

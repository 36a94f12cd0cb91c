"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

All rows are indexed in one multiway hyperplane tree with a global root. Each row is assigned to the cell of its nearest
split point, and Spark aggregates the minimum and maximum distance from each split point to each cell's rows. Cells are
salted into shards of bounded size, even when skewed by duplicate vectors, and each shard has its own subtree.

A query is routed only to the cells whose distance ranges intersect the annulus of one of its score windows. Each cell's
queries are grouped into blocks of bounded size, and each block traverses the cell's subtrees. The search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formflow.llm import gnat
from formflow.llm.documents import bounded_sample, workspace
from formflow.llm.gnat import (
    NO_SCORE,
    Branch,
    LabeledVectors,
    VectorSpace,
    Split,
    RangeQueries,
)
from formflow.storage.scratch import ScratchDirectory, materialize

# Caps the rows and columns of the root's distance range table, which is sent to every task.
MAX_ROOT_DEGREE = 256
# Just below 2^63. Inner products of vectors with a smaller squared norm fit in 64 bits.
MAX_SQUARED_NORM = 9.2e18

_TILE_KEYS = ["cell", "shard", "block"]
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(["cell", "shard", "node", "first_child"], pa.int32())
    | dict.fromkeys(Split._fields, pa.list_(pa.float64()))
    | dict.fromkeys(LabeledVectors._fields, pa.list_(pa.int64()))
)
_MATCH_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "window_no": pa.int32(),
        "id": pa.int64(),
        "score": pa.int64(),
    }
)


class IndexConfig(NamedTuple):
    """Tree and partition sizing. These settings affect performance only, not results."""

    degree: int = 16
    leaf_rows: int = 512
    shard_rows: int = 32_768
    block_queries: int = 4096


class Index(NamedTuple):
    """A vector index: ``rows`` with their ``cell`` and ``shard``, the shard count per cell, and subtree ``nodes``."""

    sphere: VectorSpace
    root: Split
    shards: list[int]
    rows: DataFrame
    nodes: DataFrame
    shape: IndexConfig


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    shape: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings_df`` must have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Each component x is
    quantized to floor(scale * x), and a row's score is its inner product with the anchor. An anchor's positives are the
    top-scoring other rows with the same label. For each positive, the negatives are the top-scoring rows with a
    different label whose score is within ``percent_range`` (inclusive) of the positive's score, so a positive that
    scores below zero has no negatives. Ties are broken by ascending id.

    Rows are dropped if the id, label, vector or any component is null, if any component is not finite, or if the norm
    is too large for 64-bit scores. Vectors with fewer dimensions are zero-padded. Rows are deduplicated, and rows that
    share an id are never each other's positives. Empty input returns an empty DataFrame.
    """
    with workspace(embeddings_df.sparkSession) as scratch:
        index = build_index(
            scratch.store(quantize_embeddings(embeddings_df, is_anchor, scale)),
            scratch,
            shape,
        )
        anchors_df = index.rows.where("is_anchor")
        sorted_positives = F.expr(
            "sort_array(collect_list(struct(rank, id, score))) AS positives"
        )
        positives_df = _find_top_positives(index, anchors_df, num_positives, scratch)
        queries_df = anchors_df.join(
            positives_df.groupBy("query").agg(sorted_positives), "query"
        )
        queries_df = scratch.store(
            queries_df.withColumn(
                "windows", F.transform("positives.score", _score_window(*percent_range))
            )
        )
        negatives_df = search(index, queries_df, num_negatives, same_label=False)
        triplets_df = negatives_df.join(
            queries_df.selectExpr("query", "id AS anchor_id", "positives"), "query"
        ).selectExpr(
            "anchor_id",
            "positives[window_no].id AS positive_id",
            "rank",
            "id AS negative_id",
            "positives[window_no].score AS positive_score",
            "score AS negative_score",
        )
        return materialize(triplets_df)


def quantize_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Quantize and deduplicate valid rows. Once materialized, ``query`` is a unique key even if ``id`` is not."""
    scaled_df = embeddings_df.dropna(subset=["vec_id", "label"]).select(
        F.expr("bigint(vec_id) AS id"),
        F.xxhash64("label").alias("label"),
        F.transform(
            "embedding", lambda component: component.cast("double") * float(scale)
        ).alias("scaled"),
        is_anchor.alias("is_anchor"),
    )
    # Also drops vectors with null or NaN components: a null makes the sum null, and Spark orders NaN above any number.
    valid_df = scaled_df.where(_squared_norm("scaled") < MAX_SQUARED_NORM)
    grouped = valid_df.groupBy(
        "id", "label", F.expr("transform(scaled, x -> floor(x)) AS vector")
    )
    return grouped.agg(F.bool_or("is_anchor").alias("is_anchor")).withColumn(
        "query", F.monotonically_increasing_id()
    )


def build_index(
    vectors_df: DataFrame, scratch: ScratchDirectory, shape: IndexConfig = IndexConfig()
) -> Index:
    """Index all materialized (``id``, ``label``, ``vector``) rows. Only the root's split points come from a sample."""
    num_rows, num_dims, max_squared_norm = vectors_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(_squared_norm("vector"))
    ).first()
    sphere = VectorSpace(num_dims or 0, max_squared_norm or 0.0)
    root_degree = min(max(shape.degree, num_rows // shape.shard_rows), MAX_ROOT_DEGREE)
    candidates = _to_matrix(
        bounded_sample(
            vectors_df.select("id", "vector"), 3 * root_degree, seed=0
        ).toArrow()["vector"],
        sphere,
    )
    points = (
        gnat.select_farthest_points(sphere.lift(candidates), root_degree)
        if num_rows
        else np.zeros((1, 1))
    )

    @F.arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = gnat.pairwise_distances(
            sphere.lift(_to_matrix(vectors, sphere)), points
        )
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1, dtype=np.int32) * len(points),
            distances.ravel(),
        )

    cell_expr = "int(array_position(away, array_min(away))) - 1 AS cell"
    assigned_df = scratch.store(
        vectors_df.withColumn("away", compute_distances("vector")).selectExpr(
            *vectors_df.columns, cell_expr
        )
    )
    ranges_df = (
        assigned_df.select(
            "cell", F.posexplode(compute_distances("vector")).alias("point", "away")
        )
        .groupBy("point", "cell")
        .agg(F.min("away"), F.max("away"), F.count("*"))
    )
    root = Split(points, *np.full((2, len(points), len(points)), np.inf))
    shards_per_cell = [0] * len(points)
    for point, cell, min_distance, max_distance, cell_size in ranges_df.collect():
        root.nearest[point, cell], root.farthest[point, cell] = (
            min_distance,
            max_distance,
        )
        shards_per_cell[cell] = math.ceil(cell_size / shape.shard_rows)

    sharded_df = assigned_df.withColumn("shard", _assign_salt(shards_per_cell))
    grouped = sharded_df.groupBy("cell", "shard")
    nodes_df = grouped.applyInArrow(
        lambda shard: _build_subtree(sphere, shape, shard),
        from_arrow_schema(_NODE_SCHEMA),
    )
    return Index(
        sphere, root, shards_per_cell, sharded_df, scratch.store(nodes_df), shape
    )


def search(index: Index, queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Find the top ``k`` rows in each of a query's score ``windows`` (``low``, ``high``).

    ``queries_df`` must be materialized. Returns ``query``, ``window_no``, ``rank``, ``id`` and ``score``.
    """
    projected_df = queries_df.select("query", "id", "label", "vector", "windows")
    route = partial(_route_queries, index.sphere, index.root)
    routed_df = projected_df.mapInArrow(
        route, f"{projected_df.schema.toNullable().toDDL()}, cell INT"
    )
    queries_per_cell = dict(routed_df.groupBy("cell").count().collect())
    blocks_per_cell = [
        max(math.ceil(queries_per_cell.get(cell, 0) / index.shape.block_queries), 1)
        for cell in range(len(index.shards))
    ]
    routed_df = routed_df.withColumn("block", _assign_salt(blocks_per_cell)).withColumn(
        "shard", _explode_salts(index.shards)
    )
    return _search_shards(
        index.sphere,
        index.nodes.withColumn("block", _explode_salts(blocks_per_cell)),
        routed_df,
        k,
        same_label,
    )


def _find_top_positives(
    index: Index, anchors_df: DataFrame, k: int, scratch: ScratchDirectory
) -> DataFrame:
    """Find each anchor's top ``k`` positives, using the k-th best score in its own shard as a lower bound."""

    def make_min_score_windows(low: Column) -> Column:
        return F.array(F.struct(low.alias("low"), F.lit(-NO_SCORE).alias("high")))

    local_queries_df = anchors_df.withColumns(
        {"block": F.lit(0), "windows": make_min_score_windows(F.lit(NO_SCORE))}
    )
    local_matches_df = _search_shards(
        index.sphere,
        index.nodes.withColumn("block", F.lit(0)),
        local_queries_df,
        k,
        same_label=True,
    )
    bounds_df = anchors_df.join(
        local_matches_df.where(F.col("rank") == k).select("query", "score"),
        "query",
        "left",
    )
    queries_df = scratch.store(
        bounds_df.withColumn(
            "windows", make_min_score_windows(F.coalesce("score", F.lit(NO_SCORE)))
        )
    )
    return search(index, queries_df, k, same_label=True)


def _search_shards(
    sphere: VectorSpace,
    nodes_df: DataFrame,
    routed_df: DataFrame,
    k: int,
    same_label: bool,
) -> DataFrame:
    def search_tile(subtree: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(subtree) and len(queries)):
            return _MATCH_SCHEMA.empty_table()
        query_idx, range_queries = _to_range_queries(sphere, queries)
        top_k = gnat.search_tree(
            _deserialize_nodes(sphere, subtree), range_queries, k, same_label
        )
        window_idx, match_idx = np.nonzero(top_k.scores != NO_SCORE)
        query_ids = queries["query"].take(query_idx[window_idx])
        window_no = window_idx - np.searchsorted(query_idx, query_idx[window_idx])
        return pa.table(
            [
                query_ids,
                window_no,
                top_k.ids[window_idx, match_idx],
                top_k.scores[window_idx, match_idx],
            ],
            schema=_MATCH_SCHEMA,
        )

    matches_df = (
        nodes_df.groupBy(*_TILE_KEYS)
        .cogroup(routed_df.groupBy(*_TILE_KEYS))
        .applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
    )
    rank_window = Window.partitionBy("query", "window_no").orderBy(
        F.desc("score"), "id"
    )
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _score_window(min_percent: int, max_percent: int):
    def compute_bounds(score: Column) -> Column:
        one_percent = score.cast("decimal(20,0)") / 100
        bounds = {
            "low": F.ceil(one_percent * min_percent),
            "high": F.floor(one_percent * max_percent),
        }
        clamped = {
            name: F.least(F.greatest(bound, F.lit(NO_SCORE)), F.lit(-NO_SCORE))
            for name, bound in bounds.items()
        }
        return F.struct(
            *(bound.cast("long").alias(name) for name, bound in clamped.items())
        )

    return compute_bounds


def _squared_norm(vector_col: str) -> Column:
    return F.expr(f"aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x)")


def _assign_salt(salts_per_cell: list[int]) -> Column:
    return F.pmod(F.hash("query"), F.lit(salts_per_cell)[F.col("cell")])


def _explode_salts(salts_per_cell: list[int]) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(salts_per_cell)[F.col("cell")] - 1))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, sphere: VectorSpace) -> np.ndarray:
    matrix = np.zeros((len(vectors), sphere.width), np.int64)
    matrix[
        np.arange(sphere.width) < np.asarray(pc.list_value_length(vectors))[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def _to_labeled_vectors(
    sphere: VectorSpace, table: pa.Table | pa.RecordBatch
) -> LabeledVectors:
    return LabeledVectors(
        np.asarray(table["id"]),
        np.asarray(table["label"]),
        _to_matrix(table["vector"], sphere),
    )


def _to_range_queries(
    sphere: VectorSpace, queries: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, RangeQueries]:
    """Flatten the score windows, returning each window's parent query index and its range query."""
    query_idx = np.asarray(pc.list_parent_indices(queries["windows"]))
    bounds = pc.list_flatten(queries["windows"])
    low, high = (np.asarray(pc.struct_field(bounds, name)) for name in ("low", "high"))
    return query_idx, RangeQueries(
        sphere, _to_labeled_vectors(sphere, queries).take(query_idx), low, high
    )


def _route_queries(
    sphere: VectorSpace, root: Split, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_idx, range_queries = _to_range_queries(sphere, batch)
        for cell, (lower, upper) in enumerate(
            zip(*(bound.T for bound in root.reach(range_queries.queries.vectors)))
        ):
            routed_idx = np.unique(
                query_idx[range_queries.meet(np.arange(len(query_idx)), lower, upper)]
            )
            yield batch.take(routed_idx).append_column(
                "cell", pa.array(np.full(len(routed_idx), cell, np.int32))
            )


def _build_subtree(
    sphere: VectorSpace, shape: IndexConfig, shard: pa.Table
) -> pa.Table:
    def serialize_node(node_id: int, node: Branch | LabeledVectors) -> dict:
        arrays, first_child = node if isinstance(node, Branch) else (node, None)
        flattened = {name: array.ravel() for name, array in arrays._asdict().items()}
        return {**shard_key, "node": node_id, "first_child": first_child, **flattened}

    shard_key = {name: shard[name][0].as_py() for name in ("cell", "shard")}
    nodes = gnat.build_tree(
        sphere, _to_labeled_vectors(sphere, shard), shape.degree, shape.leaf_rows
    )
    return pa.Table.from_pylist(
        [serialize_node(*indexed_node) for indexed_node in enumerate(nodes)],
        _NODE_SCHEMA,
    )


def _deserialize_nodes(
    sphere: VectorSpace, subtree: pa.Table
) -> list[Branch | LabeledVectors]:
    def deserialize_node(row_idx: int) -> Branch | LabeledVectors:
        first_child = subtree["first_child"][row_idx].as_py()
        if first_child is None:
            ids, labels, vectors = (
                subtree[name][row_idx].values.to_numpy()
                for name in LabeledVectors._fields
            )
            return LabeledVectors(ids, labels, vectors.reshape(len(ids), sphere.width))
        points, *ranges = (
            subtree[name][row_idx].values.to_numpy() for name in Split._fields
        )
        points = points.reshape(-1, sphere.width + 1)
        return Branch(
            Split(points, *(bounds.reshape(len(points), -1) for bounds in ranges)),
            first_child,
        )

    return [
        deserialize_node(row_idx)
        for row_idx in pc.sort_indices(subtree["node"]).to_pylist()
    ]

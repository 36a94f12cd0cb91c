"""Self-join a corpus on the Jaccard similarity of word shingles, using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Every distinct shingle set is a leaf in each tree, and a
single distributed sort by label arranges the trees as prefix tries. The search runs bottom-up. It verifies
candidates that share a prefix, uses their exact similarities to estimate how many links are still missing, and
shortens the prefix in all trees at once until it reaches the target recall.

Candidate pairs are never materialized as rows. Branches with the same smallest member are merged into a canopy, so
a text is shuffled once for all trees in which it has the same candidates. Large canopies are split into tiles of
bounded size, and each tile returns one row per text. Exact duplicates add no comparisons. Counting the links among
n distinct near-duplicates takes n^2 comparisons, evenly distributed across executors; only clustering them takes
about n.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formflow.llm.bloom import bloom_join
from formflow.llm.documents import (
    document_key,
    dedupe_by_document,
    row_struct,
    workspace,
)
from formflow.llm.minhash import (
    DIGIT_BYTES,
    SIGNATURE_TYPE,
    TILE_LINKS_SCHEMA,
    LSHForestConfig,
    longest_shared_prefixes,
    shingle_sets,
    compute_signatures,
    verify_tile,
)
from formflow.llm.words import make_text_udf
from formflow.operators.components import connected_components
from formflow.operators.joins import skew_safe_join, anti_join_batch
from formflow.storage.scratch import ScratchDirectory, materialize

# Fixed per-text cost, in shingles, which bounds the number of texts in a block.
_TEXT_OVERHEAD = 256
# Canopy sizes, in blocks, above which leader probing and unique-shingle pruning are worth their cost.
_PROBE_ABOVE_BLOCKS, _SIFT_ABOVE_BLOCKS = 2, 8


def similarity_join(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    *,
    target_recall: float = 0.99999,
    count_links: bool = True,
    block_shingles: int = 1 << 18,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc``, ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` per row.

    Two rows are linked if the similarity of their shingle sets (whitespace-delimited words, ASCII-lowercased, hashed
    to 64 bits) reaches the forest's threshold. Every link is verified, so there are no false positives. ``n_links``
    counts a row's matches, including exact duplicates and repeats of the row itself. A cluster is a connected
    component of the links. Its ``class_id`` is its smallest id, and that document is flagged ``is_first``. A text
    with no words has no links and forms a singleton cluster.

    If ``count_links`` is false, ``n_links`` is omitted and texts already known to share a cluster are not compared.
    ``block_shingles`` bounds each of the two blocks that a task compares at once and does not affect the result.

    Line deduplication removes the very overlap that identifies a near-duplicate. If ``originals`` holds the documents
    from before that step, each row gets a second result that compares its original text with those of all rows. Both
    searches run in the same pass.
    """
    min_depth = min_prefix_length(forest, target_recall)
    width = DIGIT_BYTES * forest.depth
    with workspace(docs.sparkSession) as scratch:
        versions = docs.select(document_key(), "text")
        versions = (
            versions
            if originals is None
            else _add_original_texts(docs, originals, scratch)
        )
        signature = make_text_udf(
            lambda texts: compute_signatures(texts, forest), SIGNATURE_TYPE
        )("text")
        signatures = versions.select("doc", signature.alias("signed")).select(
            "doc", "signed.*"
        )
        if originals is not None:
            # Rotate the originals' labels by one tree so they do not all collide with their line-deduplicated versions.
            rotated = f"if(doc.uncut, concat(substring(labels, {width + 1}), substring(labels, 1, {width})), labels)"
            signatures = signatures.withColumns(
                {"labels": F.expr(rotated), "digest": F.struct("digest", "doc.uncut")}
            )
        signatures = scratch.store(signatures)
        by_signature = signatures.where("shingles > 0").groupBy(
            "digest", "shingles", "labels"
        )
        nodes = by_signature.agg(
            F.min("doc").alias("doc"), F.count("*").alias("copies")
        )
        nodes = scratch.store(nodes.withColumn("node", F.monotonically_increasing_id()))

        leaves = scratch.store(_build_sorted_tries(nodes, forest, min_depth))
        candidates = scratch.store(
            nodes.drop("digest", "shingles").join(
                leaves.select("node").distinct(), "node"
            )
        )
        texts = (
            bloom_join(versions, candidates, "doc").dropDuplicates(["doc"]).drop("doc")
        )
        search = _ForestSearch(
            leaves, scratch.store(texts), forest, count_links, block_shingles, scratch
        )

        clusters = scratch.store(
            _cluster_duplicates(nodes, search.ascend(target_recall))
        )
        rows = skew_safe_join(
            signatures.select("doc", "digest"), clusters, "digest", "left"
        )
        return materialize(
            rows.selectExpr(
                "struct(doc.unnamed, doc.doc_id, doc.content) AS doc",
                "doc.doc_id",
                "coalesce(first, doc).doc_id AS class_id",
                *["coalesce(n_links, 0) AS n_links"] * count_links,
                "coalesce(first, doc) = doc AS is_first",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig(), **options
) -> DataFrame:
    """Keep the first document of each ``similarity_join`` cluster, exactly once even if its row is duplicated.

    With ``originals``, a row must be first in both of its clusters.
    """
    n_searches = 1 if options.get("originals") is None else 2
    flags = similarity_join(docs, forest, count_links=False, **options).groupBy("doc")
    flags = flags.agg(
        F.expr("bool_and(is_first) AS is_first"),
        F.expr(f"count(*) DIV {n_searches} AS count"),
    )
    duplicates = materialize(flags.where("NOT is_first OR count > 1").drop("count"))
    rows = docs.select(document_key(), row_struct())
    repeated = duplicates.where("is_first")
    deduped = bloom_join(rows, duplicates, "doc", "left_anti")
    if not repeated.isEmpty():
        deduped = deduped.unionByName(
            dedupe_by_document(bloom_join(rows, repeated, "doc", "left_semi"))
        )
    return deduped.select("row.*")


def _add_original_texts(
    docs: DataFrame, originals: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each row twice: once with its current text and once with its original text.

    Falls back to the current text unless the id has exactly one original, and it contains all of the row's lines.
    """
    duplicate_ids = scratch.store(
        originals.groupBy("doc_id").count().where("count > 1")
    )
    unique_originals = anti_join_batch(
        originals.selectExpr("doc_id", "text AS original"), duplicate_ids, ["doc_id"]
    )
    joined = skew_safe_join(
        docs.select("doc_id", "text"), unique_originals, "doc_id", "left"
    )
    is_line_subset = r"size(array_except(split(text, '\n'), split(original || '\n', '\n'))) = 0 AND text <> ''"
    current_key, original_key = (
        document_key().withField("uncut", F.lit(flag)).alias("doc")
        for flag in (False, True)
    )
    restored = scratch.store(
        joined.select(
            original_key, F.expr(f"if({is_line_subset}, original, text) AS text")
        )
    )
    return docs.select(current_key, "text").union(restored)


def min_prefix_length(forest: LSHForestConfig, target_recall: float) -> int:
    """Return the longest prefix length that achieves the target recall even for pairs exactly at the threshold."""
    for depth in range(forest.depth, 0, -1):
        if forest.miss_chance(forest.threshold, depth) <= 1 - target_recall:
            return depth
    raise ValueError("The forest has too few trees for this threshold and recall.")


def _build_sorted_tries(
    nodes: DataFrame, forest: LSHForestConfig, min_depth: int
) -> DataFrame:
    """Return the sorted leaves that share a prefix of at least ``min_depth`` digits with another leaf.

    The columns are ``path``, ``node``, ``shingles`` and ``deepest``, the length of the longest shared prefix.
    """
    width = DIGIT_BYTES * forest.depth
    trees = nodes.selectExpr("*", f"explode(sequence(0, {forest.trees - 1})) AS tree")
    path = f"concat(binary(char(tree)), substring(labels, 1 + tree * {width}, {width})) AS path"
    leaves = trees.selectExpr(path, "node", "shingles").orderBy("path", "node")

    def filter_by_shared_prefix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix_lengths = longest_shared_prefixes(batch["path"], forest)
            yield batch.append_column("deepest", pa.array(prefix_lengths)).filter(
                prefix_lengths >= min_depth
            )

    return leaves.mapInArrow(
        filter_by_shared_prefix, "path binary, node long, shingles long, deepest long"
    )


@dataclass(frozen=True)
class _ForestSearch:
    """Search for links using the materialized tries and their leaf texts. Results follow ``TILE_LINKS_SCHEMA``."""

    leaves: DataFrame
    texts: DataFrame
    forest: LSHForestConfig
    count_links: bool
    block_shingles: int
    scratch: ScratchDirectory

    def ascend(self, target_recall: float) -> DataFrame:
        """Find links at progressively shorter prefixes until the estimated recall reaches the target."""
        depth = self.forest.depth
        links = self._links_at(depth, None)
        while (
            next_depth := _estimate_search_depth(
                links, self.forest, depth, target_recall
            )
        ) < depth:
            links = links.unionByName(self._links_at(next_depth, depth))
            depth = next_depth
        return links

    def _links_at(self, depth: int, searched_depth: int | None) -> DataFrame:
        """Find links between texts that share at least ``depth`` prefix digits, but fewer than ``searched_depth``."""
        members = self.scratch.store(
            self._in_blocks(
                _canopies(self.leaves, depth).withColumn("aside", F.lit(False))
            )
        )
        max_blocks = members.agg(F.max("blocks")).first()[0] or 0
        if max_blocks > _SIFT_ABOVE_BLOCKS:
            members = self.scratch.store(self._in_blocks(self._without_loners(members)))
        if self.count_links or max_blocks <= _PROBE_ABOVE_BLOCKS:
            return self._verify(members, depth, searched_depth)

        # Probe all blocks with the leader's first. Nodes connected to the leader need not be compared with each other.
        large_canopies = members.where(F.col("blocks") > _PROBE_ABOVE_BLOCKS)
        probe_columns = {
            "aside": F.expr("block <> pmod(xxhash64(leader), blocks)"),
            "trees": F.expr("-1L"),
        }
        probe_links = self._verify(
            self._in_blocks(large_canopies.withColumns(probe_columns)), depth, None
        )
        connected = probe_links.selectExpr(
            "parent AS leader", "node", "true AS aside"
        ).distinct()
        members = (
            members.drop("aside")
            .join(connected, ["leader", "node"], "left")
            .fillna(False, "aside")
        )
        return probe_links.unionByName(
            self._verify(self._in_blocks(members), depth, searched_depth)
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune texts with too few shared shingles (e.g. only boilerplate) from the largest canopies, in linear time.

        No links are lost: a text's similarity to any other is bounded by its fraction of non-unique shingles.
        """
        width = self.forest.shingle_words
        is_large = F.col("blocks") > _SIFT_ABOVE_BLOCKS
        dtype = pa.list_(pa.int64())
        shingle_udf = make_text_udf(
            lambda texts: pa.array(
                [s.view("i8") for s in shingle_sets(texts, width)], dtype
            ),
            dtype,
        )
        nodes = members.where(is_large).select("node").distinct()
        shingles = self.texts.join(nodes, "node").select(
            "node", F.explode_outer(shingle_udf("text")).alias("shingle")
        )
        doc_freqs = shingles.groupBy("shingle").agg(
            F.min("node").alias("node"), F.count("*").alias("owners")
        )
        n_unique = self.scratch.store(
            doc_freqs.where("owners = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        max_similarity = F.expr("(shingles - coalesce(private, 0)) / shingles")
        return members.join(n_unique, "node", "left").where(
            ~is_large | (max_similarity >= self.forest.threshold)
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` and the number of leading ``blocks`` to compare it with.

        Members flagged ``aside`` go in the last blocks of their canopy and are compared only with unflagged members.
        """

        def count_blocks(condition: Column) -> Column:
            total_cost = F.sum(F.when(condition, F.col("shingles") + _TEXT_OVERHEAD))
            return F.least(
                F.ceil(total_cost / self.block_shingles), F.count_if(condition)
            )

        aside = F.col("aside")
        columns = ["leader", "node", "shingles", "trees", "aside"]
        sizes = members.groupBy("leader").agg(
            count_blocks(~aside).alias("open"), count_blocks(aside).alias("closed")
        )
        return skew_safe_join(members, sizes, "leader").selectExpr(
            *columns,
            "if(aside, open, 0) + pmod(xxhash64(node), greatest(if(aside, closed, open), 1)) AS block",
            "if(aside, open, open + closed) AS blocks",
        )

    def _verify(
        self, members: DataFrame, depth: int, searched_depth: int | None
    ) -> DataFrame:
        """Replicate each text to its tiles (block pairs) and verify the candidates within each tile."""
        forest = self.forest
        tiles = (
            members.where("blocks > 0")
            .join(self.texts, "node")
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
            .selectExpr(
                "*", "least(block, other) AS low", "greatest(block, other) AS high"
            )
        )

        def compare_blocks(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            _, low, high = key
            return verify_tile(tile, low == high, forest, depth, searched_depth)

        links = tiles.groupBy("leader", "low", "high").applyInArrow(
            compare_blocks, from_arrow_schema(TILE_LINKS_SCHEMA)
        )
        return self.scratch.store(links)


def _estimate_search_depth(
    links: DataFrame, forest: LSHForestConfig, searched_depth: int, target_recall: float
) -> int:
    """Estimate the longest prefix that reaches the target recall, from each text's lowest-similarity link.

    Uses inverse probability weighting: a link found with probability p counts as 1/p links. One extra link exactly
    at the threshold is always assumed, so that a search with few results does not stop early.
    """
    depths = range(searched_depth, min_prefix_length(forest, target_recall) - 1, -1)
    min_similarity = F.col("weakest")
    weight = 1 / (1 - forest.miss_chance(min_similarity, searched_depth))
    sums = [
        F.sum(weight),
        *(
            F.sum(weight * forest.miss_chance(min_similarity, depth))
            for depth in depths
        ),
    ]
    total, *missed = (
        links.groupBy("node")
        .agg(F.min(min_similarity).alias("weakest"))
        .agg(*sums)
        .first()
    )
    for depth, expected in zip(depths, missed):
        if (expected or 0) + forest.miss_chance(forest.threshold, depth) <= (
            1 - target_recall
        ) * ((total or 0) + 1):
            return depth
    return depths[-1]


def _canopies(leaves: DataFrame, depth: int) -> DataFrame:
    """Group branches into canopies, returning ``leader``, ``node``, ``shingles`` and ``trees`` for each member.

    ``trees`` is a bitmask of the trees in which ``leader`` is the smallest node of the member's branch.
    """
    branches = leaves.where(F.col("deepest") >= depth).selectExpr(
        f"substring(path, 1, {1 + DIGIT_BYTES * depth}) AS branch", "node", "shingles"
    )
    leaders = branches.groupBy("branch").agg(
        F.min("node").alias("leader"), F.count("*").alias("leaves")
    )
    return (
        skew_safe_join(branches, leaders.where("leaves > 1"), "branch")
        .groupBy("leader", "node", "shingles")
        .agg(
            F.expr(
                "bit_or(shiftleft(1L, ascii(string(substring(branch, 1, 1))))) AS trees"
            )
        )
    )


def _cluster_duplicates(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and the cluster's ``first`` document for each shingle set that has a link."""
    components = connected_components(
        links.where("node <> parent").select("node", "parent")
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.join(degrees.join(components, "node", "left"), "node", "left")
        .selectExpr(
            "digest",
            "doc",
            "coalesce(component, node) component",
            "copies - 1 + coalesce(links, 0) n_links",
        )
        .where("n_links > 0")
    )
    representatives = linked.groupBy("component").agg(F.min("doc").alias("first"))
    return skew_safe_join(linked, representatives, "component").select(
        "digest", "n_links", "first"
    )

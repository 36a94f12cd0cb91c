"""Group rare spelling variants under frequent words at edit distance 1.

Neighbours are found by a breadth-first trie traversal for all words at once. A search state is a word, a position in
it, a trie node and an edit count; each iteration joins the states with one level of edges. Both the trie and the
candidate pairs stay distributed. Three optimisations keep the frontier small:

- Non-branching paths are compressed into one edge, so the iteration count depends on branching, not word length.
- Edits are tried only in the second half of a word, where there are few branches. A second trie of reversed words
  covers the first half.
- Edit distance is symmetric, so only deletions and substitutions by a smaller letter are tried, and pairs are mirrored.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.llm.documents import workspace
from formflow.operators.joins import skew_safe_join
from formflow.storage.scratch import ScratchDirectory, materialize

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

# Wildcard join key matching any outgoing letter of a node. It is too long to collide with a real letter.
_ANY_LETTER = "any"


def word_occurrences(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, lowercasing A-Z. Null texts produce no rows."""
    words = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    return words.withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Map each distinct ``word`` that meets ``min_length`` and ``min_count`` to its canonical spelling.

    The input has one row per occurrence, and the output one row per qualifying word. ``n`` is the word's count and
    ``n_near`` its number of qualifying neighbours. ``form`` is the most frequent neighbour (ties go to the first in
    code point order) if its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root``
    is the last word in the chain of ``form`` links. Null words and other columns are ignored, duplicate rows are all
    counted, words are never truncated, and an empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could run in circles."
        )
    with workspace(occurrences.sparkSession) as scratch:
        counts = (
            occurrences.filter(F.length("word") >= min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        words = scratch.store(counts.filter(F.col("n") >= min_count))
        neighbours = find_one_edit_pairs(words, scratch).join(
            words.toDF("neighbour", "form_n").hint("merge"), "neighbour"
        )
        top_neighbours = neighbours.groupBy("word").agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-form_n AS rank, neighbour)) AS best"),
        )
        is_dominant = -F.col("best.rank") >= F.col("n") * dominance
        forms = (
            words.hint("merge")
            .join(top_neighbours, "word", "left")
            .select(
                "word",
                F.when(is_dominant, F.col("best.neighbour")).alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(is_dominant, -F.col("best.rank")).alias("form_n"),
            )
        )
        resolved = _resolve_roots(forms, scratch)
        return materialize(
            resolved.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_one_edit_pairs(words: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return all (``word``, ``neighbour``) pairs at Levenshtein distance 1. Input words must be distinct."""
    directions = words.selectExpr("word", "explode(array(false, true)) AS backward")
    states = directions.selectExpr(
        "backward",
        _reverse_if_backward("word"),
        "0 AS position",
        "'' AS node",
        "0 AS edits",
    )
    matches_by_level = []
    while not matches_by_level or not states.isEmpty():
        level = scratch.store(_advance_states(states, _build_trie_edges(states)))
        matches_by_level.append(
            level.filter("arrived").selectExpr(
                _reverse_if_backward("word"), _reverse_if_backward("node")
            )
        )
        states = level.filter("NOT arrived").drop("arrived")
    # Deduplicate, since a doubled letter spanning the middle of a word is matched in both directions.
    pairs = reduce(DataFrame.union, matches_by_level).distinct()
    return pairs.selectExpr("stack(2, word, node, node, word) AS (word, neighbour)")


def _reverse_if_backward(column: str) -> str:
    return f"if(backward, reverse({column}), {column}) AS {column}"


def _build_trie_edges(states: DataFrame) -> DataFrame:
    """Build the next level of trie edges from the states with no edits. Nodes are identified by their prefix.

    ``letter`` is the edge's first letter, or empty if a word ends at the node. ``child`` is the longest common prefix
    of the words under the edge, and ``lengths`` is a bitmask of their lengths.
    """
    grouped = states.filter("edits = 0").groupBy(
        "node", "backward", F.expr("substr(word, position + 1, 1) AS letter")
    )
    edge_stats = grouped.agg(
        F.expr("min(word) AS first"),
        F.expr("max(word) AS last"),
        F.expr("bit_or(shiftleft(1L, length(word))) AS lengths"),
    )
    is_leaf = F.col("first") == F.col("last")
    child = F.when(is_leaf, F.col("first")).otherwise(_common_prefix("first", "last"))
    return edge_stats.select(
        "node",
        "backward",
        "letter",
        "lengths",
        is_leaf.alias("arrived"),
        child.alias("child"),
    )


def _common_prefix(left: str, right: str) -> Column:
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.left(left, (F.array_position(char_matches, False) - 1).cast("int"))


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along one edge by an exact match, a deletion, or a substitution with a smaller letter."""
    can_edit = (
        "edits = 0 AND own <> '' AND position >= (length(word) + int(backward)) DIV 2"
    )
    transitions = states.selectExpr(
        "*", "substr(word, position + 1, 1) AS own"
    ).selectExpr(
        "node",
        "backward",
        "word",
        "own",
        f"""stack(3, own, position, edits,
                     if({can_edit}, nullif(substr(word, position + 2, 1), own), NULL), position + 1, 1,
                     if({can_edit}, '{_ANY_LETTER}', NULL), position, 1) AS (step, position, edits)""",
    )
    keyed_edges = edges.selectExpr(
        "*",
        f"explode(if(letter = '', array(letter), array(letter, '{_ANY_LETTER}'))) AS step",
    )
    candidates = skew_safe_join(
        transitions.filter("step IS NOT NULL"),
        keyed_edges.hint("merge"),
        ["node", "step", "backward"],
    ).selectExpr(
        "*",
        "length(child) - length(node) AS stride",
        "length(node) + length(word) - position AS goal",
    )
    return (
        candidates.filter(f"step <> '{_ANY_LETTER}' OR letter < own")
        .filter(
            "if(arrived, edits = 1 AND length(child) = goal, lengths & shiftleft(1L, goal) <> 0)"
        )
        .filter(
            "substr(word, position + 2, stride - 1) = substr(child, length(node) + 2)"
        )
        .selectExpr(
            "backward",
            "word",
            "position + stride AS position",
            "child AS node",
            "edits",
            "arrived",
        )
    )


def _resolve_roots(forms: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Resolve each word's root by pointer jumping. Counts grow with each link, so few iterations are needed."""
    words = scratch.store(forms.selectExpr("*", "coalesce(form, word) AS root"))
    variants = words.filter("form IS NOT NULL")
    changed = True
    while changed:
        root_lookup = variants.selectExpr("word AS root", "root AS further").hint(
            "merge"
        )
        joined = scratch.store(skew_safe_join(variants, root_lookup, "root", "left"))
        changed = not joined.filter("further IS NOT NULL").isEmpty()
        variants = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
    return words.filter("form IS NULL").unionByName(variants)

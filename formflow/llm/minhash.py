"""Executor-side helpers for shingling, MinHash signatures and exact verification of a tile of candidate pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from formflow.llm.words import NON_SPACE, hash_ngrams, mix64, tokenize

# Bytes kept from each MinHash value. Each value forms one digit (level) of a tree's label.
DIGIT_BYTES = 2
SIGNATURE_TYPE = pa.struct(
    {"digest": pa.binary(), "shingles": pa.int64(), "labels": pa.binary()}
)
TILE_LINKS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "links": pa.int64(),
        "weakest": pa.float64(),
    }
)

# Number of incidence matrix columns multiplied per chunk.
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold, shingle size and LSH forest parameters for near-duplicate search."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.trees < 64
            and self.shingle_words > 0
            and self.depth > 0
        ):
            raise ValueError(
                "A forest needs a threshold in (0, 1], 1 to 63 trees, and positive sizes."
            )

    def miss_chance(self, similarity, depth: int):
        """Return the probability that a pair collides in no tree at ``depth``. Accepts a number or a Spark column."""
        return (1 - similarity**depth) ** self.trees


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text with too few words forms one shingle."""
    words = tokenize(texts, NON_SPACE)
    starts, hashes = hash_ngrams(words, shingle_size)
    sets = []
    for text_idx, shingles in enumerate(
        np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
    ):
        word_hashes = words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        if 0 < len(word_hashes) < shingle_size:
            shingles = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        shingles = np.sort(shingles)
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def compute_signatures(texts: list[bytes], config: LSHForestConfig) -> pa.Array:
    """Compute each text's shingle set ``digest``, number of ``shingles``, and MinHash ``labels`` for all trees."""
    sets = shingle_sets(texts, config.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    values = (np.concatenate(sets) >> 32).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]

    # Multiplying by an odd number permutes the 32-bit values.
    rng = np.random.default_rng(config.seed)
    factors = (
        rng.integers(1 << 32, size=config.trees * config.depth, dtype=np.uint32) | 1
    )
    minhashes = np.zeros((len(texts), len(factors)), np.uint32)
    minhashes[sizes > 0] = np.transpose(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    labels = [row.tobytes() for row in mix64(minhashes).astype(f"<u{DIGIT_BYTES}")]
    return pa.array(
        zip(
            (xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets),
            sizes,
            labels,
        ),
        SIGNATURE_TYPE,
    )


def longest_shared_prefixes(paths: pa.Array, config: LSHForestConfig) -> np.ndarray:
    """Return the length of the longest prefix that each path (tree index, then label) shares with any other.

    Paths must be sorted, so only neighbours need comparing. Neighbours outside the batch are assumed to match in full.
    """
    width = 1 + DIGIT_BYTES * config.depth
    flat = paths.cast(pa.binary(width))
    rows = np.frombuffer(
        flat.buffers()[1], np.uint8, len(flat) * width, flat.offset * width
    ).reshape(-1, width)
    prefix_lengths = (
        np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1) - 1
    ) // DIGIT_BYTES
    return np.maximum(
        np.r_[config.depth, prefix_lengths], np.r_[prefix_lengths, config.depth]
    )


def verify_tile(
    tile: pa.Table,
    is_diagonal: bool,
    config: LSHForestConfig,
    depth: int,
    searched_depth: int | None,
) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity and aggregate the matches per text.

    The tile holds one block of texts if ``is_diagonal``, and two otherwise. A pair is a candidate if the first tree
    in which it shares ``depth`` digits is in the texts' ``trees`` bitmask, and it does not collide at
    ``searched_depth``. For each matched ``node``, ``links`` is the total number of copies of its neighbours,
    ``weakest`` is its minimum similarity, and ``parent`` is the smallest node in its connected component in the tile.
    """
    tile = tile.sort_by("node")
    nodes, blocks, tree_masks, copies = (
        tile[name].to_numpy() for name in ("node", "block", "trees", "copies")
    )
    left = np.flatnonzero(blocks == blocks[0])
    right = left if is_diagonal else np.flatnonzero(blocks != blocks[0])
    digits = np.frombuffer(b"".join(tile["labels"].to_pylist()), f"<u{DIGIT_BYTES}")
    digits = digits.reshape(len(tile), config.trees, config.depth)
    prefixes = np.cumsum(mix64(digits + (np.arange(1, config.depth + 1) << 32)), axis=2)

    def find_collisions(prefix_len: int) -> np.ndarray:
        prefix_hashes = np.ascontiguousarray(prefixes[:, :, prefix_len - 1])
        return prefix_hashes[left, None] == prefix_hashes[None, right]

    collisions = find_collisions(depth)
    is_candidate = collisions.any(axis=2) & (
        tree_masks[left, None] >> collisions.argmax(axis=2) & 1
    ).astype(bool)
    if is_diagonal:
        is_candidate &= left[:, None] < right
    if searched_depth:
        is_candidate &= ~find_collisions(searched_depth).any(axis=2)
    if not is_candidate.any():
        return TILE_LINKS_SCHEMA.empty_table()

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[rows],
        right[columns],
        is_candidate[rows][:, columns],
    )
    candidate_indices = np.union1d(left, right)
    sets = shingle_sets(
        tile["text"].take(candidate_indices).cast(pa.large_binary()).to_pylist(),
        config.shingle_words,
    )
    similarity = _jaccard(
        sets,
        np.searchsorted(candidate_indices, left),
        np.searchsorted(candidate_indices, right),
    )
    rows, columns = np.nonzero(is_candidate & (similarity >= config.threshold))

    src = np.r_[left[rows], right[columns]]
    dst = np.r_[right[columns], left[rows]]
    link_counts = np.zeros(len(tile), np.int64)
    min_similarity = np.ones(len(tile))
    np.add.at(link_counts, src, copies[dst])
    np.minimum.at(min_similarity, src, np.tile(similarity[rows, columns], 2))
    parents = nodes[_connected_components(len(tile), src, dst)]
    return pa.table(
        [
            column[link_counts > 0]
            for column in (nodes, parents, link_counts, min_similarity)
        ],
        schema=TILE_LINKS_SCHEMA,
    )


def _jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute left-by-right Jaccard similarities from incidence matrix products. Not valid for self-pairs."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_previous = np.r_[False, np.diff(shingles[order]) == 0, False]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection = np.zeros((len(left), len(right)))
    for offset in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - offset + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - offset] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots

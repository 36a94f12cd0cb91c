"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import ascii_lower, split_words


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets, budget = {}, sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 3.0 * sizes[source]
            budget -= targets[source]
            del weights[source]


def character_ngrams(text: str | None) -> Counter:
    if not any(map(str.isalpha, text or "")):
        return Counter()
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    padded = f" {' '.join(letters.split())} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def ngram_profile(ngram_counts: Counter, size: int) -> list[str]:
    return sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[:size]


def quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def similarity_classes(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Return (doc_id, class_id, n_links) from the connected components of the all-pairs Jaccard similarity graph."""
    shingles = {}
    for doc_id, text in texts.items():
        if words := split_words(ascii_lower(text)):
            shingles[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    neighbors = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            not left.isdisjoint(right)
            and len(left & right) / len(left | right) >= threshold
        ):
            neighbors[left_id].append(right_id)
            neighbors[right_id].append(left_id)
    class_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [(doc_id, class_ids[doc_id], len(neighbors[doc_id])) for doc_id in texts]


def remove_repeated_lines(
    texts: dict[int, str | None],
    min_lines: int = 3,
    min_chars: int = 200,
    min_documents: int = 5,
    min_shared_chars: int = 8,
) -> dict:
    """Deduplicate runs of lines by matching each line to all earlier occurrences and maximally extending each match."""
    occurrences = defaultdict(list)
    cleaned = {}
    doc_frequencies = Counter()
    for text in texts.values():
        lines = [
            line.strip(" \t\v\f\r")
            for line in (text or "").split("\n")
            if split_words(line)
        ]
        doc_frequencies.update(
            {
                tuple(lines[i : i + count])
                for i in range(len(lines))
                for count in range(1, min_lines)
            }
        )

    def is_removable(run: list[str]) -> bool:
        n_chars = sum(map(len, run))
        is_frequent = doc_frequencies[tuple(run)] >= min_documents
        return (
            len(run) >= min_lines
            or n_chars >= min_chars
            or (is_frequent and n_chars >= min_shared_chars)
        )

    for doc_id, text in sorted(texts.items()):
        raw_lines = (text or "").split("\n")
        line_numbers = [i for i, line in enumerate(raw_lines) if split_words(line)]
        lines, removed = [raw_lines[i].strip(" \t\v\f\r") for i in line_numbers], set()
        ends = [*line_numbers[1:], max(line_numbers, default=0) + 1]
        for start, line in enumerate(lines):
            for prior_lines, prior_start in occurrences[line]:
                length = 0
                max_length = min(len(lines) - start, len(prior_lines) - prior_start)
                while (
                    length < max_length
                    and lines[start + length] == prior_lines[prior_start + length]
                ):
                    length += 1
                while length and not is_removable(lines[start : start + length]):
                    length -= 1
                if length:
                    removed.update(range(line_numbers[start], ends[start + length - 1]))
            occurrences[line].append((lines, start))
        cleaned[doc_id] = text and "\n".join(
            line for i, line in enumerate(raw_lines) if i not in removed
        )
    return cleaned


def tokens_of(text: str | None) -> list[str]:
    """Tokenize text and append an end-of-text token: the empty string, which cannot collide with a word."""
    return [*split_words(ascii_lower(text)), ""]


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, int, float]]:
    """Return (n_tokens, n_known, train_tokens, base_score) for each text."""
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total()
    scores = []
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        scores.append(
            (len(tokens), sum(token in counts for token in tokens), total, score)
        )
    return scores


def find_secrets_by_pattern(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    group = 0 if whole_matches else 2
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, ascii_lower(text))
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])

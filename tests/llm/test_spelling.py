"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlens.llm import spelling

SCHEMA = "word string, n long"


def brute_force(counts):
    """Near words share a pattern: one letter blanked out, or one more letter than the other has."""
    patterns = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            patterns[word[:i] + "*" + word[i + 1:]].add(word)
            patterns[word[:i] + word[i + 1:]].add(word)
    near = {word: set() for word in counts}
    for pattern, words in patterns.items():
        if "*" in pattern:
            for word in words:
                near[word] |= words - {word}
        elif pattern in counts:
            near[pattern] |= words
            for word in words:
                near[word].add(pattern)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = []
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


@pytest.fixture(scope="module")
def counts():
    """Invented words with many neighbours: doubled letters, accents, ties, chains, very long ones."""
    rng = random.Random(5)
    words = {"".join(rng.choice("aeéz×") for _ in range(rng.randrange(5, 9))) for _ in range(500)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "ÿÿÿÿÿ".lower(), "b" * 60, "b" * 61, "b" * 3000, "b" * 2999 + "c", "single"}
    return {word: rng.choice([3, 4, 6, 9, 20, 50, 120, 400]) for word in sorted(words)}


@pytest.mark.parametrize("blocks", [spelling.FILTER_BLOCKS, 10])
def test_forms_match_brute_force(table, counts, monkeypatch, blocks):
    """Also with filters so small that the vocabulary is taken in several parts."""
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)
    found = spelling.spelling_forms(table(list(counts.items()), SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == brute_force(counts)


def test_filters_reject_most_edits_that_are_no_words(counts):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2 ** 63, 20_000).astype(np.uint64)
    filters = spelling.Filters([0] * 7 + [10_000] + [0] * 33)
    lengths = np.full(10_000, 7)
    mixed = spelling.mix(keys[:10_000])
    for lane in range(spelling.LANES):
        np.bitwise_or.at(filters.blocks, (filters.block(mixed, lengths), lane), filters.bit(mixed, lane))
    assert len(filters.holds(keys[:10_000], lengths)) == 10_000
    assert len(filters.holds(keys[10_000:], lengths)) < 100
    assert len(filters.holds(keys[:10_000], lengths - 1)) == 0


def test_words_are_counted_over_whole_texts(table, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_BYTES", 50)
    texts = ["River RIVER stoneÉ stoneé", None, "", "river-river_river9river", "light " * 40, "o'clock stoneé"]
    found = spelling.count_words(table([(t, 1) for t in texts * 2], "text string, n int")).collect()
    runs = Counter(w for t in texts * 2 for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert dict(found) == {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}


def test_empty_vocabulary(table):
    assert spelling.spelling_forms(table([], SCHEMA)).collect() == []

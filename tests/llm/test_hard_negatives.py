"""Hard negatives against a ranking of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<float>, score string"


def brute_force(rows, every, positives=5, negatives=5):
    usable = {}
    for i, label, vector, _ in rows:
        if i is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            usable[i] = min(row, usable.get(i, row))
    out = []
    for a, (label, anchor) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(anchor, v)), i) for i, (_, v) in usable.items() if i != a)
        for s, p in [(s, i) for s, i in ranked if usable[i][0] == label][:positives]:
            fit = [(t, i) for t, i in ranked if usable[i][0] != label and 80 * -s <= 100 * -t <= 100 * -s][:negatives]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(fit, 1)]
    return sorted(out)


def invented(n, dimensions, seed=1):
    """Vectors around a few centres, some of them equal, with nulls and numbers that are not finite."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(3)]
    rows = []
    for i in range(n):
        vector = [x + rng.gauss(0, 0.4) for x in rng.choice(centres)] if i % 9 else centres[0]
        rows.append((i, rng.randrange(4) if i % 3 else 0, vector, "kept"))
    odd = [None, [None] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions, [-math.inf] + [0.0] * (dimensions - 1)]
    rows += [(n + i, 1, vector, None) for i, vector in enumerate(odd)]
    zero = [0.0] * dimensions
    return rows + [(n + 20, None, zero, None), (None, 1, zero, None), (10 * n, 1, zero, None), rows[5], rows[10][:1] + (3, zero, "")]


@pytest.mark.parametrize("n, dimensions, partitions", [(700, 8, 3), (300, 1, 1)])
def test_negatives_match_brute_force(table, monkeypatch, n, dimensions, partitions):
    """Small blocks, short turns and several groups of anchors."""
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(mining, "FIRST_DEPTH", 4)
    monkeypatch.setattr(mining, "ANCHOR_NUMBERS", 30 * dimensions)
    rows = invented(n, dimensions)
    found = mining.hard_negatives(table(rows, SCHEMA).repartition(partitions), F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10) != []


def test_search_ends_before_the_last_row():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.normal(size=(8000, 3))).astype(np.int64)
    block = mining.Block(np.arange(8000), np.zeros(8000), vectors)
    read = [len(rows) for rows, _, most in block.scored(vectors[0]) if most >= 0]
    best = mining.Best(5)
    mining.search(block, vectors[0], np.ones(8000, bool), [best])
    scores = vectors @ vectors[0]
    assert best.ids.tolist() == np.lexsort((np.arange(8000), -scores))[:5].tolist()
    assert sum(read) < 8000


def test_few_rows_and_none(table):
    assert mining.hard_negatives(table([], SCHEMA), F.lit(True)).collect() == []
    rows = [(1, 0, [1.0], ""), (2, 0, [1.0], ""), (3, 1, [0.9], ""), (4, 1, [-1.0], "")]
    found = mining.hard_negatives(table(rows, SCHEMA), F.lit(True)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 1)

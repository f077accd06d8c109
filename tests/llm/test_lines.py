"""Dropping shared lines, against a plain count over all documents."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventlens.llm import lines

COMMON = "This site uses cookies to store your choices"
BLANKS = " \t\n\x0b\f\r"


def brute_force(rows):
    """Kept text of each (doc_id, text): a repeated long line stays in the largest doc_id only."""
    def key(line):
        line = line.strip(BLANKS)
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 20 else None

    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        kept = [line for line in (text or "").split("\n") if doc_id is None or key(line) is None
                or len(holders[key(line)]) < 3 or doc_id == max(holders[key(line)])]
        out.append((doc_id, None if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: lines shared by few or by all, other case, blanks, odd characters, copies."""
    rng = random.Random(3)
    pool = [f"{word} is a line of the shared footer no. {i}" for i, word in enumerate("aé日" * 12)]
    out = [(i, "\n".join(rng.choice(pool).upper() if rng.random() < 0.2 else f" {rng.choice(pool)}\t"
                         for _ in range(rng.randrange(1, 12))) + f"\n{COMMON}\r\nshort\n\n{COMMON.lower()}")
           for i in range(120)]
    out += [(200, None), (201, ""), (202, "\n"), (203, f"{COMMON}\n" * 5000), (None, COMMON), (5, f"{COMMON}\nother text"),
            (204, "ÀÉ" * 10 + "\n" + "àé" * 10), (205, "ÀÉ" * 10), (206, "àé" * 10), (207, "x" * 19), (208, "x" * 19)]
    return out + [out[7], out[-1], out[-1]]


@pytest.mark.parametrize("partitions", [1, 6])
def test_lines_match_brute_force(table, rows, partitions):
    docs = table(rows, "doc_id long, text string").repartition(partitions)
    found = lines.drop_repeated_lines(docs).collect()
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in found), key=repr) == brute_force(rows)


def test_ranges_and_batches_may_cut_a_line_anywhere(spark, table, rows):
    """One row a batch, and more ranges than hashes: every run is cut."""
    docs = table(rows, "doc_id long, text string")
    kept = {name: spark.conf.get(name) for name in
            ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for name, value in zip(kept, ("60", "false", "1")):
            spark.conf.set(name, value)
        found = lines.drop_repeated_lines(docs.where("doc_id < 40")).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    few = [r for r in rows if r[0] is not None and r[0] < 40]
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in found), key=repr) == brute_force(few)


def test_empty_table_and_clashing_columns(table):
    schema = "doc_id long, text string, n_dropped string, keep int, `a.b` int, line int"
    assert lines.drop_repeated_lines(table([], schema)).collect() == []
    found = lines.drop_repeated_lines(table([(i, COMMON, "x", 1, 2, 3) for i in range(3)], schema)).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped, r.keep, r["a.b"], r.line) for r in found) == [
        (0, "", 1, 1, 2, 3), (1, "", 1, 1, 2, 3), (2, COMMON, 0, 1, 2, 3)]


def test_every_document_of_a_table(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    expected = sorted(((doc_id, (text or "").count("\n") + 1, dropped, hashlib.sha256((text or "").encode()).hexdigest())
                       for doc_id, text, dropped in brute_force([(i, t or "") for i, t in rows])), key=repr)
    found = lines.documents_without_repeated_lines(spark, base).collect()
    assert sorted(((r.doc_id, r.n_lines - r.n_dropped if r.n_lines > r.n_dropped else 1, r.n_dropped, r.kept_sha256)
                   for r in found), key=repr) == expected

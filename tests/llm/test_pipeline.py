"""The corpus pipeline as a whole, on small invented documents that include odd ones."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"
WORDS = "river stone light market garden winter paper silver cloud window bridge forest".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def run(spark, table, path, docs, labels):
    table(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    table(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return corpus_pipeline.run(spark, str(path))


def test_every_stage_takes_effect(spark, table, tmp_path):
    # Invented sentences, an invented insult and an invented address.
    docs = [(i, f"{prose(i, 40)} {'zorgface' if i % 4 == 0 else ''} {prose(i + 900, 9)}", "en", f"s{i % 3}")
            for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    docs += [(1001, docs[1][1], "en", "s1"), (1002, "write to ann@mail.example.com today", None, None),
             (1003, None, None, "s0"), (1004, "", "en", "s0"), docs[5], docs[5], (None, None, None, None)]
    found = run(spark, table, tmp_path, docs, labels)
    assert found.columns == ["doc_id", "pieces", "round_trip"]
    rows = found.collect()
    assert all(r.round_trip for r in rows) and all(r.pieces for r in rows if r.doc_id and r.doc_id < 1000)
    ids = {r.doc_id for r in rows}
    # Toxic documents and copies are gone; sources are mixed whole documents at a time.
    assert not ids & {*range(0, 400, 4), 1001}
    assert len(ids & set(range(400))) > 150


def test_no_documents(spark, table, tmp_path):
    assert run(spark, table, tmp_path, [], []).count() == 0

"""Corpus operators against brute force, on small invented rows that include odd ones."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (mixing, near_duplicates, personal_data, pieces, quality, sharding, substrings, syncmers,
                           toxicity, warc)

DOCS = "doc_id long, text string, source string, shard string"
WORDS = "river stone light market garden winter paper silver cloud window bridge forest".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, repeats, nulls, one very long text."""
    long, passage = prose(1, 300), prose(2, 20)
    texts = [long, long, long.replace("river", "creek", 1), None, "", " \n ", "one", prose(3, 4000) + passage,
             f"{prose(4, 60)} {passage} {prose(5, 60)}", "é" * 80 + passage, "a" * 200, "a" * 120, prose(6, 90)]
    out = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return out + [out[8], out[3]]


def test_repeated_bytes_match_brute_force(table, rows):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone.update(range(i, i + 50))
        expected[doc_id, bytes(b for i, b in enumerate(data) if i not in gone), sum(i - 1 not in gone for i in gone)] += 1
    found = substrings.remove_repeats(table(rows, DOCS)).collect()
    assert Counter((r.doc_id, bytes(r.text), r.n_spans) for r in found) == expected


def test_copies_within_a_shard_are_exchanged_once(table):
    line = prose(7, 30)
    docs = table([(i, line) for i in range(300)], "doc_id long, text string").coalesce(1)
    shards = substrings.stored(substrings.pack(docs), "shards")
    masks = substrings.stored(substrings._shared_anchors(shards, 8), "masks")
    sent = substrings._pieces(shards, masks, 8).agg(F.sum(F.octet_length("text"))).first()[0]
    assert shards.count() == 1 and len(line) <= sent < 10 * len(line)
    assert substrings.remove_repeats(docs).where("octet_length(text) > 0").count() == 1


def test_suffix_array_and_common_prefixes():
    for text in (b"banana", b"a" * 70, b"abcabcabcabcabcabcabcabcabcx", bytes([1])):
        data = np.frombuffer(text, np.uint8)
        order = substrings.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = substrings.common_prefixes(data, order)
        for k in range(1, len(text)):
            a, b = text[order[k - 1]:], text[order[k]:]
            assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_brute_force(table, rows, words):
    extra = [(100 + i, prose(50, 150) + f" end{i} {prose(60 + i, i)}", "s0", "x") for i in range(30)]
    sets = []
    for doc_id, text, *_ in rows + extra:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        n = min(words, len(found))
        sets.append((doc_id, {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()))
    root = {doc_id: doc_id for doc_id, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(table(rows + extra, DOCS), words).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(s), root[i]) for i, s in sets)


def test_rows_that_repeat_a_document_id(table):
    one, other, third = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = [(1, one), (1, other), (1, other), (2, one + " end"), (3, other + " end"), (4, third), (4, third), (None, one)]
    frame = table([(*d, "kept") for d in docs], "doc_id long, text string, component_id string")
    groups = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(frame).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4), (None, None)}
    kept = near_duplicates.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(1, min(one, other), "kept"), (4, third, "kept"), (None, one, "kept")])


def test_quality_counts_and_votes(table, rows):
    counts = quality.text_counts(table(rows, DOCS))
    by_id = {r.doc_id: r for r in counts.collect()}
    assert by_id[3].n_words == by_id[4].n_words == by_id[5].n_words == 0
    assert (by_id[0].n_words, by_id[9].word_chars) == (300, 80 + len(prose(2, 20).replace(" ", "")))
    assert quality.judge_quality(counts).where("quality between 0 and 1").count() == len(rows)
    votes = np.array([[1] * 9, [-1, -1, -1, 1, 1, 1, 1, 1, 1], [0] * 9])
    good, bad, _ = quality.estimate(votes, np.array([900.0, 100.0, 1.0]))[0]
    assert good > 0.9 > 0.5 > bad


def test_mixture_reaches_targets_and_repeats_itself(table):
    rng = random.Random(1)
    docs = [(i, rng.randrange(1, 400), "abc"[min(2, i % 7)]) for i in range(900)] + [(None, 5, None), (None, 7, None)]
    frame = table(docs, "doc_id long, size long, source string")
    taken = mixing.mix_sources(frame).collect()
    size = Counter()
    for doc_id, n, source in docs:
        size[source, doc_id] += n
    got = Counter()
    for row in taken:
        assert 0 <= row.copies <= 3
        got[row.source] += row.copies * size[row.source, row.doc_id]
    for row in taken:
        if row.source:
            assert abs(got[row.source] - row.target) <= 0.01 * row.target
    assert sorted(map(repr, taken)) == sorted(map(repr, mixing.mix_sources(frame.repartition(5)).collect()))


def test_shards_hold_the_mixture(table):
    rows = [(i, f"s{i % 4 if i % 2 else 0}", "kept", "old") for i in range(1000)] + [(None, None, None, None)]
    found = sharding.interleave(table(rows, "doc_id long, source string, size string, shard string"), 8).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 1001 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert found[found.source == "s0"].groupby("shard").size().between(61, 64).all()


@pytest.mark.parametrize("total", [1, 23, 6_000_001, 48_000_001, 3_000_000_000_000])
def test_rows_next_to_a_cut_stay_in_their_shard(table, total):
    first = [-(-s * total // 24) for s in range(25)]
    places = sorted({p for f in first for p in (f - 1, f) if 0 <= p < total})
    shard, start = sharding.cuts(total, 24)
    found = table([(p,) for p in places], "_place long").withColumn("_shard", shard).withColumn("_start", start).collect()
    for row in found:
        assert row._shard == row._place * 24 // total and row._start == first[row._shard] <= row._place


def test_archives_round_trip_and_salvage(spark, table, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (4, "u", ""),
             (None, "u", "WARC/1.1\r\nnot a record")]
    warc.write_archives(table(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert all(r.gap is None for r in found) and len(found) == len(pages)
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    first = next(r for r in found if r.record_id == "<urn:page:1>")
    assert (first.record_type, first.refers_to, first.payload_bytes, first.payload_digest) == (
        "revisit", "<urn:page:2>", 9, digest)
    assert Counter(r.record_type for r in found) == {"response": 4, "revisit": 2}

    # Deliberately damaged archives: later records come back, and the gap is reported.
    plain = next((tmp_path / "w").glob("part-*")).read_bytes()
    starts = [m.start() for m in re.finditer(rb"WARC/1.1\r\nWARC-Type", plain)] + [len(plain)]
    hurt = plain[:starts[2] - 30] + plain[starts[2] - 20:]
    rows = list(warc.salvage(hurt))
    assert len([r for r in rows if not r.get("gap")]) == len(pages) - 1
    assert [r["offset"] for r in rows if r.get("gap")] == [starts[1]]
    members = [gzip.compress(plain[a:b]) for a, b in zip(starts, starts[1:])]
    members[2] = members[2][:20] + b"\0" * 8 + members[2][28:]
    rows = list(warc.salvage(b"".join(members)))
    assert len([r for r in rows if not r.get("gap")]) == len(pages) - 1
    assert sum(r["length"] for r in rows) == sum(map(len, members))


def test_archives_are_cut_by_size(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    monkeypatch.setattr(warc, "FILE_RECORDS", (100, 10, 1))
    pages = [(i, "u", str(i) * n) for i, n in enumerate([3, 3, 3, 90, 90, 5000, 6000, 7000])]
    warc.write_archives(table(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted(r.payload.decode() for r in found) == sorted(html for *_, html in pages)
    assert sorted(Counter(r.file for r in found).values()) == [1, 1, 1, 2, 3]


def test_archive_digests_are_checked_by_their_label():
    # Invented records, and one whose payload was changed on purpose.
    def record(digest, payload=b"page"):
        return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: {digest}\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"

    sha1, sha256 = hashlib.sha1(b"page"), hashlib.sha256(b"page")
    good = [f"sha1:{sha1.hexdigest()}", f"SHA-1:{base64.b32encode(sha1.digest()).decode().lower()}",
            f"sha256:{sha256.hexdigest()}", f"sha-256:{base64.b32encode(sha256.digest()).decode()}",
            f"sha256:{base64.b64encode(sha256.digest()).decode()}", f"md5:{hashlib.md5(b'page').hexdigest()}",
            "xxh3:0011223344556677"]
    for digest in good:
        (row,) = warc.salvage(record(digest))
        assert row.get("gap") is None and row["payload"] == b"page"
    for digest in good[:-1]:
        (row,) = warc.salvage(record(digest, b"pace"))
        assert row["gap"] == "payload digest differs"


def test_encoding_equals_the_reference_library(table, rows):
    from sentencepiece import SentencePieceProcessor

    model = pieces.model_bytes()
    reference = SentencePieceProcessor(model_proto=model)
    texts = {r[0]: r[1] for r in rows} | {50: "  two  spaces\n\t日本 🙂①", 51: "x" * 3000}
    found = pieces.encode_texts(table(list(texts.items()), "doc_id long, text string"), model).collect()
    for row in found:
        assert row.pieces == reference.encode(texts[row.doc_id] or "") and row.round_trip


def test_unigram_split_has_the_best_score():
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -1.2, "aba": -3.0, "bb": -2.2}
    vocabulary = pieces.Vocabulary({p: (i, s) for i, (p, s) in enumerate(scores.items())}, [], merges=False)

    def best(word):
        return max((scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores), default=0.0)

    words = sorted({"".join(random.Random(i).choices("ab", k=i % 9 + 1)) for i in range(80)})
    for word, split in vocabulary.split(words):
        assert "".join(split) == word and abs(sum(scores[p] for p in split) - best(word)) < 1e-9


def test_fixed_formats_match_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng, bits = random.Random(4), ["a", "@", ".", "b.c", "1", "12.3", "256.", " ", "é", "-", "+"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(25)))
        found = personal_data.base_spans(text)
        assert [(s, e) for k, s, e in found if k == 0] == [m.span() for m in email.finditer(text)]
        assert [(s, e) for k, s, e in found if k == 1] == [
            m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_personal_data_and_masks(table):
    # Invented contact data and credentials.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    texts = [f'x token = "{k}" y' for k in keys[:10]] + [
        f"found {keys[10]} here", "write to é.ann@mail.example.com, +1 (222) 555-0199 or 10.0.0.256 10.0.0.25",
        "4111 1111 1111 1111 and 4111111111111112", None, "", "version 2.0"]
    frame = table(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    assert masked[0] == 'x token = "<SECRET>" y'
    assert masked[10] == "found <SECRET> here"
    assert masked[11] == "write to é<EMAIL>, <PHONE> or 10.0.0.256 <IP>"
    assert masked[12].startswith("<CARD> and ")
    assert masked[13] is None and masked[14] == "" and masked[15] == "version 2.0"


def test_confirmed_credentials_are_found_without_their_cue(table):
    # An invented credential.
    key = hashlib.sha1(b"again").hexdigest()
    frame = table([(0, f'token = "{key}"'), (1, f"found {key} here"), (2, f"{key} and {key}")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    assert masked == {0: 'token = "<SECRET>"', 1: "found <SECRET> here", 2: "<SECRET> and <SECRET>"}


def test_many_unseen_credentials_are_found(table):
    # Invented credentials, more of them unseen than a fifth; one is a plain word.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    texts = [f'token = "{k}"' for k in keys[:40]] + [f"found {k} here" for k in keys[40:70]]
    texts += [f'client_key = "{k}"' for k in [*keys[70:], "hunterhunter"]]
    kept = ["category: shopping", "hunterhunter went home", "order 20240115 garden12"]
    frame = table(list(enumerate(texts + kept)), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(frame).orderBy("doc_id").collect()]
    assert all("<SECRET>" in text for text in masked[:len(texts)])
    assert masked[len(texts):] == kept


def test_fingerprints_of_neighbours(table, rows):
    found = syncmers.compare_neighbours(table(rows, DOCS).select("doc_id", "text")).collect()
    order = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    expected = Counter()
    for (doc_id, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (after or "")[:half]
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    marks = {r.doc_id: r for r in found}
    assert marks[0].fingerprint == marks[1].fingerprint and marks[0].near_next == 1.0
    assert marks[6].near_next < 0.2 < marks[7].near_edited < 0.8


def test_short_passage_of_a_very_long_text_counts_as_likeness():
    passage = prose(70, 400)
    a, b = (syncmers.fingerprint(f"{prose(s, 20_000)} {passage} {prose(s + 1, 20_000)}") for s in (71, 73))
    own, other = (syncmers.fingerprint(prose(s, 40_400)) for s in (75, 76))
    assert syncmers.likeness(a, b) > syncmers.likeness(own, other)
    # The share of common anchors, counted over all of them.
    texts = [prose(80, 9000), prose(80, 6000) + prose(81, 3000)]
    sets = [set(syncmers.anchors(syncmers.code_points(t))[1].tolist()) for t in texts]
    true = 2 * len(sets[0] & sets[1]) / (len(sets[0]) + len(sets[1]))
    assert abs(syncmers.likeness(*map(syncmers.fingerprint, texts)) - true) < 0.1
    assert len(syncmers.fingerprint(texts[0])) > 10 * syncmers.AT_LEAST


def test_toxicity_ignores_group_names(table):
    # Invented labelled sentences; the insult decides, the group name does not.
    rng, groups = random.Random(3), ["women", "muslim", "gay", "immigrant"]
    docs, labels = [], []
    for i in range(600):
        toxic = int(i % 3 == 0)
        group = rng.choice(groups) if toxic or i % 9 == 1 else ""
        docs.append((i, f"{prose(i, 12)} {group} {'zorgface' if toxic else ''} {prose(i + 900, 8)}"))
        labels.append((i, toxic))
    docs += [(1000, "the women and the muslim met"), (1001, "you zorgface"), (1002, None), (1003, "")]
    frame = table(docs, "doc_id long, text string")
    model = toxicity.train(frame, table(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(frame, model).collect()}
    assert scores[1001] > 0.5 > scores[1000] and scores[1002] == scores[1003] < 0.5
    assert toxicity.reject_toxic(frame, model).where("doc_id < 1000").count() == 400


def test_beginnings_of_group_names_carry_no_bias():
    # Invented sentences: one group is named in most toxic rows and in few others.
    texts, toxic = [], []
    for i in range(600):
        toxic.append(i % 3 == 0)
        group = "muslim" if i % 3 == 0 and i % 4 or i % 30 == 1 else ""
        texts.append(f"{prose(i, 12)} {group} {'zorgface' if i % 3 == 0 and i % 5 else ''} {prose(i + 900, 8)}")
    words, twins = ([toxicity.word_buckets(t) for t in side] for side in (texts, map(toxicity.swapped, texts)))
    model = toxicity.fit(words, [np.setdiff1d(a, b) for a, b in zip(words, twins)],
                         [np.setdiff1d(b, a) for a, b in zip(words, twins)], np.array(toxic, float))
    group, insult = (model.weights[toxicity.word_buckets(w)].sum() for w in ("muslim", "zorgface"))
    assert abs(group) < 0.1 * insult


@pytest.mark.parametrize("job", [substrings.remove_repeats, near_duplicates.near_duplicates, mixing.take_mixture,
                                 personal_data.mask_personal_data, sharding.interleave, syncmers.compare_neighbours])
def test_empty_tables(table, job):
    assert job(table([], DOCS)).count() == 0


def test_mixture_keeps_columns(table, rows):
    taken = mixing.take_mixture(table(rows, DOCS).withColumn("meta.url", F.lit("u")))
    assert taken.columns == ["doc_id", "text", "source", "shard", "meta.url"]
    assert taken.where(F.col("doc_id") == 7).count() <= 3

"""Corpus operators against brute force on small tables, odd rows included. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridewatch.llm import (decontamination, jaccard_join, license_scan, packing, personal_data, quality_rules, quality_trees,
                           queries, sharding, suffix_dedup, toxicity)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows, key="doc_id"):
    # A column whose name the operators also use inside
    return spark.createDataFrame([(i, t, "x") for i, t in rows], f"{key} long, text string, score string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [make(rng.randint(1, 120)) for _ in range(60)]
    base = rows[5].split() + make(60).split()
    for k in range(20):  # near copies
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append(" ".join(copy))
    passage = make(20)
    rows += [f"{make(9)}\n{passage} {make(9)}" for _ in range(10)]
    rows += [None, "", " \n\t ", "one", "one", "Two words", "tWO WORDS", "ab " * 3000, "x" * 9000, rows[3], rows[3]]
    return list(enumerate(rows))


def test_repeated_passages(spark, texts):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(table(spark, texts)).collect()}
    first = {}
    for i, text in texts:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
    for i, text in texts:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < i:
                covered[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(raw), sum(covered), kept)
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(covered)))


@pytest.mark.parametrize("block_rows", [4, 256])
def test_similar_texts(spark, texts, block_rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_join.link_similar(table(spark, texts), block_rows=block_rows).collect()}
    sets = {}
    for i, text in texts:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    name = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}


def test_one_of_similar_documents_stays(spark):
    words = [f"word{k}" for k in range(50)]
    changed = [*words[:25], "changed", *words[26:]]  # 41 of 51 five-word shingles are shared, 43 of 51 four-word ones
    documents = table(spark, [(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")])
    assert sorted(r.doc_id for r in queries.drop_similar(spark, documents, "").collect()) == [1, 3]


def test_leaks(spark):
    item = "In the year 1990 Mary bought 12 apples and 5 kg of rice from the old market near the river."
    other = item.replace("1990", "2001").replace("Mary", "Peter").replace("12", "7")
    documents = table(spark, [(1, f"Intro here. {item} More."), (2, "nothing to see here"), (3, None), (4, other), (None, item),
                              (5, ""), (1, f"Intro here. {item} More.")])
    benchmark = table(spark, [(9, item), (8, None), (9, item), (7, "tiny")], "item_id")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 9, False), (4, 9, True)}
    assert decontamination.find_leaks(documents.limit(0), benchmark).count() == 0


def test_leak_beside_its_variants(spark):
    # Made-up question; the page asks it again with other numbers
    item = "A farmer sells 3 baskets of pears and then 5 baskets of plums at the market. How many baskets were sold?"
    other = item.replace("3", "7").replace("5", "2")
    documents = table(spark, [(1, f"{item} {other}"), (2, f"{other} {item}"), (3, f"{other} {other}")])
    found = {r.doc_id: (r.share == 1, r.changed) for r in
             decontamination.find_leaks(documents, table(spark, [(9, item)], "item_id")).collect()}
    assert found == {1: (True, False), 2: (True, False), 3: (True, True)}


def test_leaks_of_numbers_and_titles(spark):
    # Made-up items of which most windows are numbers or names
    items = [(1, "Continue: 3 9 27 81 243 729 2187 6561 19683 59049"), (2, "Who wrote The Long Road To The Silver Lake And Other Tales Of The North?")]
    documents = table(spark, [*items, (3, "Continue: 4 9 27 80 243 728 2187 6560 19683 59048"), (4, f"We ask. {items[1][1]} Nobody knows.")])
    found = {(r.doc_id, r.item_id, r.share, r.changed) for r in
             decontamination.find_leaks(documents, table(spark, items, "item_id")).collect()}
    assert found == {(1, 1, 1.0, False), (2, 2, 1.0, False), (4, 2, 1.0, False)}


def test_licenses(spark):
    rows = [(1, "Licensed under CC-BY 4.0. cc by"), (2, None), (3, "the GNU General Public\nLicense, version 3"), (4, "general public"),
            (5, "released under the MIT license"), (6, "All rights reserved " * 3)]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in
           license_scan.scan_licenses(table(spark, rows)).collect()}
    assert got == {1: (8, 2, 2, 6, "cc-by"), 2: (0, 0, None, None, ""), 3: (7, 1, 2, 2, "gpl"), 4: (2, 0, None, None, ""),
                   5: (5, 0, None, None, ""), 6: (9, 3, 0, 6, "reserved")}


def test_personal_data(spark):
    # Invented identifiers
    text = "é mail a.b@c.example, call +1 (732) 555-0100 or 10.0.0.1 and 4111 1111 1111 1111."
    documents = table(spark, [(1, text), (2, None), (3, "999.1.1.1 a@b"), (1, text)])
    masked = [r.text for r in personal_data.mask_personal_data(documents).orderBy("doc_id").collect()]
    assert masked == ["é mail <email>, call <phone> or <ip> and <card>."] * 2 + [None, "999.1.1.1 a@b"]


def test_personal_data_of_unseen_forms(spark):
    # Invented numbers
    rows = [f"phone +1 (732) 555-01{k}" for k in range(10, 40)] + [f"tel:+1 (732) 555-02{k}" for k in range(10, 40)]
    rows += [f"phone 555-123-45{k}" for k in range(10, 16)]
    others = ["phone X1234567C", "tel:555-123-4567", "reach 555-123-4999", "order 20241130 of the week", "the order 7654321X"]
    found = personal_data.find_personal_data(table(spark, list(enumerate(others + rows)))).where(f"doc_id < {len(others)}")
    got = {r.doc_id: [others[r.doc_id][s.start:s.end] for s in r.spans] for r in found.collect()}
    assert got == {0: ["X1234567C"], 1: ["555-123-4567"], 2: ["555-123-4999"], 3: [], 4: []}


def test_packing(spark, texts):
    rng = random.Random(9)
    marks = ["'", "s", "ll", "re", " ", "  ", "\n", "\t", "é", "9", "²", ".", "--", "A", "日本", "\xa0", "<|endoftext|>"]
    texts = texts + [(len(texts) + k, "".join(rng.choices(marks, k=rng.randint(1, 30)))) for k in range(300)]
    pieces = packing.pack_documents(table(spark, texts), window=256, shard_rows=30).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(ids.setdefault(p.doc_id, b""))
        ids[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ids == {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in texts}
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1].bit_count() == 1 and ends[-1] <= 256


def test_encoding_more_texts_holds_no_more_memory():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    held = []
    for k in range(2):
        encoder.encode(pa.array([f"word{i} other{i * 7}" for i in range(1000 * k, 1000 * k + 1000)], pa.large_string()))
        held.append(sum(len(v) for v in vars(encoder).values() if hasattr(v, "__len__")))
    assert held[0] == held[1]


def test_neighbours_are_packed_together(spark):
    rng = random.Random(3)
    subjects = [["".join(rng.choices(letters, k=4)) for _ in range(12)] for letters in ("bcd", "fgh", "jkl", "mnp", "qrs", "tvw", "xyz", "789")]
    rows = [(i, " ".join(rng.choices(subjects[i % 8], k=20))) for i in range(640)]
    sequences = {}
    for p in packing.pack_documents(table(spark, rows), window=256, shard_rows=16).collect():
        sequences.setdefault(p.sequence_id, []).append(p.doc_id % 8)
    most = sum(max(map(own.count, own)) for own in sequences.values())
    assert most >= 0.8 * sum(map(len, sequences.values()))


def test_topics_are_worked_out_once(spark):
    packed = packing.pack_documents(table(spark, [(i, f"text {i}") for i in range(100)]), window=256, shard_rows=30)
    plan = packed._jdf.queryExecution().toString()
    assert "topic" in plan and "rangepartitioning" not in plan  # which would run all steps before it a second time to sample them


def test_shards(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "16 + id % 90 as size", "if(id % 3 = 0, 5, crc32(string(id))) as text_crc32")
    got = sharding.balance_shards(rows, 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 5000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 220
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    assert sharding.balance_shards(rows.limit(0), 7).count() == 0


def test_rule_counts(spark, texts):
    labels = spark.createDataFrame([(i, i % 2, 0) for i, _ in texts], "doc_id long, quality int, toxic int")
    for r in quality_rules.filter_quality(table(spark, texts), labels).collect():
        text = dict(texts)[r.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        if len(words) > 1000:
            continue
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))


@pytest.mark.parametrize("score, label, limit", [(toxicity.score_toxicity, "toxic", 0.97), (quality_trees.score_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, score, label, limit):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = "crc32(string(doc_id)) % 5 = 0"
    from pyspark.sql import functions as F
    scored = score(documents, labels, ~F.expr(held_out)).where(held_out).join(labels, "doc_id").toPandas()
    assert ((scored.score >= 0.5) == (scored[label] == 1)).mean() >= limit


def test_scores_of_odd_rows(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (toxicity.score_toxicity, quality_trees.score_quality):
        assert all(0 <= r[1] <= 1 for r in score(table(spark, texts), labels).collect())
        assert score(table(spark, []), labels).count() == 0


def test_digest_matches_whole_text(spark):
    left = suffix_dedup.remove_repeats(table(spark, [(1, "é" * 40)])).first()
    assert hashlib.sha256(left.kept).digest() == hashlib.sha256(("é" * 40).encode()).digest()


def test_only_sets_that_could_link_two_components_are_sent():
    sets = [np.arange(k, k + 100, dtype=np.uint64) * np.uint64(2654435761) for k in (0, 2, 5000, 5001, 9000)]
    bitmaps = [np.frombuffer(jaccard_join.own_signature(s), np.uint64) for s in sets]
    assert jaccard_join.may_link(bitmaps, [100] * 5, [1, 2, 3, 3, 4], 85).tolist() == [True, True, False, False, False]


def test_rows_of_other_ids_are_left_out_before_the_join(spark):
    rows = table(spark, [(i - 500, "a") for i in range(1000)] + [(None, "a")])
    ids = spark.createDataFrame([(i - 500,) for i in range(0, 1000, 50)], "first_id long")
    kept = {r.doc_id for r in jaccard_join.likely_in(rows, ids, "first_id").collect()}
    assert {i - 500 for i in range(0, 1000, 50)} <= kept and len(kept) < 25

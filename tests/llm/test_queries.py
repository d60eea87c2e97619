"""Final columns of corpus queries against plain Python over one small table. All texts and identifiers are made up."""

import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

import pytest

from ridewatch.llm import queries

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rng = random.Random(3)
    parts = ["ann.b@mail.example", "x@y", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (732) 555-0100", "+44 20 7946 0958",
             "general public license", "CC BY", "cc-by 4.0", "All rights\nreserved.", "word", "é", "\U0001F600", "\n", "the old mill stands by the river and turns in the wind"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150)]
    texts += [None, "", "a@b.cd, c.d@e.fg and h@i.jk", texts[0], texts[0], "x" * 5000, "9" * 3000]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_columns(spark, documents):
    folder, rows = documents
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    for i, text in rows:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if holds(kind, m[0])]
        base = [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]
        assert [got[i][f"n_{kind}"] for kind in KINDS] == [sum(s[3] == kind for s in spans) for kind in KINDS]
        assert got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(got[i].spans.split(",")) | {""}


def test_license_columns(spark, documents):
    folder, rows = documents
    got = {r.doc_id: r for r in queries.license_notices(spark, folder).collect()}
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k:k + len(p)] == p]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1


def test_repeated_passage_columns(spark, documents):
    folder, rows = documents
    got, first = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}, {}
    for i, text in rows:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k:k + 50], i) < i:
                covered[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(raw), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(kept).hexdigest())


def test_shard_columns(spark, documents):
    folder, rows = documents
    got, slots = {r.doc_id: r for r in queries.even_shards(spark, folder).collect()}, defaultdict(list)
    for i, text in rows:
        raw = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(raw) + 16, crc32(raw), "bytes", None)
        slots[got[i].shard].append(got[i].slot)
    assert len(got) == len(rows) and set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())

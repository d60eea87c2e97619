"""Personal data: fixed rules as seeds, and patterns learned from how the seeds look and where they stand."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..session import scratch_path
from .text import text_column

KINDS = ["email", "ip", "card", "phone"]
LEARNED = "other"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits that starts no address is skipped whole, as none starts further in.
ADDRESS = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Things that may be identifiers: words and number groups with digits.
CANDIDATE = re.compile(r"(?<![0-9A-Za-z])[(+]?(?=[A-Za-z]*+[0-9])[0-9A-Za-z]++(?:[\x20().-]{1,2}[0-9]+)*")
WORD = re.compile(r"[^\W\d_]+")
NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed rules find, kinds as places in KINDS."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        first = at
        while first > last and text[first - 1].isascii() and (text[first - 1].isalnum() or text[first - 1] in "._%+-"):
            first -= 1
        domain = DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            found.append((first, 0, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for m in ADDRESS.finditer(text):
        if m[3] and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def shape(text: str) -> str:
    """Digits as 9, and runs of letters as a: what the forms of one kind of identifier have in common."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text))


def context(word: str) -> str:
    """The pattern of whatever stands after a word."""
    return f"{word} *"


def patterns_of(text: str, start: int, end: int) -> list[str]:
    """Patterns of a mention: its shape, its shape without the first group, and the word before it with its shape and alone."""
    own = shape(text[start:end])
    before = re.search(r"([^\W\d_]+)\W*\Z", text[max(0, start - 30):start])
    rest = own.partition(" ")[2]
    return [own, *([rest] if rest.count("9") >= 7 else []), *([f"{before[1].lower()} {own}", context(before[1].lower())] if before else [])]


def find_personal_data(documents: DataFrame, keep: tuple[str, ...] = (), rounds: int = 3, min_support: int = 5,
                       min_score: float = 0.8) -> DataFrame:
    """Spans of personal data in each text: doc_id, base and spans, arrays of (start, kind, end).

    Fixed rules find e-mail and IP addresses, payment cards and phone numbers
    (``base``). These seeds induce patterns of form and of context. Patterns and the
    distinct things they match form a graph that is scored in ``rounds`` over the
    whole table: a form by the mean score of what it matches, a word before things by
    their scores over all its occurrences, so that only telling words count, and a
    thing by its best pattern. Things of at least ``min_score`` are accepted; a pattern
    needs ``min_support`` seeds or things accepted in earlier rounds. So a telling word
    finds new forms, and these are then found after other words. Patterns of at
    least ``min_score`` mark further things of kind 4, apart from the seeds, in ``spans``.

    Places count code points and ends are exclusive. Null texts hold nothing.
    ``keep`` names further columns to carry along; repeated rows stay.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "mentions")
    names = ["doc_id", *keep]
    found = StructType.fromDDL("_row long, base array<struct<start:int,kind:int,end:int>>, _things array<struct<start:int,end:int,"
                               "seed:boolean,name:string,patterns:array<string>>>, _word string, _times long")

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        thing = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()), ("name", pa.string()),
                                    ("patterns", pa.list_(pa.string()))]))
        words, kept = Counter(), None

        def counted() -> pa.RecordBatch:
            n = len(words)
            return pa.record_batch([*(pa.nulls(n, t) for t in [*kept, pa.int64(), span, thing]), pa.array(words.keys(), pa.string()),
                                    pa.array(words.values(), pa.int64())], [*names, "_row", "base", "_things", "_word", "_times"])

        for batch in batches:
            kept = [batch.column(c).type for c in names]
            base, things = [], []
            for value in text_column(batch, "_text"):
                text = value.as_py()
                words.update(WORD.findall(text.lower()))
                found = rule_spans(text)
                own = [(a, b, True, text[a:b], patterns_of(text, a, b)) for a, _, b in found]
                taken = 0
                for m in CANDIDATE.finditer(text) if re.search("[0-9]", text) else ():
                    if m.end() - m.start() < 7 or m.end() - m.start() > 200:
                        continue
                    while taken < len(found) and found[taken][2] <= m.start():
                        taken += 1
                    if all(b <= m.start() or a >= m.end() for a, _, b in found[taken:taken + 4]):
                        own.append((*m.span(), False, m[0], patterns_of(text, *m.span())))
                base.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                things.append([dict(zip(("start", "end", "seed", "name", "patterns"), x, strict=True)) for x in own])
            rows = pa.array(range(row, row + len(base)), pa.int64())
            row += len(base)
            yield pa.record_batch([*(batch.column(c) for c in names), rows, pa.array(base, span), pa.array(things, thing),
                                   pa.nulls(len(base), pa.string()), pa.nulls(len(base), pa.int64())],
                                  [*names, "_row", "base", "_things", "_word", "_times"])
            if len(words) > 500_000:
                yield counted()
                words.clear()
        if words:
            yield counted()

    (documents.select("doc_id", *keep, F.col("text").alias("_text")).mapInArrow(
        mentions, StructType([*(StructField(f.name, f.dataType) for f in documents.select(*names).schema), *found])).write.parquet(path))
    table = spark.read.parquet(path)
    rows = table.where("_row is not null").drop("_word", "_times")
    things = rows.select("_row", F.explode("_things").alias("t")).select("_row", "t.*")
    graph_path = scratch_path(spark, "patterns")
    # Rows without a name hold how often the word of a context occurs at all.
    words = table.where("_word is not null").select(
        F.lit(None).cast("string").alias("name"), F.format_string(context("%s"), "_word").alias("pattern"), F.lit(False).alias("seed"), "_times")
    (things.select("name", F.explode("patterns").alias("pattern"), "seed", F.lit(1).cast("long").alias("_times")).unionByName(words)
     .groupBy("pattern", "name").agg(F.max("seed").alias("seed"), F.sum("_times").alias("times")).write.parquet(graph_path))
    graph = spark.read.parquet(graph_path).where("name is not null")
    totals = spark.read.parquet(graph_path).where("name is null").withColumn("score", F.lit(None).cast("double"))
    scores = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scores.unionByName(totals).groupBy("pattern").agg(
            F.coalesce(F.sum(F.col("score") * F.col("times")) / F.sum(F.when(F.col("name").isNull(), F.col("times"))), F.avg("score")).alias("score"),
            F.count_if(F.col("score") >= min_score).alias("support")).where(F.col("support") >= min_support)
        best = graph.join(patterns, "pattern").groupBy("name").agg(F.max("score").alias("score"))
        scores = graph.join(best, "name", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))))
    good = patterns.where(F.col("score") >= min_score).select("pattern")
    learned = (things.where("not seed").select("_row", "start", "end", F.explode("patterns").alias("pattern")).join(good, "pattern")
               .groupBy("_row").agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("_learned")))
    return (rows.drop("_things").join(learned, "_row", "left")
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce("_learned", F.array())))).drop("_row", "_learned"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets.

    Where spans overlap, the first one names the kind for all. Columns and rows stay as they are.
    """
    # The whole row travels as one column, so that its names can't clash with those used on the way.
    found = find_personal_data(documents.select("doc_id", "text", F.struct(*documents.columns).alias("_document")), keep=("_document",))
    text = F.col("_document.text")
    names = F.array(*(F.lit(f"<{k}>") for k in [*KINDS, LEARNED]))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    masked = F.aggregate("spans", start, lambda done, s: F.struct(
        F.when(s.start >= done.at, F.concat(done.done, F.substring(text, done.at + 1, s.start - done.at), F.get(names, s.kind)))
        .otherwise(done.done).alias("done"), F.greatest(done.at, s.end).alias("at")),
        lambda done: F.concat(done.done, F.substring(text, done.at + 1, F.length(text))))
    cleaned = F.when(F.size("spans") > 0, masked).otherwise(text).alias("text")
    return found.select(*(cleaned if c == "text" else F.col("_document").getField(c).alias(c) for c in documents.columns))

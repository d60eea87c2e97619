"""Licence scan: find licence notices by the positions of their rarest words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that must stand word for word; every place counts.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices (label, words, mandatory key phrase). Other words may differ in part.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "released under cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "distribute this software"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def license_words(text: Column) -> Column:
    """Lower-case words of a text; ASCII other than letters and digits breaks words."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def word_frequencies(worded: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of the vocabulary occurs."""
    found = worded.select(F.explode(F.array_intersect("_words", F.lit(vocabulary))).alias("word"))
    return {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def scan_licenses(documents: DataFrame, min_match: float = 0.6) -> DataFrame:
    """Licence phrases and notices of each text.

    The rarest word of each phrase and notice, by document frequency over all
    texts, is its anchor. One pass per text lists the places of anchors; each
    place fixes where a notice would start, the other words are compared at
    their relative positions, and a notice counts if ``min_match`` of its words
    and its key phrase stand there. Phrases must match in full.

    Result: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start, null without any), base_labels and
    labels (distinct, sorted, comma-joined) and score (largest matched share of
    a phrase or notice). Null texts count as empty; repeated rows stay.
    """
    worded = documents.select("doc_id", license_words(F.col("text")).alias("_words"))
    wanted = [(label, phrase.split(), phrase.split(), 1.0) for label, phrase in PHRASES.items()]
    wanted += [(label, notice.split(), key.split(), min_match) for label, notice, key in NOTICES]
    counts = word_frequencies(worded, sorted({w for _, words, _, _ in wanted for w in words}))

    anchored = []
    for label, words, key, least in wanted:
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        # The anchor lies in the key phrase, which must be there anyway.
        anchor = min(range(at, at + len(key)), key=lambda i: (counts.get(words[i], 0), i))
        anchored.append((label, words, key, least, at, anchor))

    anchors = sorted({words[anchor] for _, words, _, _, _, anchor in anchored})
    placed = worded.select("doc_id", "_words", F.size("_words").cast("long").alias("n_words"), F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull()).alias("_places"))

    def starts(words: list[str], key: list[str], least: float, at: int, anchor: int) -> Column:
        """(start, matched share) of each place where the notice stands."""
        def share(start: Column) -> Column:
            hits = [F.coalesce((F.get("_words", start + i) == w).cast("int"), F.lit(0)) for i, w in enumerate(words)]
            return reduce(Column.__add__, hits) / F.lit(len(words))

        def whole_key(start: Column) -> Column:
            return reduce(Column.__and__, [F.coalesce(F.get("_words", start + at + i) == w, F.lit(False)) for i, w in enumerate(key)])

        own = F.filter("_places", lambda p: F.get("_words", p) == words[anchor])
        found = F.transform(own, lambda p: p - anchor)
        found = F.filter(found, lambda s: (s + at >= 0) & whole_key(s))
        return F.filter(F.transform(found, lambda s: F.struct(s.alias("start"), share(s).alias("share"))),
                        lambda x: x.share >= least)

    found = placed.select("doc_id", "n_words", *(
        F.when(F.size("_places") > 0, starts(*rest)).alias(f"_found{k}") for k, (_, *rest) in enumerate(anchored)))
    size = [F.coalesce(F.size(f"_found{k}"), F.lit(0)) for k in range(len(anchored))]
    size = [F.greatest(s, F.lit(0)) for s in size]  # the size of null may be -1

    def labels(upto: int) -> Column:
        each = [F.when(size[k] > 0, F.lit(anchored[k][0])) for k in range(upto)]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*each)))), ",")

    base = range(len(PHRASES))
    places = F.flatten(F.array_compact(F.array(*(F.col(f"_found{k}.start") for k in base))))
    shares = F.flatten(F.array_compact(F.array(*(F.col(f"_found{k}.share") for k in range(len(anchored))))))
    return found.select(
        "doc_id", "n_words", reduce(Column.__add__, [size[k] for k in base]).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(len(PHRASES)).alias("base_labels"), labels(len(anchored)).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))

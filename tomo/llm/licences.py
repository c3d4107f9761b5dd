"""Licence notices in texts, found through a positional index of their rarest words.

Known notices are kept as word sequences. One pass counts in how many texts each of their
words occurs; a notice is then indexed by its ``RAREST`` words with the highest inverse
document frequency, each with its position in the notice. In a text, an occurrence of such
a word says where the notice would have to start; starts on which at least two of its rare
words agree are its candidates. A candidate counts if the notice's key phrase stands within
its span. Words between may differ, so filled-in or reworded notices are found too.

Besides, ``PHRASES`` name a licence wherever they stand.

Everything is made of Spark's own functions on one row at a time: nothing is shuffled but a
few word counts. Words are runs of digits, letters a to z (A to Z in lower case) and all
characters beyond ASCII. A null text has no words. Every input row gives one result row.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrase and label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as their licences word them: label, key phrase, text.
NOTICES = (
    ("agpl", "gnu affero general public license",
     "under the terms of the gnu affero general public license as published by the free "
     "software foundation"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("bsd", "source and binary forms",
     "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "attribution sharealike",
     "licensed under the creative commons attribution sharealike 4 0 international license"),
    ("gpl", "gnu general public license",
     "under the terms of the gnu general public license as published by the free software "
     "foundation"),
    ("gpl", "gnu general public license",
     "this work is licensed under the gnu general public license version 3"),
    ("isc", "with or without fee",
     "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free "
     "software foundation"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered software",
     "this is free and unencumbered software released into the public domain"),
)
RAREST = 3
# The score of a text in which only a phrase stands.
PHRASE_SCORE = 0.5


def plain_words(text: str = "text") -> Column:
    """The text's words, separated by single spaces."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def rare_words(docs: DataFrame, text: str = "text") -> list[list[tuple[str, int]]]:
    """For every notice, its ``RAREST`` words by document frequency in ``docs``, each with its
    first position in the notice."""
    known = sorted({w for _, _, notice in NOTICES for w in notice.split()})
    found = docs.select(F.explode(F.array_intersect(
        F.split(plain_words(text), " "), F.array(*map(F.lit, known)))).alias("word"))
    texts = {r.word: r.n for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    index = []
    for _, _, notice in NOTICES:
        words = notice.split()
        once = sorted({w for w in words if words.count(w) == 1},
                      key=lambda w: (texts.get(w, math.inf), w))
        index.append([(w, words.index(w)) for w in once[:RAREST]])
    return index


def _notice(words: Column, hits: Column, notice: str, key: str, rare: list[tuple[str, int]]) -> Column:
    """The greatest share of the notice's words that stand in place, over all candidates with
    the key phrase; null without one."""
    def starts_by(word: str, at: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - at)

    starts = [starts_by(*own) for own in rare]
    agreed = [F.array_intersect(a, b) for i, a in enumerate(starts) for b in starts[i + 1:]]
    own = notice.split()

    def share(start: Column) -> Column:
        span = F.slice(words, F.greatest(start, F.lit(0)) + 1, len(own))
        there = F.contains(F.concat(F.lit(" "), F.array_join(span, " "), F.lit(" ")), F.lit(f" {key} "))
        same = sum((F.coalesce(F.get(words, start + i) == w, F.lit(False)).cast("int")
                    for i, w in enumerate(own)), F.lit(0))
        return F.when(there, same / len(own))

    return F.array_max(F.transform(functools.reduce(F.array_union, agreed), share))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")


def licence_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` for
    every row: places of ``PHRASES`` with the first and last word number where one starts, their
    labels, and the labels with those of the notices."""
    index = rare_words(docs, text)
    rare = sorted({w for words in index for w, _ in words})
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), plain_words(text).alias("plain"))
    rows = rows.select("doc_id", "plain", F.split("plain", " ").alias("words"))
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.size("words")).cast("bigint")

    # With two spaces between words, neighbouring places do not share any.
    wide = F.concat(F.lit(" "), F.replace("plain", F.lit(" "), F.lit("  ")), F.lit(" "))
    places = []
    for phrase, label in PHRASES.items():
        pattern = " " + phrase.replace(" ", "  ") + " "

        def spaces(part: Column) -> Column:
            return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

        rest = spaces(F.substring_index(wide, pattern, -1)) / 2
        places.append(F.when(F.contains("plain", F.lit(phrase)) & F.contains(wide, F.lit(pattern)), F.struct(
            F.lit(label).alias("label"),
            ((F.length(wide) - F.length(F.replace(wide, F.lit(pattern), F.lit("")))) / len(pattern))
            .cast("bigint").alias("n"),
            (spaces(F.substring_index(wide, pattern, 1)) / 2).cast("bigint").alias("first"),
            (n_words - rest - len(phrase.split())).cast("bigint").alias("last"))))
    hits = F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: h["word"].isin(rare)))
    rows = rows.select("doc_id", n_words.alias("n_words"), "words",
                       F.array_compact(F.array(*places)).alias("places"), hits.alias("hits"))
    notices = F.when(F.size("hits") > 1, F.array(*[
        F.struct(_notice(F.col("words"), F.col("hits"), notice, key, own).alias("share"),
                 F.lit(label).alias("label"))
        for (label, key, notice), own in zip(NOTICES, index, strict=True)]))
    rows = rows.select("doc_id", "n_words", "places", F.coalesce(
        F.filter(notices, lambda x: x["share"].isNotNull()), F.array()).alias("notices"))
    return rows.select(
        "doc_id", "n_words",
        F.aggregate("places", F.lit(0).cast("bigint"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.last").alias("last_word"),
        _joined(F.col("places.label")).alias("base_labels"),
        _joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max("notices.share"), F.lit(0.0)),
                   F.when(F.size("places") > 0, PHRASE_SCORE).otherwise(0.0)).alias("score"))

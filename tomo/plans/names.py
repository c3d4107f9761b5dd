"""Author names that are probably spellings of one person.

Names are compared in a folded form without case, accents, punctuation and word order. Two
forms are one edit apart exactly if dropping at most one character from each can make them
equal at fitting places, so forms are joined on what is left after a drop: no form is
compared with all others.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def folded_names(authors: DataFrame) -> DataFrame:
    """``(id, name, form)`` of every author whose folded form has a letter or digit."""
    def decompose(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(form=[unicodedata.normalize("NFD", n) for n in part["name"]])

    names = authors.where(F.col("name").isNotNull()).select("id", "name").mapInPandas(
        decompose, "id bigint, name string, form string")
    plain = F.lower(F.regexp_replace("form", r"\p{Mn}+", ""))
    words = F.filter(F.split(plain, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    return names.select("id", "name", F.array_join(F.array_sort(words), " ").alias("form")) \
        .where("form <> ''")


def accepted_spellings(authors: DataFrame, staged_books: DataFrame) -> DataFrame:
    """``(spelling, name)`` for every author whose name another one replaces: of the authors with
    one folded form, that on most catalogue rows, then the least."""
    rows = staged_books.groupBy(F.col("author_name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    names = folded_names(authors).join(rows, "name")
    chosen = names.groupBy("form").agg(F.min(F.struct(-F.col("rows"), "name"))["name"].alias("chosen"))
    return names.join(chosen, "form").where("name <> chosen").select(
        F.col("name").alias("spelling"), F.col("chosen").alias("name"))


def apply_spellings(staged_books: DataFrame, spellings: DataFrame) -> DataFrame:
    """The catalogue rows with each spelling in the rule table replaced by its name."""
    rules = spellings.select(F.col("spelling").alias("author_name"), F.col("name").alias("_name"))
    return staged_books.join(rules, "author_name", "left").withColumn(
        "author_name", F.coalesce("_name", "author_name")).select(*staged_books.columns)


def merged_authors(authors: DataFrame, relations: DataFrame, before: DataFrame,
                   spellings: DataFrame) -> DataFrame:
    """``(name, spellings, books)`` of every author after a merge: how many of the authors
    ``before`` it stands for, and its books."""
    replaced = before.join(spellings.select(F.col("spelling").alias("name"), F.col("name").alias("_name")),
                           "name", "left").groupBy(F.coalesce("_name", "name").alias("_name")).agg(
        F.count(F.lit(1)).alias("spellings"))
    books = relations.groupBy("author_id").agg(F.count_distinct("book_id").alias("books"))
    return authors.join(replaced, F.col("name").eqNullSafe(F.col("_name"))).join(
        books, F.col("id") == F.col("author_id"), "left").select(
        "name", "spellings", F.coalesce("books", F.lit(0)).alias("books"))


def _close_forms(forms: DataFrame) -> DataFrame:
    """``(form, other_form)`` one insertion, removal, replacement or swap apart, both ways."""
    drops = forms.select("form", F.explode(F.sequence(F.lit(0), F.length("form"))).alias("at"))
    drops = drops.select(
        "form", "at", F.substring("form", F.col("at"), F.lit(1)).alias("dropped"),
        # Place 0 stands for the whole form.
        F.when(F.col("at") == 0, F.col("form")).otherwise(F.concat(
            F.substring("form", F.lit(1), F.col("at") - 1),
            F.substring("form", F.col("at") + 1, F.length("form")))).alias("rest"))
    other = drops.select("rest", F.col("form").alias("other_form"), F.col("at").alias("other_at"),
                         F.col("dropped").alias("other_dropped"))
    one_added = (F.col("at") == 0) | (F.col("other_at") == 0)
    replaced = F.col("at") == F.col("other_at")
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (
        F.col("dropped") == F.col("other_dropped"))
    return drops.join(other, "rest").where(
        (F.col("form") != F.col("other_form")) & (one_added | replaced | swapped)) \
        .select("form", "other_form").distinct()


def author_variant_pairs(authors: DataFrame) -> DataFrame:
    """``(author_id, name, other_id, other_name, edits)``: pairs of authors whose folded names
    are equal (0 edits) or one edit apart. Pairs are not chained."""
    names = folded_names(authors)
    forms = names.select("form").distinct()
    close = forms.select("form", F.col("form").alias("other_form"), F.lit(0).alias("edits")) \
        .unionByName(_close_forms(forms).withColumn("edits", F.lit(1)))
    others = names.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"),
                          F.col("form").alias("other_form"))
    return names.withColumnRenamed("id", "author_id").join(close, "form").join(
        others, "other_form").where("author_id < other_id").select(
        "author_id", "name", "other_id", "other_name", "edits")

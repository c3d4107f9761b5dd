"""Reader ratings and the suggestions built on them.

Ratings form one append-only score store. It is laid out by score (one Parquet
folder per score from 1 to 100), so a lookup by score reads only its folder,
and sorted by title inside each folder, so lookups by title skip row groups.
Suggestions are single join plans over the store: the rated book's authors, and
every title of those authors, deduplicated before the fan-out join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomo.functions import leading_int
from tomo.operators import cluster_by_key
from tomo.session import pin

MIN_SCORE, MAX_SCORE = 1, 100
# Rows of matches that one task makes, as long as there are no more tasks than MOST_TASKS.
MATCHES_AT_ONCE = 1_000_000
MOST_TASKS = 20_000
SCORE_COLUMNS = ["seq", "isbn", "title", "score", "book_id"]


def _resolved(requests: DataFrame, books: DataFrame, editions: DataFrame) -> DataFrame:
    first_book = books.groupBy("title").agg(F.min("id").alias("book_id"))
    first_edition = editions.groupBy("book_id").agg(F.min("isbn").alias("isbn"))
    scored = requests.select("req_id", "title", F.col("score").alias("score_text"),
                             leading_int("score").alias("score"))
    resolved = (scored.join(first_book, "title", "left")
                .join(first_edition, "book_id", "left"))
    reason = (F.when(~F.coalesce(F.col("score").between(MIN_SCORE, MAX_SCORE), F.lit(False)),
                     F.lit("bad_score"))
              .when(F.col("book_id").isNull(), F.lit("unknown_title"))
              .when(F.col("isbn").isNull(), F.lit("no_edition")))
    return resolved.withColumn("reason", reason)


def rating_intake(requests: DataFrame, books: DataFrame,
                  editions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted ratings ``(seq, isbn, title, score, book_id)`` and refused
    requests ``(req_id, title, score, reason)``.

    A score is read like ``atoi`` and must lie in 1..100; the title must equal a
    book title exactly, and the least-id such book needs an edition (its least
    ISBN is recorded). Rating a title again adds another row.
    """
    # Accepted and refused ratings are stored one after the other, and the accepted ones are
    # sorted, which reads them twice.
    resolved = pin(_resolved(requests, books, editions))
    accepted = resolved.where(F.col("reason").isNull()).select(
        F.col("req_id").alias("seq"), "isbn", "title", F.col("score").cast("int"), "book_id")
    return accepted, rejects_of(resolved)


def rejects_of(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select(
        "req_id", "title", F.col("score_text").alias("score"), "reason")


def rating_rejects(requests: DataFrame, books: DataFrame, editions: DataFrame) -> DataFrame:
    return rejects_of(_resolved(requests, books, editions))


def write_score_store(scores: DataFrame, path: str, mode: str = "append") -> None:
    """Append ratings to the score store, laid out for lookups by score and title."""
    cluster_by_key(scores.select(*SCORE_COLUMNS), path, partition_key="score", tie_key="seq",
                   sort_key="title", mode=mode)


def read_score_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SCORE_COLUMNS)


def score_lookup(scores: DataFrame, score: int) -> DataFrame:
    """Every rating with exactly this score, repeats included; a score outside
    1..100 is refused and gives no rows."""
    if not MIN_SCORE <= int(score) <= MAX_SCORE:
        return scores.where(F.lit(False)).select("seq", "book_id")
    return scores.where(F.col("score") == int(score)).select("seq", "book_id")


def author_titles(relations: DataFrame, authors: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct ``(author_id, author, title)``: every title of every author."""
    return (relations.select("author_id", "book_id")
            .join(books.select(F.col("id").alias("book_id"), "title"), "book_id")
            .join(authors.select(F.col("id").alias("author_id"), F.col("name").alias("author")),
                  "author_id")
            .select("author_id", "author", "title").distinct())


def suggestions_for(rated: DataFrame, relations: DataFrame, authors: DataFrame,
                    books: DataFrame) -> DataFrame:
    """For rated ``(seq, book_id)`` rows: distinct ``(seq, author, title)`` over
    every title of every author of the rated book, the book itself included."""
    rated_authors = (rated.select("seq", "book_id")
                     .join(relations.select("book_id", "author_id"), "book_id")
                     .select("seq", "author_id").distinct())
    return (rated_authors.join(author_titles(relations, authors, books), "author_id")
            .select("seq", "author", "title"))


def score_suggestions(scores: DataFrame, relations: DataFrame, authors: DataFrame,
                      books: DataFrame, score: int) -> DataFrame:
    return suggestions_for(score_lookup(scores, score), relations, authors, books)


def rating_suggestions_all(scores: DataFrame, relations: DataFrame, authors: DataFrame,
                           books: DataFrame) -> DataFrame:
    return suggestions_for(scores, relations, authors, books)


def title_score_matches(scores: DataFrame, title: str) -> DataFrame:
    """For each rating of ``title``: every rating with the same score, itself
    included, with the matched rating's title.

    There are only 100 scores, and a score's rows are the product of two counts, so its
    matches are dealt out over as many tasks as its rows ask for."""
    asked = F.col("title") == title
    parts = scores.groupBy("score").agg(
        F.ceil(F.count(F.lit(1)) * F.count_if(asked) / MATCHES_AT_ONCE).alias("parts")).where("parts > 0")
    tasks = min(parts.agg(F.sum("parts")).first()[0] or 1, MOST_TASKS)
    rated = scores.where(asked).select("seq", "score").join(F.broadcast(parts), "score").select(
        "seq", "score", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    matches = scores.select(F.col("seq").alias("match_seq"), "score",
                            F.col("title").alias("match_title")).join(F.broadcast(parts), "score").select(
        "match_seq", "score", "match_title", F.pmod(F.xxhash64("match_seq"), "parts").alias("part"))
    dealt = [df.repartition(tasks, "score", "part") for df in (matches, rated)]
    return dealt[0].join(dealt[1], ["score", "part"]).select(
        "seq", "match_seq", "score", F.col("match_title").alias("title"))


def ratings_per_score(scores: DataFrame) -> DataFrame:
    """Ratings and distinct rated books per score value."""
    return scores.groupBy("score").agg(F.count(F.lit(1)).alias("ratings"),
                                       F.count_distinct("book_id").alias("books"))


def best_rated_suggestions(scores: DataFrame, relations: DataFrame, books: DataFrame,
                           top: int = 10) -> DataFrame:
    """For every rated title, the ``top`` other rated titles of its authors by mean score (ties
    by more ratings, then by title): ``(title, rank, suggestion, mean_score, ratings)``.

    An author can only put his ``top + 1`` best titles forward, the title itself among them, so
    no more than that is joined, however many titles he has."""
    order = [F.col("mean_score").desc(), F.col("ratings").desc(), F.col("suggestion")]
    rated = scores.groupBy("title").agg(
        F.min("book_id").alias("book_id"), F.avg("score").alias("mean_score"),
        F.count(F.lit(1)).alias("ratings"))
    links = relations.select("book_id", "author_id")
    held = (links.join(books.select(F.col("id").alias("book_id"), "title"), "book_id")
            .select("author_id", "title").distinct()
            .join(rated.drop("book_id"), "title").withColumnRenamed("title", "suggestion"))
    best = held.withColumn("_place", F.row_number().over(
        Window.partitionBy("author_id").orderBy(*order))).where(F.col("_place") <= top + 1)
    offers = (rated.select("title", "book_id").join(links, "book_id").join(best, "author_id")
              .where(F.col("title") != F.col("suggestion"))
              .select("title", "suggestion", "mean_score", "ratings").distinct())
    ranked = offers.withColumn("rank", F.row_number().over(
        Window.partitionBy("title").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "title", F.col("rank").cast("int").alias("rank"), "suggestion", "mean_score", "ratings")

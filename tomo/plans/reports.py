"""Sales reports over the normalised store.

Two shapes:

* one-parameter reports (one author, publisher, language or title) filter the
  small dimension first and join the resulting ISBN set;
* all-at-once reports join whole dimensions.

Both first collapse sales to one row per ISBN, or per ISBN and buyer (partial
aggregation inside each task, so the best-selling edition costs one row per
task or buyer), and only then join anything.

Ungrouped aggregates always return one row: a count of nothing is 0 and a sum
of nothing is NULL.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomo.plans import catalog
from tomo.session import pin

TOTAL = "decimal(22,2)"
# Sales whose buyers one task counts for every level of the cube.
SALES_AT_ONCE = 200_000


# -- building blocks ----------------------------------------------------------

def _keys(df: DataFrame) -> DataFrame:
    return df.select(F.col("book_key").alias("_key")).distinct()


def author_book_keys(relation_keys: DataFrame, author: str) -> DataFrame:
    """Natural keys of the books linked to the author with exactly this name."""
    return relation_keys.where(F.col("author_name") == author).select("book_key")


def author_books(relation_keys: DataFrame, books_by_isbn: DataFrame, author: str) -> DataFrame:
    """Ids of the books linked to the author with exactly this name."""
    keys = _keys(author_book_keys(relation_keys, author))
    return books_by_isbn.join(keys, books_by_isbn["isbn"].eqNullSafe(keys["_key"]),
                              "left_semi").select("id")


def editions_of_keys(edition_facts: DataFrame, book_keys: DataFrame) -> DataFrame:
    """ISBNs of the editions of the given books (by natural key)."""
    keys = _keys(book_keys)
    return edition_facts.join(keys, edition_facts["book_key"].eqNullSafe(keys["_key"]),
                              "left_semi").select("isbn")


def author_isbns(relation_keys: DataFrame, edition_facts: DataFrame, author: str) -> DataFrame:
    """ISBNs of every edition of the author's books."""
    return editions_of_keys(edition_facts, author_book_keys(relation_keys, author))


def sales_by_isbn(sales: DataFrame) -> DataFrame:
    """Per ISBN: copies sold, discounted copies and exact revenue."""
    return sales.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("units"),
        F.count("discount_id").alias("discounted"),
        F.sum("price").alias("revenue"))


# -- one-parameter reports ----------------------------------------------------

def title_editions(book_groups: DataFrame, edition_facts: DataFrame, title: str) -> DataFrame:
    """Editions and distinct languages over all books with this title."""
    keys = _keys(book_groups.where(F.col("title") == title))
    chosen = edition_facts.join(keys, edition_facts["book_key"].eqNullSafe(keys["_key"]),
                                "left_semi")
    return chosen.agg(F.count("isbn").alias("num_editions"),
                      F.count_distinct("language").alias("num_languages"))


def _copies(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def author_units_sold(per_isbn: DataFrame, isbns: DataFrame) -> DataFrame:
    """Copies sold of these editions, from per-ISBN sales (``sales_by_isbn``)."""
    return per_isbn.join(isbns, "isbn", "left_semi").agg(_copies("units").alias("sold_books"))


def author_discounted_units(per_isbn: DataFrame, isbns: DataFrame) -> DataFrame:
    """Copies of these editions sold with a discount, from per-ISBN sales."""
    return per_isbn.join(isbns, "isbn", "left_semi").agg(
        _copies("discounted").alias("sold_books_discount"))


def author_revenue(per_isbn: DataFrame, isbns: DataFrame) -> DataFrame:
    """Exact sum of sale prices of these editions, from per-ISBN sales."""
    return per_isbn.join(isbns, "isbn", "left_semi").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"))


def publisher_revenue(per_isbn: DataFrame, editions: DataFrame, publisher: str) -> DataFrame:
    """Exact sum of sale prices of one publisher's editions (exact name)."""
    isbns = editions.where(F.col("editorial_name") == publisher).select("isbn")
    return author_revenue(per_isbn, isbns)


def isbn_buyers(sales: DataFrame) -> DataFrame:
    """Distinct ``(isbn, user_id)`` of registered buyers."""
    return sales.where(F.col("user_id").isNotNull()).select("isbn", "user_id").distinct()


def language_buyers(sales: DataFrame, editions: DataFrame, language: str) -> DataFrame:
    """Distinct registered buyers of editions in one language."""
    isbns = editions.where(F.col("language") == language).select("isbn")
    return isbn_buyers(sales).join(isbns, "isbn", "left_semi").agg(
        F.count_distinct("user_id").alias("num_buyers"))


def language_revenue(per_isbn: DataFrame, editions: DataFrame, language: str) -> DataFrame:
    """Exact sum of sale prices of editions in one language."""
    isbns = editions.where(F.col("language") == language).select("isbn")
    return author_revenue(per_isbn, isbns)


def publisher_discount_periods(discounts: DataFrame, editions: DataFrame,
                               publisher: str) -> DataFrame:
    """Start and end of every discount on one publisher's editions; repeated
    periods stay, store-wide discounts (no ISBN) never match."""
    isbns = editions.where(F.col("editorial_name") == publisher).select("isbn")
    return discounts.join(isbns, "isbn", "left_semi").select("start_date", "end_date")


def users_without_format(users: DataFrame, sales: DataFrame, editions: DataFrame,
                         pattern: str = "Libro de bolsillo") -> DataFrame:
    """Distinct user ids that never bought an edition whose format contains
    ``pattern``. Users with no purchases are included; anonymous sales remove
    nobody (an anti join, not NOT IN, which one NULL would empty)."""
    isbns = editions.where(F.col("info").contains(pattern)).select("isbn")
    buyers = isbn_buyers(sales).join(isbns, "isbn", "left_semi").select(
        F.col("user_id").alias("id"))
    return users.select("id").distinct().join(buyers, "id", "left_anti")


# -- all-at-once reports ------------------------------------------------------

def revenue_by_publisher(per_isbn: DataFrame, editions: DataFrame) -> DataFrame:
    """Copies and revenue per publisher, from per-ISBN sales (``sales_by_isbn``)."""
    return (per_isbn.join(editions.select("isbn", "editorial_name"), "isbn")
            .groupBy("editorial_name")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(TOTAL).alias("revenue")))


def _sales_by_author(per_isbn: DataFrame, edition_facts: DataFrame, relation_keys: DataFrame,
                     authors: DataFrame) -> DataFrame:
    per_book = (per_isbn.join(edition_facts.select("isbn", "book_key"), "isbn")
                .groupBy("book_key")
                .agg(F.sum("units").alias("units"), F.sum("discounted").alias("discounted"),
                     F.sum("revenue").alias("revenue")))
    links = relation_keys.select(F.col("book_key").alias("_key"), "author_name")
    per_author = (per_book.join(links, per_book["book_key"].eqNullSafe(links["_key"]))
                  .groupBy("author_name")
                  .agg(F.sum("units").cast("bigint").alias("units"),
                       F.sum("discounted").cast("bigint").alias("discounted"),
                       F.sum("revenue").cast(TOTAL).alias("revenue")))
    return per_author.join(authors.select(F.col("id").alias("author_id"),
                                          F.col("name").alias("author_name")), "author_name"
                           ).withColumnRenamed("author_name", "name")


def revenue_by_author(per_isbn: DataFrame, edition_facts: DataFrame, relation_keys: DataFrame,
                      authors: DataFrame) -> DataFrame:
    """Copies and revenue per author from per-ISBN sales; each co-author is
    credited in full."""
    return _sales_by_author(per_isbn, edition_facts, relation_keys, authors).select(
        "author_id", "name", "units", "revenue")


def discounted_units_by_author(per_isbn: DataFrame, edition_facts: DataFrame,
                               relation_keys: DataFrame, authors: DataFrame) -> DataFrame:
    """Copies and discounted copies per author, from per-ISBN sales."""
    return _sales_by_author(per_isbn, edition_facts, relation_keys, authors).select(
        "author_id", "name", "units", "discounted")


def language_summary(per_isbn: DataFrame, sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Editions, copies, distinct registered buyers and revenue per language.

    Copies and revenue come from per-ISBN sales; buyers from ``sales`` rows
    (any table with ``isbn`` and ``user_id`` whose ISBNs are listed), reduced
    to distinct (ISBN, buyer) pairs before the join."""
    held = editions.groupBy("language").agg(F.count(F.lit(1)).alias("editions"))
    sold = (per_isbn.join(editions.select("isbn", "language"), "isbn")
            .groupBy("language")
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    pairs = isbn_buyers(sales).join(editions.select("isbn", "language"), "isbn")
    buyers = pairs.groupBy("language").agg(F.count_distinct("user_id").alias("buyers"))
    sold = sold.withColumnRenamed("language", "_sold_language")
    buyers = buyers.withColumnRenamed("language", "_buyer_language")
    out = (held.join(sold, F.col("language").eqNullSafe(F.col("_sold_language")), "left")
           .join(buyers, F.col("language").eqNullSafe(F.col("_buyer_language")), "left"))
    return out.select(
        "language", "editions",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.col("revenue").cast(TOTAL).alias("revenue"))


# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def language_buyers_approx(sales: DataFrame, editions: DataFrame,
                           lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct registered buyers per language.

    Buyers are sketched per ISBN first (mergeable HLL sketches, built with
    partial aggregation), the small per-ISBN sketches are joined to editions and
    merged per language. No exact distinct set is ever shuffled.
    """
    sketches = sales.groupBy("isbn").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    merged = (sketches.join(editions.select("isbn", "language"), "isbn")
              .groupBy("language").agg(F.hll_union_agg("sk", True).alias("sk")))
    return merged.select(
        "language",
        F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("bigint").alias("approx_buyers"))


def discount_periods_by_publisher(discounts: DataFrame, editions: DataFrame) -> DataFrame:
    """Discount rows per (publisher, start, end)."""
    return (discounts.join(editions.select("isbn", "editorial_name"), "isbn")
            .groupBy("editorial_name", "start_date", "end_date")
            .agg(F.count(F.lit(1)).alias("discounts")))


def bestsellers_by_language(per_isbn: DataFrame, editions: DataFrame,
                            top: int = 10) -> DataFrame:
    """The ``top`` best-selling editions of every language, by copies sold
    (ties go to the lower ISBN), with their rank and revenue.

    Sales are collapsed per ISBN first; the rank filter lets Spark keep only
    ``top`` rows per language inside each task before the shuffle, so a
    language with millions of editions never moves them all.
    """
    per_isbn = per_isbn.join(editions.select("isbn", "language"), "isbn")
    order = Window.partitionBy("language").orderBy(F.col("units").desc(), F.col("isbn"))
    ranked = per_isbn.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "language", F.col("rank").cast("int").alias("rank"), "isbn",
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast(TOTAL).alias("revenue"))


def edition_summary(editions: DataFrame, books: DataFrame, sales: DataFrame, users: DataFrame) -> DataFrame:
    """Every edition with its book's title and date, copies sold, revenue and distinct registered
    buyers. Buyers are counted once per edition before they are looked up."""
    sold = sales.groupBy("isbn").agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast(TOTAL).alias("revenue"))
    buyers = (sales.where("user_id is not null").select("isbn", "user_id").distinct()
              .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
              .groupBy("isbn").agg(F.count(F.lit(1)).alias("known_buyers")))
    titles = books.select(F.col("id").alias("book_id"), "title", "publication_date")
    return (editions.join(titles, "book_id", "left").join(sold, "isbn", "left").join(buyers, "isbn", "left")
            .na.fill(0, ["units", "known_buyers"])
            .select("isbn", "title", "publication_date", "editorial_name", "language", "price", "info",
                    "units", "revenue", "known_buyers"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Copies, invoices, registered buyers and revenue per calendar month of
    sale; sales without a date form one NULL month."""
    return (sales.groupBy(F.trunc("sale_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_distinct("invoiceid").alias("invoices"),
                 F.count_distinct("user_id").alias("buyers"),
                 F.sum("price").cast(TOTAL).alias("revenue")))


# -- every report at once -------------------------------------------------------

def _report_rows(results: DataFrame, subject: str | None, **columns: str) -> DataFrame:
    """``(report, subject, value)`` for each of ``columns`` (report=column), one per row."""
    name = F.col(subject) if subject else F.lit(None).cast("string")
    return results.select(name.alias("subject"), F.explode(F.array(*[
        F.struct(F.lit(report).alias("report"), F.col(column).cast(TOTAL).alias("value"))
        for report, column in columns.items()])).alias("r")).select("r.report", "subject", "r.value")


def buyer_cube(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Distinct registered buyers for every choice of publisher, language and year of sale.
    ``by_*`` tells which columns a row's level uses; the others are NULL. Sales are reduced to
    one row per buyer, ISBN and year before they are joined. All rows of a buyer then meet in one
    task, which finds the combinations they count for, so that only counts leave it."""
    columns = {"editorial_name": "by_publisher", "language": "by_language", "year": "by_year"}
    tasks = math.ceil(sales.count() / SALES_AT_ONCE) or 1
    bought = sales.where("user_id is not null").select(
        "user_id", "isbn", F.year("sale_date").alias("year")).distinct()
    bought = bought.join(editions.select("isbn", "editorial_name", "language"), "isbn").select(
        "user_id", *columns).repartition(tasks, "user_id").distinct()
    levels = [F.struct(*[F.lit(use).alias(by) for use, by in zip(uses, columns.values(), strict=True)],
                       *[F.when(F.lit(use), F.col(c)).alias(c) for use, c in zip(uses, columns, strict=True)])
              for uses in itertools.product((False, True), repeat=len(columns))]
    return bought.select("user_id", F.inline(F.array(*levels))).distinct().groupBy(
        *columns.values(), *columns).agg(F.count(F.lit(1)).alias("buyers"))


def standard_reports(store, pattern: str) -> DataFrame:
    """``(report, subject, value)`` of the standard reports for every title, author, publisher
    and language of a ``StoredBookstore``, those without sales included."""
    per_isbn, editions = pin(store.isbn_sales), store.edition_facts

    titles = catalog.editions_by_title(store.book_groups, editions)
    by_author = store.authors.where("name is not null").select("name").join(
        _sales_by_author(per_isbn, editions, store.relation_keys, store.authors), "name", "left")
    periods = discount_periods_by_publisher(store.discount_periods, editions).groupBy(
        "editorial_name").agg(F.sum("discounts").alias("periods"))
    by_publisher = (editions.where("editorial_name is not null").select("editorial_name").distinct()
                    .join(revenue_by_publisher(per_isbn, editions), "editorial_name", "left")
                    .join(periods, "editorial_name", "left"))
    by_language = language_summary(per_isbn, store.sales, editions).where("language is not null")
    without = users_without_format(store.users, store.sales, editions, pattern).agg(
        F.count(F.lit(1)).alias("users")).withColumn("pattern", F.lit(pattern))

    parts = [
        _report_rows(titles, "title", title_editions="num_editions", title_languages="num_languages"),
        _report_rows(by_author.na.fill(0, ["units", "discounted"]), "name", author_units_sold="units",
                     author_discounted_units="discounted", author_revenue="revenue"),
        _report_rows(by_publisher.na.fill(0, ["periods"]), "editorial_name",
                     publisher_revenue="revenue", publisher_discount_periods="periods"),
        _report_rows(by_language, "language", language_buyers="buyers", language_revenue="revenue"),
        _report_rows(store.registered_sales, None, registered_sales="num_sales"),
        _report_rows(without, "pattern", users_without_format="users")]
    return functools.reduce(DataFrame.unionByName, parts)

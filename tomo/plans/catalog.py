"""The catalogue half of the store: authors, books, the book-author bridge and
editions, plus diagnostics of what the catalogue load leaves out.

Joins are equi-joins on natural keys; each side is reduced (distinct rows, or
the least id per key) before it is joined, so repeated catalogue rows never
multiply the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.operators import assign_ids, connected_components


def build_authors(staged_books: DataFrame) -> DataFrame:
    """One author per distinct cleaned name (NULL included), ids in name order."""
    names = staged_books.select(F.col("author_name").alias("name")).distinct()
    return assign_ids(names, ["name"])


def book_groups(staged_books: DataFrame) -> DataFrame:
    """Books by natural key, before ids: ``(book_key, title, publication_date)``.

    One book per catalogue ISBN (``book_key``; NULL is one group) that has a
    title; title and date are the least values, taken independently. Book ids
    are the rank of ``book_key`` (NULL first), so least id and least key agree.
    """
    return staged_books.groupBy(F.col("isbn").alias("book_key")).agg(
        F.min("book_name").alias("title"),
        F.min("publication_date").alias("publication_date"),
    ).where(F.col("title").isNotNull())


def least_key(c: str):
    """Aggregate: the least value of ``c`` with NULL ranking first."""
    return F.min(F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("key")))["key"]


def same_key(left, right):
    """Join condition on book keys; the NULL-ISBN book is a book too."""
    return left.eqNullSafe(right)


def build_books_by_isbn(staged_books: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Books with the ISBN group they came from: ``(id, isbn, title,
    publication_date)``, ids in ISBN order, NULL first."""
    groups = groups if groups is not None else book_groups(staged_books)
    return assign_ids(groups.withColumnRenamed("book_key", "isbn"), ["isbn"])


def build_books(staged_books: DataFrame, books_by_isbn: DataFrame | None = None) -> DataFrame:
    books = books_by_isbn if books_by_isbn is not None else build_books_by_isbn(staged_books)
    return books.select("id", "title", "publication_date")


def _dated_rows(staged_books: DataFrame) -> DataFrame:
    return staged_books.where(F.col("book_name").isNotNull()
                              & F.col("publication_date").isNotNull())


def relation_keys(staged_books: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct ``(book_key, author_name)`` links before ids: an author is
    linked to every book whose title and date equal those of a catalogue row
    naming the author. Rows without a name or a date link nothing."""
    rows = (_dated_rows(staged_books).where(F.col("author_name").isNotNull())
            .select("author_name", F.col("book_name").alias("title"), "publication_date")
            .distinct())
    return (rows.join(groups.select("book_key", "title", "publication_date"),
                      ["title", "publication_date"])
            .select("book_key", "author_name").distinct())


def _book_ids(books_by_isbn: DataFrame) -> DataFrame:
    return books_by_isbn.select(F.col("isbn").alias("_book_key"), F.col("id").alias("book_id"))


def relation_pairs(keys: DataFrame, authors: DataFrame, books_by_isbn: DataFrame) -> DataFrame:
    """Distinct ``(book_id, author_id)`` links, not yet numbered."""
    ids = _book_ids(books_by_isbn)
    return (keys.join(ids, same_key(keys["book_key"], ids["_book_key"]))
            .join(authors.select(F.col("id").alias("author_id"),
                                 F.col("name").alias("author_name")), "author_name")
            .select("book_id", "author_id").distinct())


def build_relations(pairs: DataFrame) -> DataFrame:
    """The book-author bridge with ids in (book, author) order."""
    return assign_ids(pairs, ["book_id", "author_id"])


def price_groups(staged_prices: DataFrame) -> DataFrame:
    """Per listed ISBN: the least non-null price, the number of listings, of those with a
    price, and the exact sum of their prices."""
    return staged_prices.groupBy("isbn").agg(
        F.min("price").alias("price"),
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced_listings"),
        F.sum("price").alias("price_sum"))


def edition_facts(staged_books: DataFrame, staged_prices: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """Editions by natural key: ``(isbn, book_key, editorial_name, language,
    price, info)``. One edition per ISBN that has a price row and a catalogue
    row matching a book by (title, date); the book is the least matched key,
    publisher, language and format the least values over the matching rows,
    each taken independently."""
    first_book = (groups.groupBy(F.col("title").alias("book_name"), "publication_date")
                  .agg(least_key("book_key").alias("book_key")))
    matched = (_dated_rows(staged_books).where(F.col("isbn").isNotNull())
               .join(first_book, ["book_name", "publication_date"]))
    per_isbn = matched.groupBy("isbn").agg(
        least_key("book_key").alias("book_key"),
        F.min("editorial").alias("editorial_name"),
        F.min("language").alias("language"),
        F.min("format").alias("info"),
    )
    prices = price_groups(staged_prices).select("isbn", "price")
    return per_isbn.join(prices, "isbn").select(
        "isbn", "book_key", "editorial_name", "language", "price", "info")


def build_editions(facts: DataFrame, books_by_isbn: DataFrame) -> DataFrame:
    """Editions with the id of their book."""
    ids = _book_ids(books_by_isbn)
    return facts.join(ids, same_key(facts["book_key"], ids["_book_key"])).select(
        "isbn", "book_id", "editorial_name", "language", "price", "info")


def unmatched_book_isbns(staged_books: DataFrame, staged_prices: DataFrame,
                         editions: DataFrame) -> DataFrame:
    """Catalogue ISBNs that did not become editions, and why."""
    isbns = staged_books.select("isbn").where(F.col("isbn").isNotNull()).distinct()
    missing = isbns.join(editions.select("isbn"), "isbn", "left_anti")
    listed = staged_prices.select("isbn").distinct().withColumn("listed", F.lit(True))
    return missing.join(listed, "isbn", "left").select(
        "isbn",
        F.when(F.col("listed").isNull(), F.lit("no_price_row"))
        .otherwise(F.lit("no_book_match")).alias("reason"))


def price_list_conflicts(staged_prices: DataFrame) -> DataFrame:
    """ISBNs listed more than once, with their count of distinct prices."""
    return (staged_prices.groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("price").alias("prices"))
            .where(F.col("listings") >= 2))


def duplicate_title_date_books(books: DataFrame) -> DataFrame:
    """(title, date) pairs held by several books: these multiply links."""
    return (books.where(F.col("publication_date").isNotNull())
            .groupBy("title", "publication_date")
            .agg(F.count(F.lit(1)).alias("books"), F.min("id").alias("first_book_id"))
            .where(F.col("books") >= 2))


def author_catalogue(authors: DataFrame, relation_keys: DataFrame,
                     edition_facts: DataFrame) -> DataFrame:
    """Per author: linked books, their editions and distinct languages."""
    held_editions = edition_facts.select(F.col("book_key").alias("_key"), "isbn", "language")
    held = (relation_keys
            .join(held_editions, same_key(relation_keys["book_key"], held_editions["_key"]),
                  "left")
            .groupBy("author_name")
            .agg(F.count_distinct(F.struct("book_key")).alias("books"),
                 F.count("isbn").alias("editions"),
                 F.count_distinct("language").alias("languages")))
    return (authors.select(F.col("id").alias("author_id"), "name")
            .join(held, F.col("name") == F.col("author_name"), "left")
            .select("author_id", "name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("books", "editions", "languages")]))


def editions_by_title(book_groups: DataFrame, edition_facts: DataFrame) -> DataFrame:
    """Per distinct book title: editions of all its books and their languages."""
    held = edition_facts.select(F.col("book_key").alias("_key"), "isbn", "language")
    return (book_groups.select("book_key", "title")
            .join(held, same_key(F.col("book_key"), F.col("_key")), "left")
            .groupBy("title")
            .agg(F.count("isbn").alias("num_editions"),
                 F.count_distinct("language").alias("num_languages")))


def coauthor_groups(authors: DataFrame, relations: DataFrame) -> DataFrame:
    """Authors grouped by shared books, directly or through chains of
    co-authors; the group id is the least author id in the group."""
    groups = connected_components(
        authors.select(F.col("id").alias("member")),
        relations.select(F.col("author_id").alias("member"), F.col("book_id").alias("hub")))
    return groups.select(F.col("member").alias("author_id"),
                         F.col("component").alias("group_id"),
                         F.col("size").alias("group_size"))


def edition_price_changes(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """ISBNs in both staged price lists whose least price differs; a price and none differ."""
    old = price_groups(old_prices).select("isbn", F.col("price").alias("old_price"))
    new = price_groups(new_prices).select("isbn", F.col("price").alias("new_price"))
    return old.join(new, "isbn").where(~F.col("old_price").eqNullSafe(F.col("new_price")))


def update_editions(editions: DataFrame, new_prices: DataFrame, staged_books: DataFrame,
                    books_by_isbn: DataFrame, groups: DataFrame) -> DataFrame:
    """Editions after the next staged price list: listed ones take its price, even none, and
    catalogue ISBNs that are listed for the first time become editions."""
    listed = price_groups(new_prices).select(
        "isbn", F.col("price").alias("_price"), F.lit(True).alias("_listed"))
    kept = editions.join(listed, "isbn", "left").select(*[
        F.when(F.col("_listed"), F.col("_price")).otherwise(F.col("price")).alias(c)
        if c == "price" else c for c in editions.columns])
    unknown = new_prices.join(editions.select("isbn"), "isbn", "left_anti")
    added = build_editions(edition_facts(staged_books, unknown, groups), books_by_isbn)
    return kept.unionByName(added)


def edition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The editions ``after`` an update with ``change``: added, repriced or unchanged."""
    old = before.select("isbn", F.col("price").alias("_price"), F.lit(True).alias("_held"))
    return after.join(old, "isbn", "left").select(
        *after.columns, F.when(F.col("_held").isNull(), "added")
        .when(~F.col("price").eqNullSafe(F.col("_price")), "repriced")
        .otherwise("unchanged").alias("change"))

"""A loaded store's tables under the names that the reports use.

``StoredBookstore`` offers the same tables as ``Bookstore``, read from the stored
snapshots instead of derived from a delivery, so every report also runs on a store, with
whatever writes it has received since the load. Book ids take the place of catalogue ISBNs
as book keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.plans import commerce, reports, sales
from tomo.sources import TableStore


class StoredBookstore:
    def __init__(self, store: TableStore):
        self.spark = store.spark
        self._scan = store.scan_table

    @cached_property
    def books(self) -> DataFrame:
        return self._scan("books")

    @cached_property
    def books_by_isbn(self) -> DataFrame:
        return self.books.withColumn("isbn", F.col("id"))

    @cached_property
    def book_groups(self) -> DataFrame:
        return self.books.withColumnRenamed("id", "book_key")

    @cached_property
    def authors(self) -> DataFrame:
        return self._scan("authors")

    @cached_property
    def relation_pairs(self) -> DataFrame:
        return self._scan("relations").select("book_id", "author_id")

    @cached_property
    def relation_keys(self) -> DataFrame:
        names = self.authors.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"))
        return self.relation_pairs.join(names, "author_id").select(
            F.col("book_id").alias("book_key"), "author_name")

    @cached_property
    def editions(self) -> DataFrame:
        return self._scan("editions")

    @cached_property
    def edition_facts(self) -> DataFrame:
        return self.editions.withColumnRenamed("book_id", "book_key")

    @cached_property
    def users(self) -> DataFrame:
        return self._scan("users")

    @cached_property
    def discount_periods(self) -> DataFrame:
        return self._scan("discounts")

    @cached_property
    def sales(self) -> DataFrame:
        return self._scan("sales")

    def sales_of(self, invoices: list[int]) -> DataFrame:
        return commerce.invoice_lookup(self.sales, invoices)

    # Stored sales are priced already, and hold the feed's and the baskets' sales too.
    @property
    def usable_sales(self) -> DataFrame:
        return self.sales

    @property
    def priced_sales(self) -> DataFrame:
        return self.sales

    @cached_property
    def isbn_sales(self) -> DataFrame:
        return reports.sales_by_isbn(self.sales)

    @property
    def isbn_sales_with_feed(self) -> DataFrame:
        return self.isbn_sales

    @cached_property
    def registered_sales(self) -> DataFrame:
        return sales.registered_sales(self.sales)

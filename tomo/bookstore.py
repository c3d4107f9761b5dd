"""The bookstore's tables, derived lazily from one delivery of raw inputs.

``Bookstore`` wires the plans together: each property is a DataFrame plan built
on first use and reused by the later ones, so a job asks only for the tables it
needs and Spark computes only those. Tables that carry consecutive ids are
checkpointed when first built (see ``tomo.operators.ids``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomo.functions import DEFAULT_AUTHOR_RULES, DEFAULT_FORMAT_RULES
from tomo.plans import catalog, commerce, names, ratings, reports, sales, staging
from tomo.schemas import SALES_COLUMNS, STORE_SCHEMAS
from tomo.sources import RawTables

# Invoices that are told apart by comparing each sale with all of them.
SHORT_LIST = 50


class Bookstore:
    def __init__(self, raw: RawTables, author_rules=DEFAULT_AUTHOR_RULES,
                 format_rules=DEFAULT_FORMAT_RULES, author_spellings: DataFrame | None = None):
        """``author_spellings`` is a table of ``(spelling, name)`` applied after the rules."""
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.author_rules = author_rules
        self.format_rules = format_rules
        self.author_spellings = author_spellings

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kwargs) -> "Bookstore":
        return cls(RawTables(spark, root), **kwargs)

    # -- staging -------------------------------------------------------------
    @cached_property
    def staged_books(self) -> DataFrame:
        rows = staging.stage_book_rows(self.raw.book_rows, self.author_rules, self.format_rules)
        return rows if self.author_spellings is None else names.apply_spellings(rows, self.author_spellings)

    @cached_property
    def staged_prices(self) -> DataFrame:
        return staging.stage_price_rows(self.raw.price_rows)

    @cached_property
    def price_lookup(self) -> DataFrame:
        return sales.price_lookup(self.staged_prices)

    @cached_property
    def usable_sales(self) -> DataFrame:
        return staging.usable_sale_rows(self.raw.sale_rows)

    @cached_property
    def usable_sales_keyed(self) -> DataFrame:
        return staging.usable_sale_rows(self.raw.sale_rows_keyed)

    # -- catalogue -----------------------------------------------------------
    @cached_property
    def authors(self) -> DataFrame:
        return catalog.build_authors(self.staged_books)

    @cached_property
    def book_groups(self) -> DataFrame:
        return catalog.book_groups(self.staged_books)

    @cached_property
    def books_by_isbn(self) -> DataFrame:
        return catalog.build_books_by_isbn(self.staged_books, self.book_groups)

    @cached_property
    def books(self) -> DataFrame:
        return catalog.build_books(self.staged_books, self.books_by_isbn)

    @cached_property
    def relation_keys(self) -> DataFrame:
        """(book_key, author_name) links; no ids needed."""
        return catalog.relation_keys(self.staged_books, self.book_groups)

    @cached_property
    def relation_pairs(self) -> DataFrame:
        """(book_id, author_id) links without their own ids."""
        return catalog.relation_pairs(self.relation_keys, self.authors, self.books_by_isbn)

    @cached_property
    def relations(self) -> DataFrame:
        return catalog.build_relations(self.relation_pairs)

    @cached_property
    def edition_facts(self) -> DataFrame:
        """Editions keyed by book_key instead of book id: what every report that
        does not show a book id needs."""
        return catalog.edition_facts(self.staged_books, self.staged_prices, self.book_groups)

    @cached_property
    def editions(self) -> DataFrame:
        return catalog.build_editions(self.edition_facts, self.books_by_isbn)

    # -- users and sales -----------------------------------------------------
    @cached_property
    def users(self) -> DataFrame:
        """Users as loaded, expenses not yet known."""
        return staging.build_users(self.raw.user_rows)

    @cached_property
    def priced_sales(self) -> DataFrame:
        """The loaded sales without ids, for reports that only aggregate."""
        return sales.priced_sales(self.usable_sales, self.price_lookup)

    @cached_property
    def prices_by_isbn(self) -> DataFrame:
        return catalog.price_groups(self.staged_prices)

    @cached_property
    def isbn_sales(self) -> DataFrame:
        """Copies and revenue per ISBN of the loaded sales, counted before
        pricing (no join of sales rows to the price list)."""
        return sales.isbn_sales(self.usable_sales, self.prices_by_isbn)

    @cached_property
    def isbn_sales_with_feed(self) -> DataFrame:
        """Per-ISBN copies, discounted copies and revenue, loaded plus feed sales."""
        both = self.isbn_sales.unionByName(
            reports.sales_by_isbn(self.feed_unnumbered).select(
                "isbn", "units", "discounted", F.col("revenue").cast("decimal(38,2)")))
        return both.groupBy("isbn").agg(F.sum("units").alias("units"),
                                        F.sum("discounted").alias("discounted"),
                                        F.sum("revenue").alias("revenue"))

    @cached_property
    def registered_sales(self) -> DataFrame:
        """How many loaded sales have a known buyer."""
        return sales.registered_sales_before_pricing(self.usable_sales, self.prices_by_isbn)

    @cached_property
    def sales(self) -> DataFrame:
        """The loaded sales with consecutive ids."""
        return sales.build_sales(sales.priced_sales(self.usable_sales_keyed, self.price_lookup))

    def sales_of(self, invoices: list[int]) -> DataFrame:
        """The loaded sales of the listed invoices, with their ids. A short list does not need
        the whole table numbered."""
        if len(set(invoices)) > SHORT_LIST:
            return commerce.invoice_lookup(self.sales, invoices)
        priced = sales.priced_sales(self.usable_sales_keyed, self.price_lookup)
        return sales.build_sales_of(invoices, priced, self.usable_sales, self.prices_by_isbn)

    @cached_property
    def sales_by_day(self) -> DataFrame:
        """Copies and revenue per ISBN and day of the loaded sales."""
        return sales.sales_by_day(self.usable_sales, self.prices_by_isbn)

    @cached_property
    def sales_extent(self) -> tuple[int, int]:
        """(greatest invoice number, greatest id) of the loaded sales; ids run
        1..N, so the greatest id is the row count. Sales that are numbered already
        are not read from the delivery again."""
        if "sales" in vars(self):
            return sales.max_invoice_and_id(self.sales)
        per_isbn = (self.usable_sales.groupBy("isbn")
                    .agg(F.count(F.lit(1)).alias("_n"), F.max("invoiceid").alias("_inv"))
                    .join(self.prices_by_isbn.select("isbn", "listings"), "isbn"))
        row = per_isbn.agg(F.max("_inv").alias("inv"),
                           F.sum(F.col("_n") * F.col("listings")).alias("n")).first()
        return int(row["inv"] or 0), int(row["n"] or 0)

    @cached_property
    def loaded_users(self) -> DataFrame:
        """Users with expenses refreshed from the loaded sales."""
        return sales.refresh_user_expenses(self.users, sales.user_expenses(self.priced_sales))

    # -- writes --------------------------------------------------------------
    @cached_property
    def campaigns(self) -> tuple[DataFrame, DataFrame]:
        return commerce.discount_campaigns(self.raw.discount_requests, self.edition_facts)

    @property
    def discounts(self) -> DataFrame:
        return self.campaigns[0]

    @cached_property
    def discount_periods(self) -> DataFrame:
        """Discount rows without ids, for reports on their periods."""
        return commerce.discount_campaigns(self.raw.discount_requests, self.edition_facts,
                                           start=None)[0]

    @cached_property
    def feed(self) -> tuple[DataFrame, DataFrame]:
        """Feed sales numbered after the loaded sales, and rejected lines."""
        return commerce.sales_feed_pricing(self.raw.feed_lines, self.edition_facts, self.users,
                                           self.discounts, self.sales_extent[1])

    @cached_property
    def feed_unnumbered(self) -> DataFrame:
        return commerce.sales_feed_pricing(self.raw.feed_lines, self.edition_facts, self.users,
                                           self.discounts, None)[0]

    @cached_property
    def baskets(self) -> tuple[DataFrame, DataFrame]:
        """Basket purchases numbered after the loaded and feed sales."""
        feed = self.feed[0]
        max_invoice, max_id = self.sales_extent
        row = feed.agg(F.max("invoiceid").alias("inv"), F.max("id").alias("id")).first()
        max_invoice = max(max_invoice, int(row["inv"] or 0))
        max_id = max(max_id, int(row["id"] or 0))
        return commerce.basket_purchases(self.raw.basket_requests, self.users, self.edition_facts,
                                         max_invoice, max_id)

    @cached_property
    def sales_after_writes_unnumbered(self) -> DataFrame:
        """The same rows as ``sales_after_writes`` without row ids (invoice
        numbers are kept, since cancellations name them); enough for totals
        and far cheaper than numbering every sale."""
        feed = self.feed_unnumbered
        max_invoice = self.sales_extent[0]
        feed_max = feed.agg(F.max("invoiceid").alias("inv")).first()["inv"]
        max_invoice = max(max_invoice, int(feed_max or 0))
        baskets = commerce.basket_purchases(self.raw.basket_requests, self.users,
                                            self.edition_facts, max_invoice, None)[0]
        grown = (self.priced_sales.withColumn("id", F.lit(None).cast("bigint"))
                 .select(*SALES_COLUMNS)
                 .unionByName(feed.select(*SALES_COLUMNS))
                 .unionByName(baskets.select(*SALES_COLUMNS)))
        return commerce.invoice_cancellations(grown, self.raw.invoice_cancels)

    @cached_property
    def sales_after_writes(self) -> DataFrame:
        """Loaded sales, then feed sales, then baskets, minus cancelled invoices."""
        grown = (self.sales.unionByName(self.feed[0].select(*SALES_COLUMNS))
                 .unionByName(self.baskets[0].select(*SALES_COLUMNS)))
        return commerce.invoice_cancellations(grown, self.raw.invoice_cancels)

    # -- ratings -------------------------------------------------------------
    @cached_property
    def rating_intake(self) -> tuple[DataFrame, DataFrame]:
        return ratings.rating_intake(self.raw.rating_requests, self.books, self.editions)

    @property
    def scores(self) -> DataFrame:
        return self.rating_intake[0]

    # -- the whole store -----------------------------------------------------
    def store_tables(self, sold: DataFrame | None = None) -> dict[str, DataFrame]:
        """The eight tables of a nightly load, in their declared schemas. Expenses are added up
        from ``sold``, the priced sales, if they are at hand."""
        payment = self.spark.createDataFrame(sales.PAYMENT_METHODS,
                                             STORE_SCHEMAS["payment_methods"])
        discounts = self.spark.createDataFrame([], STORE_SCHEMAS["discounts"])
        tables = {
            "books": self.books,
            "editions": self.editions,
            "authors": self.authors,
            "relations": self.relations,
            "users": self.loaded_users if sold is None else sales.refresh_user_expenses(
                self.users, sales.user_expenses(sold)),
            "payment_methods": payment,
            "sales": self.sales,
            "discounts": discounts,
        }
        return {name: df.to(STORE_SCHEMAS[name]) for name, df in tables.items()}

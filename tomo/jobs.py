"""Ready-to-run jobs: each takes a session and the folder of one delivery of raw
tables (``book_rows``, ``price_rows``, ``user_rows``, ``sale_rows`` and the
request tables, one Parquet table each) and returns its result DataFrame. Reports also
take a loaded ``TableStore`` in place of the folder and then read its tables.

Report parameters default to values of the store's own catalogue and can be
passed by keyword. Jobs that write (the load, the streams) write under
``out_root`` when given, else under a new folder in the session's shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomo.bookstore import Bookstore
from tomo.operators import lookup_by_key
from tomo.plans import (
    campaigns,
    catalog,
    commerce,
    daily,
    legacy,
    load,
    names,
    ratings,
    reports,
    sales,
    staging,
    together,
)
from tomo.schemas import SALES_COLUMNS, STORE_SCHEMAS
from tomo.session import pin, scratch_path
from tomo.sources import TableStore, TextTables
from tomo.stored import StoredBookstore
from tomo.streaming import (
    BatchSink,
    open_live_store,
    settle,
    start_basket_stream,
    start_campaign_stream,
    start_feed_stream,
    start_live_store,
    start_rating_stream,
)
from tomo.streaming.live import REQUESTS as LIVE_REQUESTS

DEFAULT_AUTHOR = "Tomás Ibarzábal Rey"
DEFAULT_PUBLISHER = "Casa Alborada"
DEFAULT_LANGUAGE = "Inglés"
DEFAULT_TITLE = "Poemas"
DEFAULT_SCORE = 31
DEFAULT_PATTERN = "Libro de bolsillo"
DEFAULT_ISBNS = ("9500000016", "0010000291", "0010000739", "0010000739", "not-an-isbn")
DEFAULT_INVOICES = (1, 2, 277, 12000970, -5)
DEFAULT_NICKS = ("magnieto20", "nilsroble20", "diegabaro20", "no-such-nick")


def _store(spark: SparkSession, root: str | TableStore) -> Bookstore | StoredBookstore:
    if isinstance(root, TableStore):
        return StoredBookstore(root)
    return Bookstore.from_folder(spark, root)


def _stored(spark: SparkSession, out_root: str | None, tables: dict[str, DataFrame]) -> DataFrame:
    """Append to the tables of the store under ``out_root`` (a new one if not given), all
    published at once, and return the first as stored."""
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    store.append_tables(tables)
    return store.scan_table(next(iter(tables)))


# -- staging and the catalogue ----------------------------------------------

def stage_book_rows(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).staged_books


def stage_price_rows(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).staged_prices


def canonical_author_names(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return staging.canonical_author_names(s.raw.book_rows, s.author_rules)


def build_authors(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).authors


def build_books(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).books


def build_relations(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).relations


def build_editions(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).editions


def build_users(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).users


def build_sales(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).sales


def user_row_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The raw user rows that cannot be typed, kept as a quarantine table."""
    return _stored(spark, out_root, {
        "user_row_rejects": staging.user_row_rejects(_store(spark, root).raw.user_rows)})


def sale_row_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The raw sale rows that cannot be typed, kept as a quarantine table."""
    return _stored(spark, out_root, {
        "sale_row_rejects": staging.sale_row_rejects(_store(spark, root).raw.sale_rows)})


def unpriced_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return sales.unpriced_sale_rows(s.usable_sales, s.staged_prices)


def unmatched_book_isbns(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return catalog.unmatched_book_isbns(s.staged_books, s.staged_prices, s.edition_facts)


def price_list_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.price_list_conflicts(_store(spark, root).staged_prices)


def duplicate_title_date_books(spark: SparkSession, root: str) -> DataFrame:
    return catalog.duplicate_title_date_books(_store(spark, root).books)


def author_catalogue(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return catalog.author_catalogue(s.authors, s.relation_keys, s.edition_facts)


def coauthor_groups(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return catalog.coauthor_groups(s.authors, s.relation_pairs)


def edition_lookup(spark: SparkSession, root: str,
                   isbns: Sequence[str] = DEFAULT_ISBNS) -> DataFrame:
    return lookup_by_key(_store(spark, root).editions, "isbn", list(isbns))


# -- expenses and the load ---------------------------------------------------

def user_expenses(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return sales.user_expenses(s.priced_sales)


def refresh_user_expenses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The users with their expenses refreshed, written as a new snapshot."""
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    store.write_snapshot("users", _store(spark, root).loaded_users)
    return store.scan_table("users")


def load_store(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the store and keep the constraint report beside its tables."""
    out = out_root or scratch_path(spark, "store")
    counts, report = load.load_store(_store(spark, root), out)
    TableStore(spark, out).write_snapshot("constraint_report", report)
    return counts


def load_text_delivery(spark: SparkSession, root: str, encoding: str = "ISO-8859-1",
                       out_root: str | None = None) -> DataFrame:
    """Load the store from the four tab-separated text files in ``root``; lines with too few or
    too many fields go to a quarantine table. Returns a summary of the stored editions."""
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    load.load_store(Bookstore(TextTables(spark, root, encoding)), store.root)
    return reports.edition_summary(*map(store.scan_table, ("editions", "books", "sales", "users")))


def check_constraints(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    _, report = load.load_store(_store(spark, root), out_root or scratch_path(spark, "store"))
    return report


# -- reports -----------------------------------------------------------------

def author_books(spark: SparkSession, root: str, author: str = DEFAULT_AUTHOR) -> DataFrame:
    s = _store(spark, root)
    return reports.author_books(s.relation_keys, s.books_by_isbn, author)


def title_editions(spark: SparkSession, root: str, title: str = DEFAULT_TITLE) -> DataFrame:
    s = _store(spark, root)
    return reports.title_editions(s.book_groups, s.edition_facts, title)


def author_units_sold(spark: SparkSession, root: str, author: str = DEFAULT_AUTHOR) -> DataFrame:
    s = _store(spark, root)
    return reports.author_units_sold(
        s.isbn_sales, reports.author_isbns(s.relation_keys, s.edition_facts, author))


def author_discounted_units(spark: SparkSession, root: str,
                            author: str = DEFAULT_AUTHOR) -> DataFrame:
    s = _store(spark, root)
    return reports.author_discounted_units(
        s.isbn_sales_with_feed, reports.author_isbns(s.relation_keys, s.edition_facts, author))


def author_revenue(spark: SparkSession, root: str, author: str = DEFAULT_AUTHOR) -> DataFrame:
    s = _store(spark, root)
    return reports.author_revenue(
        s.isbn_sales, reports.author_isbns(s.relation_keys, s.edition_facts, author))


def publisher_revenue(spark: SparkSession, root: str,
                      publisher: str = DEFAULT_PUBLISHER) -> DataFrame:
    s = _store(spark, root)
    return reports.publisher_revenue(s.isbn_sales, s.edition_facts, publisher)


def registered_sales(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).registered_sales


def language_buyers(spark: SparkSession, root: str, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    s = _store(spark, root)
    return reports.language_buyers(s.usable_sales, s.edition_facts, language)


def language_revenue(spark: SparkSession, root: str,
                     language: str = DEFAULT_LANGUAGE) -> DataFrame:
    s = _store(spark, root)
    return reports.language_revenue(s.isbn_sales, s.edition_facts, language)


def publisher_discount_periods(spark: SparkSession, root: str,
                               publisher: str = DEFAULT_PUBLISHER) -> DataFrame:
    s = _store(spark, root)
    return reports.publisher_discount_periods(s.discount_periods, s.edition_facts, publisher)


def users_without_format(spark: SparkSession, root: str,
                         pattern: str = DEFAULT_PATTERN) -> DataFrame:
    s = _store(spark, root)
    return reports.users_without_format(s.users, s.usable_sales, s.edition_facts, pattern)


def buyer_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registered buyers per publisher, language and year, and for every combination."""
    s = _store(spark, root)
    return reports.buyer_cube(s.usable_sales, s.edition_facts)


def revenue_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return reports.revenue_by_publisher(s.isbn_sales, s.edition_facts)


def revenue_by_author(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return reports.revenue_by_author(s.isbn_sales, s.edition_facts, s.relation_keys, s.authors)


def discounted_units_by_author(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return reports.discounted_units_by_author(s.isbn_sales_with_feed, s.edition_facts,
                                              s.relation_keys, s.authors)


def language_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return reports.language_summary(s.isbn_sales, s.usable_sales, s.edition_facts)


def language_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return reports.language_buyers_approx(s.usable_sales, s.edition_facts)


def editions_by_title(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return catalog.editions_by_title(s.book_groups, s.edition_facts)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return sales.invoice_totals(s.priced_sales)


def discount_periods_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return reports.discount_periods_by_publisher(s.discount_periods, s.edition_facts)


def invoice_lookup(spark: SparkSession, root: str,
                   invoices: Sequence[int] = DEFAULT_INVOICES) -> DataFrame:
    """All loaded sales rows of the listed invoices, with their ids."""
    return _store(spark, root).sales_of(list(invoices))


def user_by_nick(spark: SparkSession, root: str, nicks: Sequence[str] = DEFAULT_NICKS) -> DataFrame:
    return commerce.user_by_nick(_store(spark, root).users, list(nicks))


# -- writes ------------------------------------------------------------------

class _Written:
    """What a write finds: the tables of the store it writes to, or those of the delivery as
    far as the store has none."""

    def __init__(self, spark: SparkSession, root: str, out_root: str | None):
        self.delivery = _store(spark, root)
        self.store = TableStore(spark, out_root or scratch_path(spark, "store"))

    def table(self, name: str, derived: str | None = None) -> DataFrame:
        return (self.store.scan_table(name) if self.store.exists(name)
                else getattr(self.delivery, derived or name))

    def last_numbers(self) -> tuple[int, int]:
        """The greatest invoice number and id of the delivery's sales and the stored ones."""
        invoice, number = self.delivery.sales_extent
        if self.store.exists("sales"):
            stored = sales.max_invoice_and_id(self.store.scan_table("sales"))
            invoice, number = max(invoice, stored[0]), max(number, stored[1])
        return invoice, number


def discount_campaigns(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append the campaigns' discounts, numbered after the stored ones; refused elements go to a
    quarantine table. A delivery is applied once; its own discounts are returned."""
    now = _Written(spark, root, out_root)

    def rows() -> dict[str, DataFrame]:
        last = (now.store.scan_table("discounts").agg(F.max("id")).first()[0] or 0
                if now.store.exists("discounts") else 0)
        discounts, rejects = commerce.discount_campaigns(
            now.delivery.raw.discount_requests, now.table("editions", "edition_facts"), last + 1)
        return {"discounts": discounts, "campaign_rejects": rejects}
    return daily.append_once(now.store, root, "discounts", rows)


def campaign_rejects(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return commerce.campaign_rejects(s.raw.discount_requests, s.edition_facts)


def basket_purchases(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append the baskets' sales, numbered after all stored ones; refused items go to a quarantine
    table. A delivery is applied once; its own sales are returned."""
    now = _Written(spark, root, out_root)

    def rows() -> dict[str, DataFrame]:
        bought, rejects = commerce.basket_purchases(
            now.delivery.raw.basket_requests, now.table("users"), now.table("editions", "edition_facts"),
            *now.last_numbers())
        return {"sales": bought, "basket_item_rejects": rejects}
    return daily.append_once(now.store, root, "baskets", rows)


def basket_item_rejects(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return commerce.basket_item_rejects(s.raw.basket_requests, s.users, s.edition_facts)


def invoice_cancellations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The loaded sales without the cancelled invoices, written as a new snapshot."""
    s = _store(spark, root)
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    store.write_snapshot("sales", commerce.invoice_cancellations(s.sales, s.raw.invoice_cancels))
    return store.scan_table("sales")


def sales_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    return commerce.sales_feed_parse(_store(spark, root).raw.feed_lines)


def sales_feed_preview(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return commerce.sales_feed_preview(commerce.sales_feed_parse(s.raw.feed_lines),
                                       s.edition_facts, s.discounts)


def feed_valid_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Each valid feed sale with its list price and the first discount valid on its date."""
    s = _store(spark, root)
    return commerce.sales_feed_preview(commerce.sales_feed_parse(s.raw.feed_lines), s.edition_facts,
                                       s.discounts, respect_validity=True)


def sales_feed_pricing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append the priced feed sales, numbered after all stored ones; refused lines go to a
    quarantine table. A delivery is applied once; its own sales are returned."""
    now = _Written(spark, root, out_root)

    def rows() -> dict[str, DataFrame]:
        priced, rejects = commerce.sales_feed_pricing(
            now.delivery.raw.feed_lines, now.table("editions", "edition_facts"), now.table("users"),
            now.table("discounts"), now.last_numbers()[1])
        return {"sales": priced, "feed_line_rejects": rejects}
    return daily.append_once(now.store, root, "feed", rows)


def feed_line_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The feed lines that did not become sales, kept as a quarantine table."""
    s = _store(spark, root)
    return _stored(spark, out_root, {"feed_line_rejects": commerce.feed_line_rejects(
        s.raw.feed_lines, s.edition_facts, s.users, s.discounts)})


def sales_after_writes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The loaded sales, then the feed's and the baskets' added, then cancelled invoices
    removed; every step is published in the store, and so are all refusals."""
    s = _store(spark, root)
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    store.write_snapshot("sales", s.sales)
    feed, feed_rejects = s.feed
    store.append_tables({"sales": feed, "feed_line_rejects": feed_rejects,
                         "campaign_rejects": s.campaigns[1]})
    bought, basket_rejects = s.baskets
    store.append_tables({"sales": bought, "basket_item_rejects": basket_rejects})
    store.write_snapshot("sales", commerce.invoice_cancellations(
        store.scan_table("sales"), s.raw.invoice_cancels))
    return store.scan_table("sales")


def refresh_expenses_after_writes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The users with expenses after the day's writes, written as a new snapshot."""
    s = _store(spark, root)
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    store.write_snapshot("users", sales.refresh_user_expenses(
        s.loaded_users, sales.user_expenses(s.sales_after_writes_unnumbered)))
    return store.scan_table("users")


# -- ratings -----------------------------------------------------------------

def rating_intake(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Accept the delivery's ratings into a score store laid out by score and
    sorted by title (refusals go to a quarantine table beside it); returns
    the stored ratings."""
    return _store_ratings(_store(spark, root), out_root)


def _store_ratings(s: Bookstore, out_root: str | None = None) -> DataFrame:
    accepted, rejects = s.rating_intake
    out = out_root or scratch_path(s.spark, "scores")
    ratings.write_score_store(accepted, f"{out}/scores")
    rejects.write.mode("append").parquet(f"{out}/rating_rejects")
    return ratings.read_score_store(s.spark, f"{out}/scores")


def _scores(s: Bookstore, score_root: str | None) -> DataFrame:
    """The ratings that ``rating_intake`` stored under ``score_root``; without one, those of the
    delivery are stored first."""
    if score_root:
        return ratings.read_score_store(s.spark, f"{score_root}/scores")
    return _store_ratings(s)


def rating_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).rating_intake[1]


def score_lookup(spark: SparkSession, root: str, score: int = DEFAULT_SCORE,
                 score_root: str | None = None) -> DataFrame:
    return ratings.score_lookup(_scores(_store(spark, root), score_root), score)


def score_suggestions(spark: SparkSession, root: str, score: int = DEFAULT_SCORE,
                      score_root: str | None = None) -> DataFrame:
    s = _store(spark, root)
    return ratings.score_suggestions(_scores(s, score_root), s.relation_pairs, s.authors, s.books,
                                     score)


def rating_suggestions_all(spark: SparkSession, root: str, score_root: str | None = None) -> DataFrame:
    s = _store(spark, root)
    return ratings.rating_suggestions_all(_scores(s, score_root), s.relation_pairs, s.authors, s.books)


def best_rated_suggestions(spark: SparkSession, root: str, score_root: str | None = None) -> DataFrame:
    """For every rated title, the ten best-rated other titles of its authors."""
    s = _store(spark, root)
    return ratings.best_rated_suggestions(_scores(s, score_root), s.relation_pairs, s.books)


def title_score_matches(spark: SparkSession, root: str, title: str = DEFAULT_TITLE,
                        score_root: str | None = None) -> DataFrame:
    return ratings.title_score_matches(_scores(_store(spark, root), score_root), title)


def ratings_per_score(spark: SparkSession, root: str, score_root: str | None = None) -> DataFrame:
    return ratings.ratings_per_score(_scores(_store(spark, root), score_root))


# -- streams -----------------------------------------------------------------

def _request_files(root: str, name: str) -> str:
    """The stream source of one request table of a delivery folder."""
    return f"{root}/{name}.[p]arquet"



def _stream_folders(spark: SparkSession, out_root: str | None, name: str) -> tuple[str, str]:
    out = out_root or scratch_path(spark, name)
    return f"{out}/sink", f"{out}/checkpoint"


def rating_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the rating stream over every request file present, then return the
    accepted ratings."""
    s = _store(spark, root)
    books, editions = pin(s.books), pin(s.editions)
    sink, checkpoint = _stream_folders(spark, out_root, "rating-stream")
    start_rating_stream(spark, _request_files(root, "rating_requests"), books, editions,
                        sink, checkpoint).awaitTermination()
    return BatchSink(spark, sink).read("scores", STORE_SCHEMAS["scores"])


def sales_feed_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    s = _store(spark, root)
    editions, users, discounts = pin(s.edition_facts), pin(s.users), pin(s.discounts)
    sink, checkpoint = _stream_folders(spark, out_root, "feed-stream")
    start_feed_stream(spark, _request_files(root, "feed_lines"), editions, users, discounts,
                      s.sales_extent[1], sink, checkpoint).awaitTermination()
    return BatchSink(spark, sink).read("sales", STORE_SCHEMAS["sales"])


def basket_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    s = _store(spark, root)
    users, editions = pin(s.users), pin(s.edition_facts)
    max_invoice, max_id = s.sales_extent
    sink, checkpoint = _stream_folders(spark, out_root, "basket-stream")
    start_basket_stream(spark, _request_files(root, "basket_requests"), users, editions,
                        max_invoice, max_id, sink, checkpoint).awaitTermination()
    return BatchSink(spark, sink).read("sales", STORE_SCHEMAS["sales"])


def campaign_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    s = _store(spark, root)
    editions = pin(s.edition_facts)
    sink, checkpoint = _stream_folders(spark, out_root, "campaign-stream")
    start_campaign_stream(spark, _request_files(root, "discount_requests"), editions,
                          sink, checkpoint).awaitTermination()
    return BatchSink(spark, sink).read("discounts", STORE_SCHEMAS["discounts"])


def _run_live_store(spark: SparkSession, root: str, out_root: str | None) -> TableStore:
    """Apply all request files present to the store under ``out_root``, and settle it."""
    out = out_root or scratch_path(spark, "live-store")
    store = TableStore(spark, out)
    open_live_store(_store(spark, root), store)
    start_live_store(store, {name: _request_files(root, name) for name in LIVE_REQUESTS},
                     f"{out}/checkpoint").awaitTermination()
    settle(store)
    return store


def live_store(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The sales of one store after its streams of feed lines, purchases and cancellations."""
    return _run_live_store(spark, root, out_root).scan_table("sales", SALES_COLUMNS)


def live_expenses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The users of the same store, their expenses kept current by what each batch changed."""
    return _run_live_store(spark, root, out_root).scan_table("users")


# -- further reports -----------------------------------------------------------

DEFAULT_TOP = 10


def bestsellers_by_language(spark: SparkSession, root: str, top: int = DEFAULT_TOP) -> DataFrame:
    """The best-selling editions of every language."""
    s = _store(spark, root)
    return reports.bestsellers_by_language(s.isbn_sales, s.edition_facts, top)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Copies, invoices, buyers and revenue per month of the loaded sales."""
    return reports.monthly_sales(_store(spark, root).priced_sales)


def day_writes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the delivery into a store, then apply the day's campaigns, feed,
    baskets and cancellations to it; returns the row count of every table the
    day wrote."""
    out = out_root or scratch_path(spark, "store")
    s = _store(spark, root)
    load.load_store(s, out)
    return daily.apply_day_writes(s.raw, TableStore(spark, out))


def store_report_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the delivery, apply the day's writes, then run the standard reports on the stored
    tables for every title, author, publisher and language; the results are stored too."""
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    s = _store(spark, root)
    load.load_store(s, store.root)
    daily.apply_day_writes(s.raw, store)
    store.write_snapshot("report_rows", reports.standard_reports(StoredBookstore(store),
                                                                 DEFAULT_PATTERN))
    return store.scan_table("report_rows")


def bought_together(spark: SparkSession, root: str, top: int = DEFAULT_TOP) -> DataFrame:
    """For every edition, those most often bought on the same invoice."""
    return together.bought_together(_store(spark, root).priced_sales, top)


def user_suggestions(spark: SparkSession, root: str, top: int = DEFAULT_TOP) -> DataFrame:
    """For every registered buyer, editions that go with theirs."""
    return together.user_suggestions(_store(spark, root).priced_sales, top)


def campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """What every campaign's editions sold while it ran and just before."""
    s = _store(spark, root)
    return campaigns.results_by_day(s.raw.discount_requests, s.edition_facts, s.sales_by_day)


def user_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Spend per registered user and month."""
    return sales.user_spend_by_month(_store(spark, root).priced_sales)


def discount_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Feed sales charged with another discount than the one valid on their date."""
    s = _store(spark, root)
    return commerce.discount_date_audit(s.raw.feed_lines, s.edition_facts, s.users, s.discounts)


def author_variant_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Author names that are probably spellings of one person."""
    return names.author_variant_pairs(_store(spark, root).authors)


def author_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store each author once: names that differ only in case, accents, punctuation or word order
    become the commonest of them. The store gets the new authors and relations, and the rule
    table ``author_spellings``, which ``Bookstore`` applies to later deliveries."""
    s = Bookstore.from_folder(spark, root)
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    rules = spark.read.parquet(store.write_unpublished(
        "author_spellings", names.accepted_spellings(s.authors, s.staged_books)))
    merged = Bookstore.from_folder(spark, root, author_spellings=rules)
    store.write_tables({"author_spellings": rules, "authors": merged.authors, "relations": merged.relations})
    return names.merged_authors(store.scan_table("authors"), store.scan_table("relations"), s.authors, rules)


# -- the next price list --------------------------------------------------------

def edition_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs whose price differs between the price list and the next one."""
    s = _store(spark, root)
    return catalog.edition_price_changes(s.staged_prices,
                                         staging.stage_price_rows(s.raw.new_price_rows))


def price_list_update(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the next price list to the stored editions (those of the delivery if the store has
    none); returns the new ones with what changed. Stored sales keep their prices."""
    s = _store(spark, root)
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    if not store.exists("editions"):
        store.write_snapshot("editions", s.editions)
    before = store.scan_table("editions")
    store.write_snapshot("editions", catalog.update_editions(
        before, staging.stage_price_rows(s.raw.new_price_rows), s.staged_books, s.books_by_isbn,
        s.book_groups))
    return catalog.edition_changes(before, store.scan_table("editions"))


# -- the older per-copy store ---------------------------------------------------

def _old_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    """Editions, copies and sales as that store exported them."""
    return [spark.read.parquet(f"{root}/old_{name}_rows.parquet") for name in ("edition", "copy", "sale")]


def old_store_migration(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Carry the per-copy store's editions and sales into the current store, written under
    ``out_root``; returns the merged editions with their sales."""
    s = _store(spark, root)
    old_editions, copies, old_sales = _old_tables(spark, root)
    last_book = s.books.agg(F.max("id")).first()[0] or 0
    new = legacy.missing_editions(old_editions, s.editions, last_book + 1)
    _, last_sale = sales.max_invoice_and_id(s.sales)
    store = TableStore(spark, out_root or scratch_path(spark, "store"))
    store.write_tables({
        "books": s.books.unionByName(new.withColumnRenamed("book_id", "id").select(*s.books.columns)),
        "editions": s.editions.unionByName(new.select(*s.editions.columns)),
        "sales": s.sales.unionByName(legacy.moved_sales(old_sales, copies, last_sale + 1))})
    return legacy.edition_results(*map(store.scan_table, ("editions", "books", "sales")))


def copy_stock(spark: SparkSession, root: str) -> DataFrame:
    """Copies held, sold and left of every edition of the per-copy store."""
    return legacy.copy_stock(*_old_tables(spark, root))


def resolve_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """The per-copy store's sales with the ISBN of the copy sold."""
    _, copies, old_sales = _old_tables(spark, root)
    return legacy.resolve_product_sales(legacy.typed_sales(old_sales), copies)


def editor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Copies sold and revenue for every editor of the per-copy store."""
    editions, copies, old_sales = _old_tables(spark, root)
    return legacy.revenue_by_editor(legacy.typed_sales(old_sales), copies, editions)

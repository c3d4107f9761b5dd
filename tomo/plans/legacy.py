"""Reports over the older per-copy schema.

In that schema a sale points at a physical copy (``product_id``), a copy table maps
copies to editions, and editions carry an ``editor_name`` separate from the publisher.
Resolving each sale's ISBN through the copy table lets every report of
``tomo.plans.reports`` serve both schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.functions import parse_date, parse_price
from tomo.operators import assign_ids
from tomo.schemas import STORE_SCHEMAS

TOTAL = "decimal(22,2)"
# Languages of the older store by their code; other codes stay.
LANGUAGES = {"ES": "Español", "EN": "Inglés", "FR": "Francés", "DE": "Alemán", "IT": "Italiano",
             "CA": "Catalán", "PT": "Portugués"}


def typed_sales(sales: DataFrame) -> DataFrame:
    """The exported sales with prices and dates read as in the current store."""
    return sales.withColumn("price", parse_price("price")).withColumn("sale_date", parse_date("sale_date"))


def resolve_product_sales(sales: DataFrame, copies: DataFrame) -> DataFrame:
    """Sales with the ISBN of the copy sold. A sale whose copy is unknown stays, with a NULL
    ISBN, and is still counted as a sale."""
    return sales.join(copies.select("product_id", F.rtrim("edition_id").alias("isbn")), "product_id", "left")


def revenue_by_editor(sales: DataFrame, copies: DataFrame, editions: DataFrame) -> DataFrame:
    """Copies sold and exact revenue for every editor, spellings in capitals or with outer spaces
    taken together. Sales are summed per copy and then per ISBN before the editors come in."""
    per_copy = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    per_isbn = resolve_product_sales(per_copy, copies).groupBy("isbn").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    editors = editions.groupBy(F.rtrim("isbn").alias("isbn")).agg(
        F.min(F.upper(F.trim("editor_name"))).alias("editor_name"))
    return per_isbn.join(editors, "isbn").groupBy("editor_name").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(TOTAL).alias("revenue"))


def copy_stock(editions: DataFrame, copies: DataFrame, sales: DataFrame) -> DataFrame:
    """Per edition ``(isbn, copies, sold, in_stock, resold)``: its copies, those sold at least
    once, those left, and those sold again. Editions without copies have zeros."""
    per_copy = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("times"))
    held = copies.join(per_copy, "product_id", "left").select(
        F.rtrim("edition_id").alias("isbn"), F.lit(1).alias("copy"),
        F.coalesce("times", F.lit(0)).alias("times"))
    listed = editions.select(F.rtrim("isbn").alias("isbn"), F.lit(0).alias("copy"),
                             F.lit(0).cast("bigint").alias("times"))
    counts = held.unionByName(listed).groupBy("isbn").agg(
        F.sum("copy").alias("copies"), F.count_if(F.col("times") > 0).alias("sold"),
        F.count_if(F.col("times") > 1).alias("resold"))
    return counts.select("isbn", "copies", "sold", (F.col("copies") - F.col("sold")).alias("in_stock"),
                         "resold")


def missing_editions(old_editions: DataFrame, editions: DataFrame, first_book: int) -> DataFrame:
    """The older store's editions that ``editions`` lacks, each with a new book numbered from
    ``first_book``. Rows that share an ISBN become one edition with the least of each value."""
    language = F.col("language_iso")
    for code, name in LANGUAGES.items():
        language = F.when(F.col("language_iso") == code, name).otherwise(language)
    values = {"title": F.col("name"), "publication_date": parse_date("edition_date"), "language": language,
              "editorial_name": F.col("editorial_name"), "price": parse_price("price"), "info": F.col("info")}
    merged = old_editions.groupBy(F.rtrim("isbn").alias("isbn")).agg(
        *[F.min(value).alias(name) for name, value in values.items()])
    return assign_ids(merged.join(editions.select("isbn"), "isbn", "left_anti"), ["isbn"], "book_id", first_book)


def moved_sales(sales: DataFrame, copies: DataFrame, first_id: int) -> DataFrame:
    """The older store's sales as rows of the current one, at their own prices and without an
    invoice, which that store did not have."""
    typed = resolve_product_sales(typed_sales(sales), copies).select(
        F.lit(None).cast("bigint").alias("invoiceid"), "user_id", "isbn", "price",
        F.lit(None).cast("bigint").alias("discount_id"), "payment_method", "sale_date", "sale_id")
    return assign_ids(typed, ["sale_id"], start=first_id).drop("sale_id").to(STORE_SCHEMAS["sales"])


def edition_results(editions: DataFrame, books: DataFrame, sales: DataFrame) -> DataFrame:
    """Every edition with its book's title and date, copies sold and revenue."""
    sold = sales.groupBy("isbn").agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast(TOTAL).alias("revenue"))
    return editions.join(books.withColumnRenamed("id", "book_id"), "book_id", "left").join(
        sold, "isbn", "left").select(
        "isbn", "title", "publication_date", "editorial_name", "language", "price", "info",
        F.coalesce("units", F.lit(0)).alias("units"), "revenue")

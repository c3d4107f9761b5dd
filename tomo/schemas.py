"""Schemas of the raw inputs, the request tables and the normalised store."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The source files, every column read as text; the new price rows are the next price list.
RAW_LAYOUTS: dict[str, T.StructType] = {
    "book_rows": _text("author_name", "book_name", "format", "pages", "editorial",
                       "publication_date", "language", "isbn"),
    "price_rows": _text("isbn", "price"),
    "new_price_rows": _text("isbn", "price"),
    "user_rows": _text("uid", "nick", "name", "join_date", "ccard", "expiration"),
    "sale_rows": _text("invoiceid", "user_id", "isbn", "sale_date"),
}

# Requests and feeds, as delivered.
REQUEST_LAYOUTS: dict[str, T.StructType] = {
    "feed_lines": _struct(("file_name", S), ("line_no", L), ("line", S)),
    "rating_requests": _struct(("req_id", L), ("requested_at", T.TimestampType()),
                               ("title", S), ("score", S)),
    "discount_requests": _struct(("campaign_id", L), ("requested_at", T.TimestampType()),
                                 ("percent", S), ("start_date", S), ("end_date", S),
                                 ("isbns", T.ArrayType(S))),
    "basket_requests": _struct(("basket_id", L), ("requested_at", T.TimestampType()),
                               ("nick", S), ("isbns", T.ArrayType(S))),
    "invoice_cancels": _struct(("cancel_id", L), ("requested_at", T.TimestampType()),
                               ("invoiceid", S)),
}

# The normalised store.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "books": _struct(("id", L), ("title", S), ("publication_date", D)),
    "editions": _struct(("isbn", S), ("book_id", L), ("editorial_name", S),
                        ("language", S), ("price", MONEY), ("info", S)),
    "authors": _struct(("id", L), ("name", S)),
    "relations": _struct(("id", L), ("book_id", L), ("author_id", L)),
    "discounts": _struct(("id", L), ("isbn", S), ("discount", I), ("start_date", D),
                         ("end_date", D)),
    "users": _struct(("id", L), ("name", S), ("nick", S), ("card", S),
                     ("expenses", TOTAL)),
    "payment_methods": _struct(("id", L), ("description", S)),
    "sales": _struct(("id", L), ("invoiceid", L), ("user_id", L), ("isbn", S),
                     ("price", MONEY), ("discount_id", L), ("payment_method", L),
                     ("sale_date", D)),
    "scores": _struct(("seq", L), ("isbn", S), ("title", S), ("score", I),
                      ("book_id", L)),
}

# Column lists of the store tables, in order.
SALES_COLUMNS = [f.name for f in STORE_SCHEMAS["sales"].fields]
USERS_COLUMNS = [f.name for f in STORE_SCHEMAS["users"].fields]

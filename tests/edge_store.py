"""A hand-made delivery with every awkward case the jobs must handle.

All rows are made up for the tests. Expected values in the tests were worked
out by hand from the job descriptions.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from tomo.schemas import RAW_LAYOUTS, REQUEST_LAYOUTS

TS = dt.datetime(2019, 1, 1, 12, 0, 0)

BOOK_ROWS = [
    ("Autor", "Titulo", "Formato", "Paginas", "Editorial", "Fecha", "Idioma", "ISBN"),
    ("Tomas Ibarzabal Rey", "Alpha", "Libro de cartón", "100", "Pub A", "2001-05-01", "Español",
     "0000000001"),
    ("TOMAS IBARZABAL", "Alpha", "Turtleback", "100", "Pub B ", "2001-5-1", "Inglés",
     "000000002X"),
    ("Lucia Morvedre", "Beta", "Tapa dura", None, "Pub A", "0000-00-00", "Inglés", "0000000003"),
    ("Ana Ruiz", "Beta", "Tapa dura", None, "Pub A", "0000-00-00", "Inglés", "0000000003 "),
    ("Ana Ruiz", "Gamma", "Tapa dura", "s/n", "Pub A", "2010-01-01", "Español", "0000000004"),
    ("Ana Ruiz", "Delta", "Tapa dura", None, "Pub A", None, "Español", "0000000005"),
    (None, "Epsilon", "Rústica", None, "Pub C", "2012-02-30", "Francés", None),
    ("Ana Ruiz", "Zeta", "Tapa dura", None, "Pub C", "2015-03-03", "Francés", None),
    ("Ana Ruiz", "Epsilon", "Tapa dura", None, "Pub C", "2015-03-03", "Francés", "0000000006"),
]
PRICE_ROWS = [("ISBN", "Precio"), ("0000000001", "10,00"), ("000000002X", "20,50"),
              ("0000000003", None), ("0000000005", "5,00"), ("0000000006", "7,25"),
              ("0000000006", "7,50")]
USER_ROWS = [("uid", "nick", "name", "join_date", "ccard", "expiration"),
             ("1", "u1", "Uno", "2015-01-01 10:00:00", "1234 5678 ", "01/20"),
             ("2", "u2", "Dos", "2015-01-01 10:00:00", None, "01/20"),
             ("2", "u2", "Dos", "2015-01-01 10:00:00", None, "01/20"),
             (" 3", "u3", "Tres", "2015-01-01 10:00:00", None, "01/20"),
             ("N/A", "bad", "Bad", None, None, None)]
SALE_ROWS = [("invoiceid", "userId", "ISBN", "sDate"),
             ("1", "1", "0000000001", "2018-01-01"), ("1", "1", "000000002X", "2018-01-01"),
             ("2", "2", "0000000003", "2018-2-3"), ("3", None, "000000002X", "ayer"),
             ("4", "2", "0000000004", "2018-01-01"), ("5", "3", "0000000006 ", "2018-01-05"),
             ("F-9", "1", "0000000001", "2018-01-01"), ("6", "x", "0000000001", "2018-01-01")]
FEED_LINES = [("f1", 1, "100\t1\t000000002X\t2018-03-01\r"),
              ("f1", 2, " 101  2 0000000001 2018-03-02"),
              ("f1", 3, ""),
              ("f1", 4, "x1 1 0000000001 2018-03-02"),
              ("f1", 5, "102 9 0000000001 2018-03-02"),
              ("f1", 6, "103 1 9999999999 2018-03-02"),
              ("f1", 7, "104 1 0000000001"),
              ("f1", 8, "105 1 0000000001 2018-02-30"),
              ("f1", 9, "106\t\t1\t0000000003 2018-03-03")]
RATING_REQUESTS = [(1, TS, "Alpha", "100"), (2, TS, "Beta", " 85"), (3, TS, "Gamma", "31"),
                   (4, TS, "Alpha", "0"), (5, TS, "Nope", "50"), (6, TS, "Epsilon", "7/10"),
                   (7, TS, "Delta", "55.5")]
DISCOUNT_REQUESTS = [(10, TS, "50%", "2017-01-01", "2017-01-31",
                      ["000000002X", "nope", "000000002X"]),
                     (11, TS, "x", "mañana", "2017-1-1", ["0000000001"]),
                     (12, TS, "10", "2017-02-01", "2017-01-01", [])]
BASKET_REQUESTS = [(20, TS, "u3", ["0000000001", "0000000001"]),
                   (21, TS, "U3", ["0000000001"]),
                   (22, TS, "u1", ["nope", "000000002X"]),
                   (23, TS, "u2", [])]
INVOICE_CANCELS = [(30, TS, "1"), (31, TS, "5b"), (32, TS, "abc"), (33, TS, "1")]


def write_edge_store(spark) -> str:
    """Write the made-up delivery as Parquet tables; returns its folder."""
    root = tempfile.mkdtemp(prefix="tomo-edge-")
    tables = {
        "book_rows": (BOOK_ROWS, RAW_LAYOUTS["book_rows"]),
        "price_rows": (PRICE_ROWS, RAW_LAYOUTS["price_rows"]),
        "user_rows": (USER_ROWS, RAW_LAYOUTS["user_rows"]),
        "sale_rows": (SALE_ROWS, RAW_LAYOUTS["sale_rows"]),
        "feed_lines": (FEED_LINES, REQUEST_LAYOUTS["feed_lines"]),
        "rating_requests": (RATING_REQUESTS, REQUEST_LAYOUTS["rating_requests"]),
        "discount_requests": (DISCOUNT_REQUESTS, REQUEST_LAYOUTS["discount_requests"]),
        "basket_requests": (BASKET_REQUESTS, REQUEST_LAYOUTS["basket_requests"]),
        "invoice_cancels": (INVOICE_CANCELS, REQUEST_LAYOUTS["invoice_cancels"]),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root

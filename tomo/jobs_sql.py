"""SQL statements (DuckDB dialect) of the jobs in ``tomo.jobs``, one constant per
job and with the same default parameters. The raw tables are read as views
named ``book_rows``, ``price_rows`` and so on. The tests run these statements on
small deliveries and compare their rows with the Spark jobs' rows.

Jobs without an exact answer (the approximate distinct count, the streams, whose
ids are open) have no statement here.
"""

from __future__ import annotations

from tomo import jobs
from tomo.functions import DEFAULT_AUTHOR_RULES
from tomo.plans.store_sql import _quote as q
from tomo.plans.store_sql import price_sql, rules_sql, strict_long_sql, with_store

SALES_COLS = "id, invoiceid, user_id, isbn, price, discount_id, payment_method, sale_date"


def _list(values) -> str:
    return ", ".join(q(v) if isinstance(v, str) else str(int(v)) for v in values)


# -- staging and the catalogue ----------------------------------------------

STAGE_BOOK_ROWS_SQL = with_store("SELECT * FROM staged_books")
STAGE_PRICE_ROWS_SQL = with_store("SELECT * FROM staged_prices")
CANONICAL_AUTHOR_NAMES_SQL = f"""
SELECT raw_name, {rules_sql('raw_name', DEFAULT_AUTHOR_RULES)} AS canonical_name
FROM (SELECT DISTINCT author_name AS raw_name FROM book_rows
      WHERE author_name IS NOT NULL AND author_name <> 'Autor')"""
BUILD_AUTHORS_SQL = with_store("SELECT id, name FROM authors")
BUILD_BOOKS_SQL = with_store("SELECT id, title, publication_date FROM books")
BUILD_RELATIONS_SQL = with_store("SELECT id, book_id, author_id FROM relations")
BUILD_EDITIONS_SQL = with_store("SELECT * FROM editions")
BUILD_USERS_SQL = with_store("SELECT * FROM users")
BUILD_SALES_SQL = with_store(f"SELECT {SALES_COLS} FROM sales")
USER_ROW_REJECTS_SQL = f"""
SELECT uid, nick, name, 'bad_uid' AS reason FROM user_rows
WHERE uid <> 'uid' AND {strict_long_sql('uid')} IS NULL"""
SALE_ROW_REJECTS_SQL = f"""
SELECT invoiceid, user_id, isbn, sale_date,
       CASE WHEN {strict_long_sql('invoiceid')} IS NULL THEN 'bad_invoice' ELSE 'bad_user' END
         AS reason
FROM sale_rows
WHERE {strict_long_sql('invoiceid')} IS NULL
   OR (user_id IS NOT NULL AND {strict_long_sql('user_id')} IS NULL)"""
UNPRICED_SALE_ROWS_SQL = with_store("""
SELECT invoiceid, user_id, isbn, sale_date FROM usable_sales u
WHERE NOT EXISTS (SELECT 1 FROM staged_prices p WHERE p.isbn = u.isbn)""")
UNMATCHED_BOOK_ISBNS_SQL = with_store("""
SELECT i.isbn,
       CASE WHEN EXISTS (SELECT 1 FROM staged_prices p WHERE p.isbn = i.isbn)
            THEN 'no_book_match' ELSE 'no_price_row' END AS reason
FROM (SELECT DISTINCT isbn FROM staged_books WHERE isbn IS NOT NULL) i
WHERE NOT EXISTS (SELECT 1 FROM editions e WHERE e.isbn = i.isbn)""")
PRICE_LIST_CONFLICTS_SQL = with_store("""
SELECT isbn, count(*) AS listings, count(DISTINCT price) AS prices
FROM staged_prices GROUP BY isbn HAVING count(*) >= 2""")
DUPLICATE_TITLE_DATE_BOOKS_SQL = with_store("""
SELECT title, publication_date, count(*) AS books, min(id) AS first_book_id
FROM books WHERE publication_date IS NOT NULL
GROUP BY title, publication_date HAVING count(*) >= 2""")
AUTHOR_CATALOGUE_SQL = with_store("""
SELECT a.id AS author_id, a.name,
       count(DISTINCT r.book_id) AS books, count(e.isbn) AS editions,
       count(DISTINCT e.language) AS languages
FROM authors a
LEFT JOIN relations r ON r.author_id = a.id
LEFT JOIN editions e ON e.book_id = r.book_id
GROUP BY a.id, a.name""")
EDITIONS_BY_TITLE_SQL = with_store("""
SELECT b.title, count(e.isbn) AS num_editions, count(DISTINCT e.language) AS num_languages
FROM books b LEFT JOIN editions e ON e.book_id = b.id GROUP BY b.title""")
COAUTHOR_GROUPS_SQL = with_store("""
SELECT author_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped""",
                                 ctes="""
linked AS (
  SELECT DISTINCT r1.author_id AS a, r2.author_id AS b
  FROM relations r1 JOIN relations r2 ON r1.book_id = r2.book_id),
reach(a, b) AS (
  SELECT id, id FROM authors
  UNION
  SELECT reach.a, linked.b FROM reach JOIN linked ON linked.a = reach.b),
grouped AS (SELECT a AS author_id, min(b) AS group_id FROM reach GROUP BY a)""",
                                 recursive=True)
EDITION_LOOKUP_SQL = with_store(
    f"SELECT * FROM editions WHERE isbn IN ({_list(jobs.DEFAULT_ISBNS)})")

# -- expenses and the load ---------------------------------------------------

USER_EXPENSES_SQL = with_store("SELECT user_id, total FROM user_totals")
REFRESH_USER_EXPENSES_SQL = with_store("SELECT * FROM loaded_users")
LOAD_STORE_SQL = with_store("""
SELECT 'books' AS table_name, count(*) AS row_count FROM books
UNION ALL SELECT 'editions', count(*) FROM editions
UNION ALL SELECT 'authors', count(*) FROM authors
UNION ALL SELECT 'relations', count(*) FROM relations
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'payment_methods', 3
UNION ALL SELECT 'sales', count(*) FROM sales
UNION ALL SELECT 'discounts', 0""")

# -- reports -----------------------------------------------------------------

_AUTHOR_BOOKS = f"""
SELECT b.id FROM books b
WHERE b.id IN (SELECT r.book_id FROM relations r JOIN authors a ON a.id = r.author_id
               WHERE a.name = {q(jobs.DEFAULT_AUTHOR)})"""
AUTHOR_BOOKS_SQL = with_store(_AUTHOR_BOOKS)
TITLE_EDITIONS_SQL = with_store(f"""
SELECT count(isbn) AS num_editions, count(DISTINCT language) AS num_languages FROM editions
WHERE book_id IN (SELECT id FROM books WHERE title = {q(jobs.DEFAULT_TITLE)})""")
_AUTHOR_SALES = f"""
FROM priced_sales s JOIN editions e ON e.isbn = s.isbn
WHERE e.book_id IN ({_AUTHOR_BOOKS})"""
AUTHOR_UNITS_SOLD_SQL = with_store("SELECT count(*) AS sold_books " + _AUTHOR_SALES)
AUTHOR_REVENUE_SQL = with_store(
    "SELECT CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue " + _AUTHOR_SALES)
AUTHOR_DISCOUNTED_UNITS_SQL = with_store(f"""
SELECT count(*) AS sold_books_discount
FROM sales_with_feed s JOIN editions e ON e.isbn = s.isbn
WHERE s.discount_id IS NOT NULL AND e.book_id IN ({_AUTHOR_BOOKS})""")
PUBLISHER_REVENUE_SQL = with_store(f"""
SELECT CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue
FROM priced_sales s JOIN editions e ON e.isbn = s.isbn
WHERE e.editorial_name = {q(jobs.DEFAULT_PUBLISHER)}""")
REGISTERED_SALES_SQL = with_store("SELECT count(user_id) AS num_sales FROM priced_sales")
LANGUAGE_BUYERS_SQL = with_store(f"""
SELECT count(DISTINCT s.user_id) AS num_buyers
FROM priced_sales s JOIN editions e ON e.isbn = s.isbn
WHERE e.language = {q(jobs.DEFAULT_LANGUAGE)}""")
LANGUAGE_REVENUE_SQL = with_store(f"""
SELECT CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue
FROM priced_sales s JOIN editions e ON e.isbn = s.isbn
WHERE e.language = {q(jobs.DEFAULT_LANGUAGE)}""")
PUBLISHER_DISCOUNT_PERIODS_SQL = with_store(f"""
SELECT start_date, end_date FROM discounts
WHERE isbn IN (SELECT isbn FROM editions WHERE editorial_name = {q(jobs.DEFAULT_PUBLISHER)})""")
REVENUE_BY_PUBLISHER_SQL = with_store("""
SELECT e.editorial_name, count(*) AS units, CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue
FROM priced_sales s JOIN editions e ON e.isbn = s.isbn GROUP BY e.editorial_name""")
REVENUE_BY_AUTHOR_SQL = with_store("""
SELECT a.id AS author_id, a.name, count(*) AS units,
       CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue
FROM priced_sales s JOIN editions e ON e.isbn = s.isbn
JOIN relations r ON r.book_id = e.book_id JOIN authors a ON a.id = r.author_id
GROUP BY a.id, a.name""")
DISCOUNTED_UNITS_BY_AUTHOR_SQL = with_store("""
SELECT a.id AS author_id, a.name, count(*) AS units, count(s.discount_id) AS discounted
FROM sales_with_feed s JOIN editions e ON e.isbn = s.isbn
JOIN relations r ON r.book_id = e.book_id JOIN authors a ON a.id = r.author_id
GROUP BY a.id, a.name""")
LANGUAGE_SUMMARY_SQL = with_store("""
SELECT h.language, h.editions, coalesce(x.units, 0) AS units, coalesce(x.buyers, 0) AS buyers,
       x.revenue
FROM (SELECT language, count(*) AS editions FROM editions GROUP BY language) h
LEFT JOIN (SELECT e.language, count(*) AS units, count(DISTINCT s.user_id) AS buyers,
                  CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue
           FROM priced_sales s JOIN editions e ON e.isbn = s.isbn GROUP BY e.language) x
  ON x.language IS NOT DISTINCT FROM h.language""")
INVOICE_TOTALS_SQL = with_store("""
SELECT invoiceid, count(*) AS items, count(price) AS priced_items,
       CAST(sum(price) AS DECIMAL(22,2)) AS total
FROM priced_sales GROUP BY invoiceid""")
DISCOUNT_PERIODS_BY_PUBLISHER_SQL = with_store("""
SELECT e.editorial_name, d.start_date, d.end_date, count(*) AS discounts
FROM discounts d JOIN editions e ON e.isbn = d.isbn
GROUP BY e.editorial_name, d.start_date, d.end_date""")
INVOICE_LOOKUP_SQL = with_store(
    f"SELECT {SALES_COLS} FROM sales WHERE invoiceid IN ({_list(jobs.DEFAULT_INVOICES)})")
USER_BY_NICK_SQL = with_store(
    f"SELECT id, nick, name FROM users WHERE nick IN ({_list(jobs.DEFAULT_NICKS)})")

# -- writes ------------------------------------------------------------------

DISCOUNT_CAMPAIGNS_SQL = with_store("SELECT * FROM discounts")
CAMPAIGN_REJECTS_SQL = with_store(
    "SELECT campaign_id, position, isbn, reason FROM campaign_items WHERE reason IS NOT NULL")
_BASKET_SALES = """
SELECT CAST((SELECT mid FROM extent) + row_number() OVER (ORDER BY basket_id, position)
            AS BIGINT) AS id,
       CAST((SELECT mi FROM extent) + dense_rank() OVER (ORDER BY basket_id) AS BIGINT)
         AS invoiceid,
       user_id, isbn, price, CAST(NULL AS BIGINT) AS discount_id,
       CAST(0 AS BIGINT) AS payment_method, CAST(NULL AS DATE) AS sale_date
FROM basket_items WHERE reason IS NULL"""
BASKET_PURCHASES_SQL = with_store(
    "SELECT * FROM (WITH extent AS (SELECT max_invoice AS mi, max_id AS mid FROM sales_extent)"
    + _BASKET_SALES + ")")
BASKET_ITEM_REJECTS_SQL = with_store(
    "SELECT basket_id, position, isbn, reason FROM basket_items WHERE reason IS NOT NULL")
INVOICE_CANCELLATIONS_SQL = with_store(f"""
SELECT {SALES_COLS} FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM cancelled c WHERE c.invoiceid = s.invoiceid)""")
SALES_FEED_PARSE_SQL = with_store(
    "SELECT file_name, line_no, invoiceid, user_id, isbn, sale_date, reason FROM feed_parsed")
SALES_FEED_PREVIEW_SQL = with_store("""
SELECT file_name, line_no, invoiceid, user_id, isbn, list_price, discount_id, discount
FROM feed_checked WHERE reason IS NULL""")
SALES_FEED_PRICING_SQL = with_store(f"SELECT {SALES_COLS} FROM feed_sales")
FEED_LINE_REJECTS_SQL = with_store(
    "SELECT file_name, line_no, line, why AS reason FROM feed_checked WHERE why IS NOT NULL")
_SALES_AFTER_WRITES = f"""
SELECT * FROM (
  WITH extent AS (SELECT max(invoiceid) AS mi, max(id) AS mid FROM sales_with_feed),
  grown AS (SELECT {SALES_COLS} FROM sales_with_feed UNION ALL ({_BASKET_SALES}))
  SELECT {SALES_COLS} FROM grown g
  WHERE NOT EXISTS (SELECT 1 FROM cancelled c WHERE c.invoiceid = g.invoiceid))"""
SALES_AFTER_WRITES_SQL = with_store(_SALES_AFTER_WRITES)
REFRESH_EXPENSES_AFTER_WRITES_SQL = with_store(f"""
SELECT u.id, u.name, u.nick, u.card,
       CASE WHEN t.user_id IS NOT NULL THEN t.total ELSE u.expenses END AS expenses
FROM loaded_users u
LEFT JOIN (SELECT user_id, CAST(sum(price) AS DECIMAL(22,2)) AS total
           FROM ({_SALES_AFTER_WRITES}) GROUP BY user_id) t ON t.user_id = u.id""")

# -- ratings -----------------------------------------------------------------

RATING_INTAKE_SQL = with_store("SELECT * FROM scores")
RATING_REJECTS_SQL = with_store("""
SELECT req_id, title, score_text AS score, reason FROM rating_reasoned
WHERE reason IS NOT NULL""")
SCORE_LOOKUP_SQL = with_store(
    f"SELECT seq, book_id FROM scores WHERE score = {int(jobs.DEFAULT_SCORE)}")
_SUGGESTIONS = """
SELECT DISTINCT s.seq, a.name AS author, b.title
FROM scores s
JOIN relations r1 ON r1.book_id = s.book_id
JOIN relations r2 ON r2.author_id = r1.author_id
JOIN books b ON b.id = r2.book_id
JOIN authors a ON a.id = r1.author_id"""
SCORE_SUGGESTIONS_SQL = with_store(
    _SUGGESTIONS + f"\nWHERE s.score = {int(jobs.DEFAULT_SCORE)}")
RATING_SUGGESTIONS_ALL_SQL = with_store(_SUGGESTIONS)
TITLE_SCORE_MATCHES_SQL = with_store(f"""
SELECT r.seq, m.seq AS match_seq, r.score, m.title
FROM scores r JOIN scores m ON m.score = r.score
WHERE r.title = {q(jobs.DEFAULT_TITLE)}""")
RATINGS_PER_SCORE_SQL = with_store("""
SELECT score, count(*) AS ratings, count(DISTINCT book_id) AS books FROM scores GROUP BY score""")

# -- further reports -----------------------------------------------------------

BESTSELLERS_BY_LANGUAGE_SQL = with_store(f"""
SELECT language, CAST(rank AS INTEGER) AS rank, isbn, units, revenue FROM (
  SELECT e.language, s.isbn, count(*) AS units, CAST(sum(s.price) AS DECIMAL(22,2)) AS revenue,
         row_number() OVER (PARTITION BY e.language ORDER BY count(*) DESC, s.isbn) AS rank
  FROM priced_sales s JOIN editions e ON e.isbn = s.isbn
  GROUP BY e.language, s.isbn)
WHERE rank <= {int(jobs.DEFAULT_TOP)}""")
MONTHLY_SALES_SQL = with_store("""
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS units,
       count(DISTINCT invoiceid) AS invoices, count(DISTINCT user_id) AS buyers,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue
FROM priced_sales GROUP BY 1""")
USER_SPEND_BY_MONTH_SQL = with_store("""
SELECT user_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(price) AS DECIMAL(22,2)) AS spend
FROM priced_sales WHERE user_id IS NOT NULL GROUP BY 1, 2""")
DISCOUNT_DATE_AUDIT_SQL = with_store("""
SELECT file_name, line_no, isbn, sale_date, discount_id, price, due_discount_id,
       CASE WHEN due_discount_id IS NULL THEN list_price
            ELSE CAST(CAST(sign(due_n) * ((abs(due_n) + 50) // 100) AS DECIMAL(18,2)) * 0.01
                      AS DECIMAL(12,2)) END AS due_price
FROM (SELECT c.*, v.id AS due_discount_id,
             CASE WHEN c.discount_id IS NULL THEN c.list_price
                  ELSE CAST(CAST(sign(c.n) * ((abs(c.n) + 50) // 100) AS DECIMAL(18,2)) * 0.01
                            AS DECIMAL(12,2)) END AS price,
             CAST(round(c.list_price * 100) AS BIGINT) * (100 - v.discount) AS due_n
      FROM feed_cents c
      LEFT JOIN discounts v ON v.id = (
        SELECT min(d.id) FROM discounts d
        WHERE d.isbn = c.isbn AND c.sale_date BETWEEN d.start_date AND d.end_date)
      WHERE c.why IS NULL)
WHERE discount_id IS DISTINCT FROM due_discount_id""")
BEST_RATED_SUGGESTIONS_SQL = with_store("""
SELECT title, CAST(rank AS INTEGER) AS rank, suggestion, mean_score, ratings
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY mean_score DESC, ratings DESC,
                                   suggestion) AS rank
      FROM (SELECT DISTINCT r.title, c.title AS suggestion, c.mean_score, c.ratings
            FROM rated r JOIN relations a ON a.book_id = r.book_id
            JOIN relations b ON b.author_id = a.author_id
            JOIN books k ON k.id = b.book_id
            JOIN rated c ON c.title = k.title AND c.title <> r.title))
WHERE rank <= 10""", """
rated AS (SELECT title, min(book_id) AS book_id, avg(score) AS mean_score, count(*) AS ratings
          FROM scores GROUP BY title)""")

_NEW_PRICES = f"""
new_prices AS (
  SELECT rtrim(isbn) AS isbn, min({price_sql('price')}) AS price
  FROM new_price_rows WHERE isbn <> 'ISBN' GROUP BY 1),
old_prices AS (SELECT isbn, min(price) AS price FROM staged_prices GROUP BY isbn)"""
EDITION_PRICE_CHANGES_SQL = with_store("""
SELECT isbn, o.price AS old_price, n.price AS new_price
FROM old_prices o JOIN new_prices n USING (isbn) WHERE o.price IS DISTINCT FROM n.price""",
                                       _NEW_PRICES)
PRICE_LIST_UPDATE_SQL = with_store("""
SELECT m.isbn, m.book_id, m.editorial_name, m.language, p.price, m.info,
       CASE WHEN e.isbn IS NULL THEN 'added' WHEN e.price IS DISTINCT FROM p.price THEN 'repriced'
            ELSE 'unchanged' END AS change
FROM (SELECT s.isbn, min(b.id) AS book_id, min(s.editorial) AS editorial_name,
             min(s.language) AS language, min(s.format) AS info
      FROM staged_books s
      JOIN books b ON b.title = s.book_name AND b.publication_date = s.publication_date
      WHERE s.isbn IS NOT NULL GROUP BY s.isbn) m
JOIN merged p ON p.isbn = m.isbn
LEFT JOIN editions e ON e.isbn = m.isbn""", _NEW_PRICES + """,
merged AS (SELECT * FROM new_prices UNION ALL
           SELECT * FROM old_prices WHERE isbn NOT IN (SELECT isbn FROM new_prices))""")
COPY_STOCK_SQL = """
WITH copies AS (
  SELECT rtrim(c.edition_id) AS isbn,
         (SELECT count(*) FROM old_sale_rows s WHERE s.product_id = c.product_id) AS times
  FROM old_copy_rows c)
SELECT i.isbn, count(c.isbn) AS copies, count(*) FILTER (c.times >= 1) AS sold,
       count(c.isbn) - count(*) FILTER (c.times >= 1) AS in_stock,
       count(*) FILTER (c.times >= 2) AS resold
FROM (SELECT rtrim(isbn) AS isbn FROM old_edition_rows UNION SELECT isbn FROM copies) i
LEFT JOIN copies c ON c.isbn = i.isbn GROUP BY i.isbn"""

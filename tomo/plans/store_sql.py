"""The store written as plain SQL (DuckDB dialect) over the raw tables.

This is an independent, single-machine statement of what every job computes,
used by the tests to check the Spark plans on small inputs. ``with_store(body)``
prefixes a query with the definitions of the staged and built tables, so a
report reads ``authors``, ``books``, ``editions``, ``sales`` and so on by name.
"""

from __future__ import annotations

from tomo.functions import DEFAULT_AUTHOR_RULES, DEFAULT_FORMAT_RULES, Rule


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def rules_sql(column: str, rules: tuple[Rule, ...]) -> str:
    """First-match rename rules as one CASE expression."""
    arms = []
    for rule in rules:
        tests = [f"starts_with({column}, {_quote(p)})" for p in rule.prefixes]
        if rule.exact:
            tests.append(f"{column} IN ({', '.join(_quote(e) for e in rule.exact)})")
        arms.append(f"WHEN {' OR '.join(tests)} THEN {_quote(rule.name)}")
    return f"CASE {' '.join(arms)} ELSE {column} END"


def strict_long_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}) AS BIGINT) END")


def atoi_sql(x: str, type_name: str = "INTEGER") -> str:
    digits = f"regexp_extract({x}, '^ *([+-]?[0-9]+)', 1)"
    return f"CASE WHEN {digits} = '' THEN 0 ELSE TRY_CAST({digits} AS {type_name}) END"


def date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN TRY_CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def price_sql(x: str) -> str:
    t = f"replace({x}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END")


FEED_SPACE = "[ \t\r\n]"

STORE_CTES = f"""
staged_books AS (
  SELECT {rules_sql('author_name', DEFAULT_AUTHOR_RULES)} AS author_name,
         book_name,
         {rules_sql('format', DEFAULT_FORMAT_RULES)} AS format,
         pages, editorial,
         CASE WHEN publication_date = '0000-00-00' THEN DATE '2017-10-31'
              ELSE {date_sql('publication_date')} END AS publication_date,
         language, rtrim(isbn) AS isbn
  FROM book_rows WHERE author_name IS DISTINCT FROM 'Autor'),
staged_prices AS (
  SELECT rtrim(isbn) AS isbn, {price_sql('price')} AS price
  FROM price_rows WHERE isbn IS DISTINCT FROM 'ISBN'),
authors AS (
  SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST) AS BIGINT) AS id, name
  FROM (SELECT DISTINCT author_name AS name FROM staged_books)),
books_by_isbn AS (
  SELECT CAST(row_number() OVER (ORDER BY isbn NULLS FIRST) AS BIGINT) AS id,
         isbn, title, publication_date
  FROM (SELECT isbn, min(book_name) AS title, min(publication_date) AS publication_date
        FROM staged_books GROUP BY isbn) g
  WHERE title IS NOT NULL),
books AS (SELECT id, title, publication_date FROM books_by_isbn),
relations AS (
  SELECT CAST(row_number() OVER (ORDER BY book_id, author_id) AS BIGINT) AS id, book_id, author_id
  FROM (SELECT DISTINCT b.id AS book_id, a.id AS author_id
        FROM staged_books s
        JOIN books b ON b.title = s.book_name AND b.publication_date = s.publication_date
        JOIN authors a ON a.name = s.author_name)),
editions AS (
  SELECT m.isbn, m.book_id, m.editorial_name, m.language, p.price, m.info
  FROM (SELECT s.isbn, min(b.id) AS book_id, min(s.editorial) AS editorial_name,
               min(s.language) AS language, min(s.format) AS info
        FROM staged_books s
        JOIN books b ON b.title = s.book_name AND b.publication_date = s.publication_date
        WHERE s.isbn IS NOT NULL GROUP BY s.isbn) m
  JOIN (SELECT isbn, min(price) AS price FROM staged_prices GROUP BY isbn) p ON p.isbn = m.isbn),
users AS (
  SELECT DISTINCT {strict_long_sql('uid')} AS id, name, nick, rtrim(ccard) AS card,
         CAST(NULL AS DECIMAL(22,2)) AS expenses
  FROM user_rows
  WHERE uid <> 'uid' AND {strict_long_sql('uid')} IS NOT NULL),
usable_sales AS (
  SELECT {strict_long_sql('invoiceid')} AS invoiceid, {strict_long_sql('user_id')} AS user_id,
         rtrim(isbn) AS isbn, {date_sql('sale_date')} AS sale_date
  FROM sale_rows
  WHERE {strict_long_sql('invoiceid')} IS NOT NULL
    AND (user_id IS NULL OR {strict_long_sql('user_id')} IS NOT NULL)),
priced_sales AS (
  SELECT u.invoiceid, u.user_id, u.isbn, p.price, CAST(NULL AS BIGINT) AS discount_id,
         CAST(0 AS BIGINT) AS payment_method, u.sale_date
  FROM usable_sales u JOIN staged_prices p ON p.isbn = u.isbn),
sales AS (
  SELECT CAST(row_number() OVER (ORDER BY invoiceid NULLS FIRST, user_id NULLS FIRST,
              isbn NULLS FIRST, sale_date NULLS FIRST, price NULLS FIRST) AS BIGINT) AS id,
         invoiceid, user_id, isbn, price, discount_id, payment_method, sale_date
  FROM priced_sales),
sales_extent AS (
  SELECT coalesce(max(invoiceid), 0) AS max_invoice, count(*) AS max_id FROM priced_sales),
user_totals AS (
  SELECT user_id, CAST(sum(price) AS DECIMAL(22,2)) AS total FROM priced_sales GROUP BY user_id),
loaded_users AS (
  SELECT u.id, u.name, u.nick, u.card,
         CASE WHEN t.user_id IS NOT NULL THEN t.total ELSE u.expenses END AS expenses
  FROM users u LEFT JOIN user_totals t ON t.user_id = u.id),
campaign_items AS (
  SELECT c.campaign_id, c.position, c.isbn, c.discount, c.start_date, c.end_date,
         CASE WHEN c.start_date IS NULL OR c.end_date IS NULL THEN 'bad_date'
              WHEN e.isbn IS NULL THEN 'unknown_isbn' END AS reason
  FROM (SELECT campaign_id, {atoi_sql('percent')} AS discount,
               {date_sql('start_date')} AS start_date, {date_sql('end_date')} AS end_date,
               unnest(isbns) AS isbn,
               CAST(unnest(generate_series(1, len(isbns))) AS INTEGER) AS position
        FROM discount_requests) c
  LEFT JOIN (SELECT DISTINCT isbn FROM editions) e ON e.isbn = c.isbn),
discounts AS (
  SELECT CAST(row_number() OVER (ORDER BY campaign_id, position) AS BIGINT) AS id,
         isbn, discount, start_date, end_date
  FROM campaign_items WHERE reason IS NULL),
feed_split AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^{FEED_SPACE}+|{FEED_SPACE}+$', '', 'g') AS t,
         regexp_split_to_array(regexp_replace(line, '^{FEED_SPACE}+|{FEED_SPACE}+$', '', 'g'),
                               '{FEED_SPACE}+') AS f
  FROM feed_lines),
feed_reasoned AS (
  SELECT *, CASE WHEN t = '' THEN 'empty'
                 WHEN len(f) <> 4 THEN 'fields'
                 WHEN {strict_long_sql('f[1]')} IS NULL OR {strict_long_sql('f[2]')} IS NULL
                   THEN 'bad_number'
                 WHEN {date_sql('f[4]')} IS NULL THEN 'bad_date' END AS reason
  FROM feed_split),
feed_parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN reason IS NULL THEN {strict_long_sql('f[1]')} END AS invoiceid,
         CASE WHEN reason IS NULL THEN {strict_long_sql('f[2]')} END AS user_id,
         CASE WHEN reason IS NULL THEN f[3] END AS isbn,
         CASE WHEN reason IS NULL THEN {date_sql('f[4]')} END AS sale_date,
         reason
  FROM feed_reasoned),
first_discounts AS (
  SELECT isbn, min(id) AS discount_id, arg_min(discount, id) AS discount
  FROM discounts WHERE isbn IS NOT NULL GROUP BY isbn),
feed_checked AS (
  SELECT p.*, e.price AS list_price, e.isbn IS NOT NULL AS known, d.discount_id, d.discount,
         coalesce(p.reason,
                  CASE WHEN e.isbn IS NULL THEN 'unknown_isbn'
                       WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.user_id)
                         THEN 'unknown_user' END) AS why
  FROM feed_parsed p
  LEFT JOIN editions e ON e.isbn = p.isbn
  LEFT JOIN first_discounts d ON d.isbn = p.isbn),
feed_cents AS (
  SELECT *, CAST(round(list_price * 100) AS BIGINT) * (100 - discount) AS n FROM feed_checked),
feed_sales AS (
  SELECT CAST((SELECT max_id FROM sales_extent)
              + row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS id,
         invoiceid, user_id, isbn,
         CASE WHEN discount_id IS NULL THEN list_price
              ELSE CAST(CAST(sign(n) * ((abs(n) + 50) // 100) AS DECIMAL(18,2)) * 0.01
                        AS DECIMAL(12,2)) END AS price,
         discount_id, CAST(0 AS BIGINT) AS payment_method, sale_date
  FROM feed_cents WHERE why IS NULL),
sales_with_feed AS (
  SELECT * FROM sales UNION ALL SELECT * FROM feed_sales),
basket_items AS (
  SELECT i.basket_id, i.position, i.isbn, b.user_id, e.price,
         CASE WHEN b.user_id IS NULL THEN 'unknown_nick'
              WHEN e.isbn IS NULL THEN 'unknown_isbn' END AS reason
  FROM (SELECT basket_id, nick, unnest(isbns) AS isbn,
               CAST(unnest(generate_series(1, len(isbns))) AS INTEGER) AS position
        FROM basket_requests) i
  LEFT JOIN (SELECT nick, min(id) AS user_id FROM users WHERE nick IS NOT NULL GROUP BY nick) b
    ON b.nick = i.nick
  LEFT JOIN editions e ON e.isbn = i.isbn),
cancelled AS (
  SELECT DISTINCT {atoi_sql('invoiceid', 'BIGINT')} AS invoiceid FROM invoice_cancels),
first_books AS (SELECT title, min(id) AS book_id FROM books GROUP BY title),
first_editions AS (SELECT book_id, min(isbn) AS isbn FROM editions GROUP BY book_id),
rating_resolved AS (
  SELECT r.req_id, r.title, r.score AS score_text, {atoi_sql('r.score')} AS score_value,
         fb.book_id, fe.isbn
  FROM rating_requests r
  LEFT JOIN first_books fb ON fb.title = r.title
  LEFT JOIN first_editions fe ON fe.book_id = fb.book_id),
rating_reasoned AS (
  SELECT *, CASE WHEN NOT coalesce(score_value BETWEEN 1 AND 100, false) THEN 'bad_score'
                 WHEN book_id IS NULL THEN 'unknown_title'
                 WHEN isbn IS NULL THEN 'no_edition' END AS reason
  FROM rating_resolved),
scores AS (
  SELECT req_id AS seq, isbn, title, CAST(score_value AS INTEGER) AS score, book_id
  FROM rating_reasoned WHERE reason IS NULL)
"""


def with_store(body: str, ctes: str = "", recursive: bool = False) -> str:
    """``body`` preceded by the store's table definitions and any extra
    ``ctes`` (which may be recursive)."""
    head = "WITH RECURSIVE " if recursive else "WITH "
    extra = ",\n" + ctes.strip() if ctes else ""
    return head + STORE_CTES.strip() + extra + "\n" + body.strip()

"""DuckDB reference queries for the curated tables and reports."""

from lakeladder.queries.sql_parts import (
    BOOKS,
    BOOK_CHANGES,
    COUNTRIES,
    CUSTOMERS,
    EXPORTED_BOOKS,
    EXPORTED_CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    QUOTES,
    RAW_ORDERS,
    TOWNS,
    iso_time,
    unnest_order_lines,
    null_if_blank,
    trim,
    trim_columns,
)

_CUSTOMER_CODES = f"""(
    SELECT customer_id, min({null_if_blank("iso_code")}) AS iso_code
    FROM shop_customers GROUP BY customer_id)"""

CUSTOMERS_LATEST = f"""
SELECT c.customer_id::BIGINT AS customer_id, email, city, updated, iso_code,
    count(*) OVER (PARTITION BY c.customer_id) AS row_count
FROM {CUSTOMERS} c WHERE c.customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.customer_id
    ORDER BY updated DESC NULLS LAST, email DESC NULLS LAST, iso_code DESC NULLS LAST,
        profile DESC NULLS LAST) = 1
"""

CUSTOMERS_UPSERT = f"""
WITH standing AS (
    SELECT * REPLACE (customer_id::VARCHAR AS customer_id) FROM ({CUSTOMERS_LATEST})
), sent AS (
    FROM (SELECT {trim_columns("customer_id", "email")}, {iso_time("updated")} AS updated
        FROM {EXPORTED_CUSTOMERS})
    WHERE customer_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated DESC NULLS LAST, email DESC NULLS LAST) = 1
), taken AS (
    SELECT sent.*, iso_code,
        CASE WHEN standing.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM sent LEFT JOIN standing ON sent.customer_id = standing.customer_id
    WHERE standing.customer_id IS NULL OR sent.updated > coalesce(standing.updated, '-infinity')
)
FROM taken
UNION ALL
SELECT customer_id, email, updated, iso_code, 'kept'
FROM standing ANTI JOIN taken USING (customer_id)
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    FROM (SELECT DISTINCT customer_id, lower({trim("email")}) AS address FROM shop_customers
        WHERE customer_id IS NOT NULL AND contains(email, '@'))
    QUALIFY count(*) OVER (PARTITION BY address) <= 10
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM uses a JOIN uses b USING (address)
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM shop_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reached JOIN links ON other = here
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

BOOK_EXPORT_DIFF = f"""
WITH sides AS (
    SELECT {null_if_blank("book_id")} AS book_id, price, true AS standing FROM shop_books
    UNION ALL SELECT {null_if_blank("book_id")}, price, false FROM {EXPORTED_BOOKS}
), prices AS (
    SELECT book_id,
        CASE WHEN bool_and(standing) THEN 'removed' WHEN bool_or(standing) THEN 'repriced'
            ELSE 'added' END AS difference,
        max(price) FILTER (standing) AS old_price, max(price) FILTER (NOT standing) AS new_price
    FROM sides WHERE book_id IS NOT NULL GROUP BY book_id
)
FROM prices WHERE difference != 'repriced' OR old_price IS DISTINCT FROM new_price
"""

BOOK_HISTORY = f"""
SELECT change_id, book_id, title, category, price, changed_at AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *,
        lead(changed_at) OVER (PARTITION BY book_id ORDER BY changed_at, change_id) AS valid_to
    FROM {BOOK_CHANGES})
WHERE change_type != 'delete'
"""

COUNTRY_DIMENSION = f"""
WITH countries AS (
    SELECT lower(country) AS country_key,
        last(continent ORDER BY delivery_no, row_id) FILTER (continent != '') AS continent,
        last(country_code ORDER BY delivery_no, row_id) FILTER (country_code != '') AS country_code
    FROM {COUNTRIES} WHERE country != '' GROUP BY country_key
), quotes AS (
    SELECT lower(country) AS country_key, currency, value FROM {QUOTES} WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_key ORDER BY delivery_no DESC, row_id DESC) = 1
), towns AS (
    SELECT lower(country) AS country_key, count(DISTINCT lower(town)) AS town_count
    FROM {TOWNS} WHERE town != '' GROUP BY country_key
)
SELECT country_key, continent, country_code, currency, value, coalesce(town_count, 0) AS town_count
FROM countries LEFT JOIN quotes USING (country_key) LEFT JOIN towns USING (country_key)
"""

ORDER_LINES_ENRICHED = f"""
WITH catalogue AS (
    FROM {BOOKS}
    QUALIFY row_number() OVER (
        PARTITION BY book_id
        ORDER BY price DESC NULLS LAST, title DESC NULLS LAST, category DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, line_no::INTEGER AS line_no, book_id, copies AS quantity, subtotal,
    title, category, iso_code
FROM {ORDER_LINES} LEFT JOIN catalogue USING (book_id) LEFT JOIN {_CUSTOMER_CODES} USING (customer_id)
"""

ORDER_LINES_PRICE_AS_OF = f"""
WITH periods AS (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (
        PARTITION BY book_id ORDER BY changed_at, change_id) AS replaced_at
    FROM {BOOK_CHANGES}
)
SELECT order_id, order_timestamp, l.book_id, subtotal, change_id,
    CASE WHEN change_type != 'delete' THEN price END AS list_price
FROM {ORDER_LINES} l LEFT JOIN periods p
    ON l.book_id = p.book_id AND order_timestamp >= changed_at AND order_timestamp < replaced_at
"""

ORDERS_CUSTOMER_AS_OF = f"""
WITH periods AS (
    SELECT *, lead(updated, 1, 'infinity') OVER (
        PARTITION BY customer_id
        ORDER BY updated, email NULLS FIRST, iso_code NULLS FIRST) AS replaced_at
    FROM {CUSTOMERS} WHERE updated IS NOT NULL
)
SELECT order_id, order_timestamp, o.customer_id, total, updated, email, iso_code
FROM {ORDERS} o LEFT JOIN periods p
    ON o.customer_id = p.customer_id
    AND order_timestamp >= updated AND order_timestamp < replaced_at
"""

SALES_BY_COUNTRY_CATEGORY = f"""
WITH categories AS (
    SELECT book_id, min(lower(nullif(category, ''))) AS category FROM {BOOKS} GROUP BY book_id
)
SELECT iso_code, category, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(subtotal) FILTER (isfinite(subtotal)), 0) AS revenue
FROM {unnest_order_lines("(SELECT DISTINCT order_id, customer_id, books FROM book_orders)")}
LEFT JOIN categories USING (book_id) LEFT JOIN {_CUSTOMER_CODES} USING (customer_id)
GROUP BY iso_code, category
"""

PRICE_PERIOD_SALES = f"""
WITH placed AS (
    SELECT order_timestamp, list_transform(books, lambda line: {trim("line.book_id")}) AS bought
    FROM {RAW_ORDERS}
)
SELECT change_id, book_id, price, valid_from, valid_to, count(order_timestamp) AS all_orders,
    count(*) FILTER (list_contains(bought, book_id)) AS orders_with_book
FROM ({BOOK_HISTORY})
LEFT JOIN placed
    ON order_timestamp >= valid_from AND order_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""

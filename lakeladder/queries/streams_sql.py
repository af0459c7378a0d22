"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from lakeladder.queries.sql_parts import (
    BOOK_CHANGES,
    CUSTOMERS,
    FILLED_TOWNS,
    HAS_CONTENT,
    ORDERS,
    RAW_ORDERS,
    field,
    iso_time,
    json_number,
    json_object,
    null_if_blank,
    trim,
)

STREAM_ORDER_FEED = f"""
SELECT line_id,
    CASE WHEN line IS NULL THEN 'malformed' WHEN order_id IS NULL THEN 'no_id'
        WHEN order_timestamp IS NULL THEN 'bad_time'
        WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' ELSE 'ok' END AS status,
    order_id, order_timestamp, customer_id, quantity, total, line_count
FROM (
    SELECT line_id, line,
        {json_number("line", "order_id", "BIGINT")} AS order_id,
        {iso_time(field("line", "order_timestamp"))} AS order_timestamp,
        {json_number("line", "customer_id", "BIGINT")} AS customer_id,
        {json_number("line", "quantity", "INTEGER")} AS quantity,
        {json_number("line", "total", "DOUBLE")} AS total,
        CASE WHEN json_type(line, '$.books') = 'ARRAY'
            THEN json_array_length(line, '$.books')::INTEGER END AS line_count
    FROM (SELECT line_id, {json_object("raw_line")} AS line FROM order_feed WHERE {HAS_CONTENT}))
"""

STREAM_ENRICH_ORDERS = f"""
SELECT order_id, order_timestamp, delivery_no, customer_id, total, email, city, iso_code
FROM {ORDERS} JOIN {CUSTOMERS} USING (customer_id)
"""

STREAM_DEDUP_TOWNS = f"SELECT DISTINCT country, town, cod_town FROM {FILLED_TOWNS}"

STREAM_ORDERS_UPSERT = f"""
SELECT * EXCLUDE (books), min(delivery_no) OVER versions AS first_delivery,
    count(*) OVER versions AS times_sent
FROM {RAW_ORDERS} WHERE order_id IS NOT NULL
WINDOW versions AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY delivery_no DESC, order_timestamp DESC NULLS LAST, total DESC NULLS LAST,
        quantity DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
"""

STREAM_BOOK_CHANGES_MERGE = f"""
WITH deciding AS (
    FROM {BOOK_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1
), standing AS (
    FROM (SELECT * REPLACE ({null_if_blank("book_id")} AS book_id) FROM shop_books)
    WHERE book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY book_id
        ORDER BY price DESC NULLS LAST, title DESC NULLS LAST, author DESC NULLS LAST,
            category DESC NULLS LAST) = 1
)
SELECT book_id, title, author, category, price, change_id
FROM deciding WHERE change_type != 'delete'
UNION ALL
SELECT book_id, title, author, category, price, NULL
FROM standing ANTI JOIN deciding USING (book_id)
"""

STREAM_DAILY_SALES = f"""
SELECT order_timestamp::DATE AS order_date, count(*) AS row_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
    coalesce(sum(total), 0)::BIGINT AS total_sum, max(delivery_no) AS last_delivery
FROM {ORDERS} WHERE order_timestamp IS NOT NULL GROUP BY order_date
"""

STREAM_LATE_ORDERS = f"""
WITH progress AS (
    SELECT delivery_no, max(max(order_timestamp)) OVER (
        ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until
    FROM {RAW_ORDERS} GROUP BY delivery_no
)
SELECT order_id, order_timestamp, delivery_no, seen_until
FROM {RAW_ORDERS} JOIN progress USING (delivery_no)
WHERE order_timestamp < seen_until - INTERVAL 24 HOUR
"""

FEEDS_TO_CATEGORY_SALES = f"""
WITH sent AS (
    SELECT {json_number("line", "order_id", "BIGINT")} AS order_id, line
    FROM (SELECT line_id, {json_object("raw_line")} AS line FROM order_feed)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) = 1
), sales AS (
    SELECT order_id, {null_if_blank(field("sale", "book_id"))} AS book_id,
        {json_number("sale", "subtotal", "DOUBLE")} AS subtotal
    FROM (SELECT order_id, unnest(json_extract(line, '$.books[*]')) AS sale FROM sent)
    WHERE json_type(sale) = 'OBJECT'
), refiled AS (
    SELECT book_id, CASE WHEN change_type != 'delete' THEN {trim("category")} END AS category
    FROM {BOOK_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1
), standing AS (
    SELECT {trim("book_id")} AS book_id, min({null_if_blank("category")}) FROM shop_books GROUP BY 1
)
SELECT category, count(*) AS sale_count, count(DISTINCT order_id) AS order_count,
    coalesce(fsum(subtotal), 0) AS revenue
FROM sales
LEFT JOIN (FROM refiled UNION ALL FROM standing ANTI JOIN refiled USING (book_id)) USING (book_id)
GROUP BY category
"""

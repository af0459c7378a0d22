"""DuckDB SQL for the expected output of the enrichment jobs."""

from lakeladder.queries.sql_parts import (
    BOOKS,
    COUNTRIES,
    CUSTOMERS,
    EXPORTED_CUSTOMERS,
    FILLED_COUNTRIES,
    ORDER_LINES,
    ORDERS,
    TOWNS,
    trim,
    trim_columns,
    union_all,
)

ENRICH_CUSTOMERS_COUNTRY = f"""
SELECT c.customer_id, c.email, c.city, c.iso_code,
    k.row_id, k.country, k.citizens, k.continent, k.oceans, k.country_code
FROM {CUSTOMERS} c JOIN {FILLED_COUNTRIES} k ON c.iso_code = k.country_code
"""

ENRICH_ORDERS_CUSTOMERS = f"""
SELECT o.order_id, o.order_timestamp, o.customer_id, o.quantity, o.total,
    len(o.books)::INTEGER AS line_count, c.customer_id AS customer_id_customers,
    c.email, c.first_name, c.last_name, c.city, c.updated, c.iso_code
FROM {ORDERS} o JOIN {CUSTOMERS} c ON o.customer_id = c.customer_id
"""

SILVER_ENRICH_ALL = union_all(
    f"""SELECT '{table}' AS table_name, iso_code,
        count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
    FROM ({query}) GROUP BY iso_code"""
    for table, query in [
        ("customers_silver", ENRICH_CUSTOMERS_COUNTRY),
        ("orders_cust_silver", ENRICH_ORDERS_CUSTOMERS),
    ]
)

ENRICH_LEFT_ORDERS = f"""
SELECT o.order_id, o.customer_id, o.total,
    c.customer_id AS customer_id_customers, c.email, c.iso_code
FROM {ORDERS} o LEFT JOIN {CUSTOMERS} c ON o.customer_id = c.customer_id
"""

ENRICH_ANTI_ORPHAN_ORDERS = f"""
SELECT order_id, order_timestamp, customer_id, total, delivery_no
FROM {ORDERS} o ANTI JOIN {CUSTOMERS} c USING (customer_id)
"""

ENRICH_SEMI_BUYERS = f"""
SELECT customer_id, email, iso_code FROM {CUSTOMERS} c SEMI JOIN {ORDERS} o USING (customer_id)
"""

ENRICH_RIGHT_BOOKS = f"""
SELECT l.order_id, l.book_id, l.subtotal, b.book_id AS book_id_catalogue, b.title, b.category
FROM {ORDER_LINES} l RIGHT JOIN {BOOKS} b ON l.book_id = b.book_id
"""

ENRICH_FULL_TOWNS = f"""
SELECT t.row_id, t.town, t.cod_town, a.town AS town_lookup, a.airport_code
FROM {TOWNS} t
FULL JOIN (SELECT {trim_columns("town", "airport_code")} FROM town_codes) a
    ON lower(nullif(t.town, '')) = lower(a.town)
"""

ENRICH_CROSS_BOOK_MARKETS = f"""
SELECT book_id, title,
    unnest((SELECT list(DISTINCT lower(continent)) FROM {COUNTRIES} WHERE continent != ''))
        AS market
FROM {BOOKS}
"""

ENRICH_TIME_CONDITION = f"""
SELECT o.order_id, o.order_timestamp, o.customer_id, c.email, c.updated
FROM {ORDERS} o JOIN {CUSTOMERS} c ON o.customer_id = c.customer_id
WHERE o.order_timestamp >= c.updated AND o.order_timestamp < c.updated + INTERVAL 720 HOUR
"""

ENRICH_TOTAL_BANDS = f"""
SELECT order_id, total, band, band_from
FROM {ORDERS} LEFT JOIN (
    VALUES ('small', 0, 20), ('medium', 20, 100), ('large', 100, 1000), ('bulk', 1000, 1000000)
) AS bands(band, band_from, band_to) ON total >= band_from AND total < band_to
"""

ENRICH_COMPOSITE_KEY = f"""
SELECT c.customer_id, c.country AS address_country, c.city, t.row_id, t.country, t.town, t.cod_town
FROM {CUSTOMERS} c LEFT JOIN {TOWNS} t ON c.country = t.country AND c.city = t.town
"""

ENRICH_EITHER_KEY = f"""
WITH sides AS (
    SELECT customer_id AS id, lower(email) AS address, iso_code, true AS standing FROM {CUSTOMERS}
    UNION ALL
    SELECT {trim("customer_id")}, lower({trim("email")}), NULL, false
    FROM {EXPORTED_CUSTOMERS} WHERE corrupt_record IS NULL
), prepared AS (
    SELECT *, CASE WHEN contains(address, '@')
        AND count(DISTINCT id) FILTER (standing) OVER (PARTITION BY address) <= 10
        THEN address END AS email
    FROM sides
)
SELECT a.id AS customer_id, a.email, b.id AS customer_id_standing, b.email AS email_standing,
    b.iso_code
FROM (FROM prepared WHERE NOT standing) a
LEFT JOIN (FROM prepared WHERE standing) b ON a.id = b.id OR a.email = b.email
"""

ENRICH_CHAIN_ORDERS_COUNTRY = f"""
SELECT o.order_id, o.delivery_no, o.customer_id, c.customer_id AS customer_id_customers, c.iso_code,
    k.row_id, k.delivery_no AS delivery_no_country, k.country, k.continent
FROM {ORDERS} o
JOIN {CUSTOMERS} c ON o.customer_id = c.customer_id
LEFT JOIN {COUNTRIES} k ON c.iso_code = k.country_code
"""

ENRICH_SAME_TABLE_TWICE = f"""
SELECT c.customer_id, c.iso_code, c.country AS address_country,
    market.row_id, market.country, market.continent,
    home.row_id AS row_id_home, home.country AS country_home, home.continent AS continent_home
FROM {CUSTOMERS} c
LEFT JOIN {COUNTRIES} market ON c.iso_code = market.country_code
LEFT JOIN {COUNTRIES} home ON c.country = home.country
"""

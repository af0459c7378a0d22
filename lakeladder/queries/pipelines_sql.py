"""DuckDB SQL for the expected output of the end-to-end pipelines."""

from lakeladder.queries.sql_parts import (
    EXPORTED_CUSTOMERS,
    ORDERS,
    field,
    iso_time,
    json_number,
    json_object,
    trim,
    trim_columns,
    whole,
)

ENRICHED_ORDERS_WITHOUT_CODES = f"""
SELECT order_id, order_timestamp, o.customer_id, quantity, total,
    o.customer_id AS customer_id_customers, {trim_columns("email")},
    {field("profile", "last_name")} AS last_name, {field("profile", "address.city")} AS city,
    {iso_time("updated")} AS updated
FROM {ORDERS} o JOIN {EXPORTED_CUSTOMERS} c ON o.customer_id = {trim("c.customer_id")}
"""

ONBOARD_NEW_SOURCE = f"""
SELECT event_id, ts, user_id, {trim_columns("event_type")}, {whole("value")} AS value,
    {json_number(json_object("props"), "k", "INTEGER")} AS k, c_name, n_name
FROM events
LEFT JOIN customer ON user_id = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
"""

COMPARE_ENVIRONMENTS = f"""
WITH customers AS (
    SELECT env, customer_id::VARCHAR AS customer_id,
        CASE env WHEN 'prod' THEN {trim("email")} ELSE email END AS email
    FROM shop_customers, unnest(['prod', 'dev']) AS environments(env)
), placed AS (
    SELECT env, order_id, customer_id::VARCHAR AS customer_id,
        CASE env WHEN 'prod' THEN {whole("total")} ELSE try_cast(trunc(total) AS BIGINT) END
            AS total
    FROM book_orders, unnest(['prod', 'dev']) AS environments(env)
)
SELECT table_name, order_id, customer_id, total, email,
    count(*) FILTER (env = 'prod') AS prod_count, count(*) FILTER (env = 'dev') AS dev_count
FROM (
    SELECT 'customers' AS table_name, * FROM customers
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, * FROM placed
    UNION ALL BY NAME
    SELECT 'enriched' AS table_name, placed.*, email
    FROM placed LEFT JOIN customers USING (env, customer_id)
    WHERE placed.env = 'dev' OR customers.env IS NOT NULL)
GROUP BY ALL HAVING prod_count != dev_count
"""

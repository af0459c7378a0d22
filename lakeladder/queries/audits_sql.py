"""DuckDB reference queries for the audit reports. Approximate metrics are computed exactly here."""

from lakeladder.queries.sql_parts import (
    ORDER_LINES,
    field,
    integer,
    iso_time,
    json_object,
    null_if_blank,
    trim,
    union_all,
    whole,
)

_JOINS = [
    ("orders_customers", "book_orders", "customer_id", "shop_customers", "customer_id"),
    (
        "customers_country",
        "shop_customers",
        trim("iso_code"),
        "landing_country",
        trim("country_code"),
    ),
    (
        "towns_currency",
        "landing_towns",
        trim("country"),
        "landing_currency",
        trim("country"),
    ),
]


def _with_match_count(left: str, left_key: str, right: str, right_key: str) -> str:
    return f"""(
        SELECT coalesce(partners, 0) AS match_count FROM {left}
        LEFT JOIN (SELECT {right_key} AS wanted, count(*) AS partners FROM {right} GROUP BY wanted)
            ON wanted = {left_key})"""


ENRICHMENT_ROW_AUDIT = union_all(
    f"""SELECT '{name}' AS rule_name, match_count, count(*) AS source_rows,
        sum(match_count)::BIGINT AS output_rows
    FROM {_with_match_count(*join_spec)} GROUP BY match_count"""
    for name, *join_spec in _JOINS[:2]
)

APPROX_JOIN_SIZE = union_all(f"""SELECT '{name}' AS rule_name, count(*) AS left_rows,
        (SELECT count(*) FROM {join_spec[2]}) AS right_rows,
        coalesce(sum(match_count), 0)::BIGINT AS estimated_rows
    FROM {_with_match_count(*join_spec)}""" for name, *join_spec in _JOINS)

JOIN_KEY_COUNTS = union_all(
    f"""SELECT '{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS occurrences,
        sum(count(*)) OVER () AS total
    FROM {relation} WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, relation in [("customer_id", "book_orders"), ("book_id", ORDER_LINES)]
)

DUPLICATE_KEY_AUDIT = union_all(
    f"""SELECT '{name}' AS table_name, {null_if_blank(f"{key}::VARCHAR")} AS key_value,
        count(*) AS row_count, count(DISTINCT row({value_columns})) AS version_count
    FROM {table} GROUP BY key_value HAVING key_value IS NOT NULL AND count(*) > 1"""
    for name, table, key, value_columns in [
        (
            "orders",
            "book_orders",
            "order_id",
            "order_timestamp, customer_id, quantity, total, books",
        ),
        (
            "customers",
            "shop_customers",
            "customer_id",
            "email, profile, updated, iso_code",
        ),
        ("books", "shop_books", "book_id", "title, author, category, price"),
        (
            "country",
            "landing_country",
            "country_code",
            "country, citizens, continent, oceans",
        ),
    ]
)

ORDER_TOTAL_RECONCILIATION = f"""
SELECT *, coalesce(quantity = line_quantity, false) AS quantity_ok,
    coalesce(isfinite(total) AND abs(total - line_total) <= 0.005, false) AS total_ok
FROM (
    SELECT order_id, delivery_no, quantity,
        coalesce(list_sum([{whole("b.quantity")} FOR b IN books]), 0)::BIGINT AS line_quantity,
        total,
        coalesce(list_sum([b.subtotal FOR b IN books IF isfinite(b.subtotal)]), 0) AS line_total
    FROM book_orders)
WHERE NOT (quantity_ok AND total_ok)
"""

_TEXT_COUNTS = union_all(
    rf"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(content) AS value_count,
        count({integer("content")}) FILTER (NOT regexp_matches(content, '\s')) AS int_count,
        count(*) FILTER (regexp_full_match(content, '[+-]?\d+(\.\d+)?')) AS double_count,
        count(*) FILTER (regexp_matches(content, '^\d{{4}}-\d\d-\d\d')) AS time_count
    FROM (SELECT {null_if_blank(column)} AS content FROM {table})"""
    for table, columns in [
        ("landing_country", "country citizens continent oceans country_code"),
        ("landing_currency", "country currency value"),
        ("landing_towns", "country town cod_town province"),
        ("shop_customers", "email profile updated iso_code"),
    ]
    for column in columns.split()
)

SUGGEST_CAST_RULES = f"""
SELECT *, CASE WHEN value_count = 0 THEN 'string'
    WHEN int_count >= 0.95 * value_count THEN 'int'
    WHEN double_count >= 0.95 * value_count THEN 'double'
    WHEN time_count >= 0.95 * value_count THEN 'timestamp' ELSE 'string' END AS cast_type
FROM ({_TEXT_COUNTS})
"""

_BOOKS_ORDERED = f"(SELECT book_id, copies AS quantity FROM {ORDER_LINES})"

_DISTINCT_VALUES = union_all(
    f"""SELECT DISTINCT split_part('{name}', '.', 1) AS owner, '{name}.{column}' AS place,
        {null_if_blank(f"{column}::VARCHAR")} AS content
    FROM {table} WHERE content IS NOT NULL"""
    for name, table, columns in [
        (
            "country",
            "landing_country",
            "country citizens continent oceans country_code",
        ),
        ("currency", "landing_currency", "country currency value"),
        ("towns", "landing_towns", "country town cod_town province"),
        ("books", "shop_books", "book_id title author category"),
        ("customers", "shop_customers", "customer_id email profile updated iso_code"),
        ("orders", "book_orders", "order_id customer_id quantity"),
        ("orders.books[]", _BOOKS_ORDERED, "book_id quantity"),
    ]
    for column in columns.split()
)

SUGGEST_JOIN_KEYS = f"""
WITH cells AS (SELECT *, count(*) OVER (PARTITION BY place) AS own FROM ({_DISTINCT_VALUES}))
SELECT a.place AS left_column, b.place AS right_column, a.own AS left_values,
    b.own AS right_values, count(*) AS shared_values
FROM cells a JOIN cells b ON a.content = b.content AND a.owner < b.owner
GROUP BY ALL HAVING count(*) * 100 >= 30 * least(left_values, right_values)
"""

COLUMN_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}"""
    for table, columns in [
        (
            "book_orders",
            "order_id order_timestamp customer_id quantity total delivery_no",
        ),
        ("shop_customers", "customer_id email profile updated iso_code"),
        ("shop_books", "book_id title author category price"),
        ("landing_towns", "row_id delivery_no country town cod_town province"),
    ]
    for column in columns.split()
)

# Columns with a conform rule, their conversion, and whether its output is comparable to its input.
_RULED_COLUMNS = [
    (
        "country",
        "landing_country",
        "country citizens continent oceans country_code",
        trim,
        True,
    ),
    ("currency", "landing_currency", "country currency", trim, True),
    ("currency", "landing_currency", "value", integer, False),
    ("towns", "landing_towns", "country town cod_town", trim, True),
    ("books", "shop_books", "book_id title author category", trim, True),
    ("books", "shop_books", "price", str, False),
    ("customers", "shop_customers", "customer_id", str, False),
    ("customers", "shop_customers", "email iso_code", trim, True),
    ("customers", "shop_customers", "profile", json_object, False),
    ("customers", "shop_customers", "updated", iso_time, False),
    ("orders", "book_orders", "order_id order_timestamp customer_id books", str, False),
    ("orders", "book_orders", "quantity total", whole, True),
]

_LOST_INSIDE = {
    "books": f"SELECT count(quantity) FROM {_BOOKS_ORDERED} WHERE {whole('quantity')} IS NULL",
    "profile": f"""
        SELECT count({null_if_blank(field("profile", "address"))}) FROM shop_customers
        WHERE json_type({json_object("profile")}, '$.address') != 'OBJECT'""",
}

CONFORM_DRY_RUN = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count({null_if_blank(f"{column}::VARCHAR")}) FILTER ({convert(column)} IS NULL)
            + ({_LOST_INSIDE.get(column, 0)}) AS nulled_count,
        count(*) FILTER ({f"{convert(column)} != {column}" if comparable else False}) AS altered_count
    FROM {table}"""
    for name, table, columns, convert, comparable in _RULED_COLUMNS
    for column in columns.split()
)

_GAPS_PER_DELIVERY = union_all(
    f"""SELECT '{table}' AS table_name, delivery_no, '{column}' AS column_name,
        count(*) AS row_count, count(*) - count({null_if_blank(f"{column}::VARCHAR")}) AS missing_count
    FROM {table} GROUP BY delivery_no"""
    for table, columns in [
        ("landing_country", "row_id country citizens continent oceans country_code"),
        ("landing_currency", "row_id country currency value"),
        ("landing_towns", "row_id country town cod_town province"),
        ("book_orders", "order_id order_timestamp customer_id quantity total books"),
        (
            "book_changes",
            "change_id book_id title author category price change_type changed_at",
        ),
    ]
    for column in columns.split()
)

DELIVERY_DRIFT_REPORT = f"""
WITH compared AS (
    SELECT *, lag(row_count) OVER earlier AS rows_before,
        lag(missing_count) OVER earlier AS missing_before,
        abs(missing_count / row_count - missing_before / rows_before) AS shift,
        (missing_count + missing_before) / (row_count + rows_before) AS pooled
    FROM ({_GAPS_PER_DELIVERY})
    WINDOW earlier AS (PARTITION BY table_name, column_name ORDER BY delivery_no)
)
SELECT table_name, delivery_no, column_name, row_count, missing_count,
    coalesce(shift >= 0.05
        AND shift > 4 * sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / rows_before)), false)
        AS drifted
FROM compared
"""

INFER_JSON_SCHEMA = f"""
WITH RECURSIVE found(path, content, delivery_no) AS (
    SELECT NULL::VARCHAR, {json_object("raw_line")}, delivery_no FROM order_feed
    UNION ALL
    SELECT CASE WHEN kind = 'ARRAY' THEN path || '[]' ELSE concat(path || '.', name) END,
        coalesce(inner_content, 'null'), delivery_no
    FROM (
        SELECT path, delivery_no, json_type(content) AS kind, unnest(json_keys(content)) AS name,
            unnest(json_extract(content, '$.*') || json_extract(content, '$[*]')) AS inner_content
        FROM found)
)
SELECT path,
    CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(content)) END AS json_type,
    count(*) AS value_count, min(delivery_no) AS first_delivery
FROM found WHERE path IS NOT NULL GROUP BY 1, 2
"""

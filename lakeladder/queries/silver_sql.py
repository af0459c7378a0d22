"""DuckDB SQL for the expected output of the conform jobs."""

from lakeladder.queries.sql_parts import (
    BOOKS,
    COUNTRIES,
    CUSTOMERS,
    FILLED_COUNTRIES,
    FILLED_TOWNS,
    ORDERS,
    QUOTES,
    RAW_ORDERS,
    TOWNS,
    parse_decimal,
    integer,
    iso_time,
    json_object,
    null_if_blank,
    trim,
    union_all,
    whole,
)


def _transform_books(**fields: str) -> str:
    struct_args = ", ".join(f"{name} := {expr}" for name, expr in fields.items())
    book_expr = f"CASE WHEN b IS NOT NULL THEN struct_pack({struct_args}) END"
    return f"list_transform(books, lambda b: {book_expr})"


SILVER_COUNTRY = f"SELECT * EXCLUDE (delivery_no) FROM {FILLED_COUNTRIES}"

SILVER_TOWNS = f"SELECT * EXCLUDE (delivery_no) FROM {FILLED_TOWNS}"

SILVER_BOOKS = f"""
SELECT * REPLACE (replace(replace(price::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity') AS price)
FROM {BOOKS}
"""

SILVER_CUSTOMERS = f"SELECT * EXCLUDE (profile) FROM {CUSTOMERS}"

QUOTES_BEFORE_FILL = (
    f"SELECT row_id, country, currency, value AS parsed_value FROM {QUOTES}"
)

SILVER_ORDERS = f"""
SELECT * REPLACE (
    {_transform_books(book_id="b.book_id", quantity=whole("b.quantity"), subtotal="b.subtotal")} AS books)
FROM {ORDERS}
"""

SILVER_CONFORM_ALL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({"first_name" if column == "profile" else column}) AS null_count,
        count(*) FILTER ({column}::VARCHAR = '' AND '{column}' != 'profile') AS empty_count
    FROM {subquery}"""
    for table, subquery, columns in [
        ("country", COUNTRIES, "country citizens continent oceans country_code"),
        ("currency", QUOTES, "country currency value"),
        ("towns", TOWNS, "country town cod_town"),
        ("books", BOOKS, "book_id title author category price"),
        ("customers", CUSTOMERS, "customer_id email profile updated iso_code"),
        ("orders", ORDERS, "order_id order_timestamp customer_id quantity total books"),
    ]
    for column in columns.split()
)

CONFORM_QUARANTINE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {id_column} AS source_id,
        {"NULL::VARCHAR" if table == "orders" else column} AS raw_text
    FROM {source_table}
    WHERE {null_if_blank(f"{column}::VARCHAR")} IS NOT NULL AND {parse(column)} IS NULL"""
    for table, source_table, id_column, column, parse in [
        ("currency", "landing_currency", "row_id", "value", integer),
        ("customers", "shop_customers", "customer_id", "updated", iso_time),
        ("customers", "shop_customers", "customer_id", "profile", json_object),
        ("orders", "book_orders", "order_id", "quantity", whole),
        ("orders", "book_orders", "order_id", "total", whole),
    ]
)

CONFORM_EXPLODE_BOOKS = f"""
SELECT order_id, order_timestamp, customer_id,
    b.book_id AS book_id, {whole("b.quantity")} AS book_quantity, b.subtotal AS subtotal
FROM (SELECT *, unnest(CASE WHEN len(books) > 0 THEN books ELSE [NULL] END) AS b FROM {RAW_ORDERS})
"""

CONFORM_ARRAY_FIELDS = f"""
SELECT order_id,
    {_transform_books(subtotal="b.subtotal", quantity=whole("b.quantity"), book_id="b.book_id")}
        AS by_name,
    {_transform_books(sku="b.book_id", copies=whole("b.quantity"), amount=whole("b.subtotal"))}
        AS by_position
FROM book_orders
"""

CONFORM_CAST_AND_RENAME = f"""
SELECT row_id, delivery_no::VARCHAR AS delivery, {trim("country")} AS country_name,
    currency AS currency_name, {parse_decimal("value")} AS rate
FROM landing_currency
"""

REWRITE_PARTITIONED_IN_PLACE = f"""
SELECT * EXCLUDE (province), coalesce(cod_town != '', false) AS has_code FROM {TOWNS}
"""

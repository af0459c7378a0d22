"""DuckDB reference queries for the bronze loads."""

from lakeladder.queries.sql_parts import (
    EXPORTED_BOOKS,
    EXPORTED_CUSTOMERS,
    HAS_CONTENT,
    json_number,
    union_all,
)

BRONZE_STREAM_INGEST = """
SELECT 'country' AS table_name, * FROM landing_country
UNION ALL BY NAME SELECT 'currency' AS table_name, * FROM landing_currency
UNION ALL BY NAME SELECT 'towns' AS table_name, * FROM landing_towns
"""

BRONZE_CUSTOMERS_JSON = f"SELECT * FROM {EXPORTED_CUSTOMERS}"

BRONZE_BOOKS_CSV = f"SELECT * FROM {EXPORTED_BOOKS}"

BRONZE_BOOKS_UNPARSED = f"""
SELECT nullif(CASE WHEN raw_line[1] = '"' THEN split_part(raw_line, '"', 2)
    ELSE split_part(raw_line, ',', 1) END, '') AS _c0
FROM book_export WHERE {HAS_CONTENT}
"""

BRONZE_FILE_LOAD = union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS id_count
    FROM {relation}"""
    for name, key, relation in [
        ("customers", "customer_id", EXPORTED_CUSTOMERS),
        ("orders", "order_id", "book_orders"),
        ("books", "book_id", EXPORTED_BOOKS),
        ("books_unparsed", "_c0", f"({BRONZE_BOOKS_UNPARSED})"),
    ]
)

BRONZE_BOOKS_JSON_ARRAYS = rf"""
WITH parsed AS (
    SELECT file_name, try_cast(raw_text AS JSON) AS content
    FROM book_json_files WHERE regexp_matches(raw_text, '\S')
), listed AS (
    SELECT file_name, CASE json_type(content)
        WHEN 'OBJECT' THEN [content] WHEN 'ARRAY' THEN json_extract(content, '$[*]') END AS items
    FROM parsed
), checked AS (
    SELECT *, items IS NULL OR len(list_filter(
        items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) > 0 AS corrupt
    FROM listed
)
SELECT file_name, {json_number("item", "book_id", "BIGINT")} AS book_id,
    json_extract_string(item, '$.title') AS title, json_extract_string(item, '$.author') AS author,
    {json_number("item", "price", "DOUBLE")} AS price, corrupt
FROM (SELECT *, unnest(CASE WHEN corrupt THEN [NULL::JSON] ELSE items END) AS item FROM checked)
"""

CUSTOMER_EMAIL_URL = """
SELECT email, 'https://www.' || string_split(email, '@')[2] AS domain FROM shop_customers
"""

"""Shared DuckDB SQL fragments for the expected-output queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from lakeladder.shop.lookups import COUNTRY_CODES, COUNTRY_SEAS, TOWN_AIRPORTS


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def trim_columns(*columns: str) -> str:
    return ", ".join(f"{trim(column)} AS {column}" for column in columns)


def null_if_blank(text: str) -> str:
    """Return SQL that trims a string and converts blanks to null."""
    return f"nullif({trim(text)}, '')"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def whole(number: str) -> str:
    """Return SQL that truncates a number toward zero to a 32-bit integer, or null on overflow."""
    return f"try_cast(trunc({number}) AS INTEGER)"


def integer(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)"


def parse_decimal(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return rf"try_cast(regexp_extract({text}, '^\s*({pattern})\s*$', 1) AS DOUBLE)"


def iso_time(text: str) -> str:
    """Return SQL that parses an ISO 8601 date or datetime as a timezone-naive UTC timestamp."""
    time_pattern = r"([T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    tz_pattern = r"(?:Z|([+-])(\d\d):?(\d\d)?)"
    pattern = rf"^(\d\d\d\d-\d\d-\d\d)(?:{time_pattern}{tz_pattern}?)?$"
    date, time, sign, hours, minutes = (
        f"regexp_extract({trim(text)}, '{pattern}', {group})" for group in range(1, 6)
    )
    offset = f"(({sign} || '0' || {hours})::INTEGER * 60 + ({sign} || '0' || {minutes})::INTEGER)"
    return f"(try_cast({date} || {time} AS TIMESTAMP) - to_minutes({offset}))"


def json_object(text: str) -> str:
    """Return SQL that parses a string as a JSON object, yielding null for anything else."""
    parsed = f"try_cast({text} AS JSON)"
    return f"(CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END)"


def field(text: str, path: str) -> str:
    return f"json_extract_string(try_cast({text} AS JSON), '$.{path}')"


def json_number(document: str, key: str, sql_type: str) -> str:
    """Return SQL that extracts a numeric JSON field, yielding null for other types.

    Only integers are accepted unless ``sql_type`` is DOUBLE.
    """
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    value = f"try_cast(json_extract_string({document}, '$.{key}') AS {sql_type})"
    return f"(CASE WHEN json_type({document}, '$.{key}') IN ({json_types}) THEN {value} END)"


def case_lookup(key: str, mapping: Mapping[str, str]) -> str:
    return f"(CASE {key} {' '.join(f'WHEN {k!r} THEN {v!r}' for k, v in mapping.items())} END)"


def fill_blank_by_lookup(column: str, key: str, mapping: Mapping[str, str]) -> str:
    lookup_expr = case_lookup(
        f"lower({trim(key)})", {name.lower(): code for name, code in mapping.items()}
    )
    return f"coalesce(CASE WHEN {null_if_blank(column)} IS NULL THEN {lookup_expr} END, {column})"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


HAS_CONTENT = r"regexp_matches(raw_line, '\S')"

COUNTRIES = f"""(
    SELECT row_id, delivery_no,
        {trim_columns("country", "citizens", "continent", "oceans", "country_code")}
    FROM landing_country)"""

FILLED_COUNTRIES = f"""(
    SELECT * REPLACE (
        coalesce({case_lookup("country", COUNTRY_CODES)}, country_code) AS country_code,
        {fill_blank_by_lookup("oceans", "country", COUNTRY_SEAS)} AS oceans)
    FROM {COUNTRIES})"""

TOWNS = f"(SELECT * REPLACE ({trim_columns('country', 'town', 'cod_town')}) FROM landing_towns)"

FILLED_TOWNS = f"""(
    SELECT * REPLACE ({fill_blank_by_lookup("cod_town", "town", TOWN_AIRPORTS)} AS cod_town)
    FROM {TOWNS})"""

QUOTES = f"""(
    SELECT * REPLACE ({trim_columns("country", "currency")}, {integer("value")} AS value)
    FROM landing_currency)"""

BOOKS = f"(SELECT {trim_columns('book_id', 'title', 'author', 'category')}, price FROM shop_books)"

CUSTOMERS = f"""(
    SELECT customer_id::VARCHAR AS customer_id, {trim_columns("email")},
        {field("profile", "first_name")} AS first_name,
        {field("profile", "last_name")} AS last_name,
        {field("profile", "gender")} AS gender,
        {field("profile", "address.street")} AS street,
        {field("profile", "address.city")} AS city,
        {field("profile", "address.country")} AS country,
        {iso_time("updated")} AS updated, {trim_columns("iso_code")}, profile
    FROM shop_customers)"""

EXPORTED_CUSTOMERS = f"""(
    SELECT {field("line", "customer_id")} AS customer_id, {field("line", "email")} AS email,
        {field("line", "profile")} AS profile, {field("line", "updated")} AS updated,
        CASE WHEN line IS NULL THEN raw_line END AS corrupt_record
    FROM (SELECT *, {json_object("raw_line")} AS line FROM customer_export WHERE {HAS_CONTENT}))"""

RAW_ORDERS = f"(SELECT * REPLACE ({to_utc('order_timestamp')} AS order_timestamp) FROM book_orders)"

ORDERS = f"""(
    SELECT * REPLACE (customer_id::VARCHAR AS customer_id,
        {whole("quantity")} AS quantity, {whole("total")} AS total)
    FROM {RAW_ORDERS})"""


def unnest_order_lines(orders: str) -> str:
    return f"""(
        SELECT * EXCLUDE (books, line), {trim("line.book_id")} AS book_id,
            line.quantity AS copies, line.subtotal AS subtotal
        FROM (SELECT *, unnest(books) AS line, generate_subscripts(books, 1) AS line_no
            FROM {orders})
        WHERE line IS NOT NULL)"""


ORDER_LINES = unnest_order_lines(RAW_ORDERS)

BOOK_CHANGES = f"""(
    SELECT DISTINCT * REPLACE ({trim_columns("book_id")}, {to_utc("changed_at")} AS changed_at,
        lower(change_type) AS change_type)
    FROM book_changes AS raw
    WHERE {null_if_blank("raw.book_id")} IS NOT NULL AND raw.changed_at IS NOT NULL
        AND lower(raw.change_type) IN ('insert', 'update', 'delete'))"""

EXPORTED_BOOKS = rf"""(
    SELECT fields[1] AS book_id, fields[2] AS title, fields[3] AS author, fields[4] AS category,
        {parse_decimal("fields[5]")} AS price
    FROM (
        SELECT list_transform(
            regexp_extract_all(raw_line || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1),
            lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
        ) AS fields
        FROM book_export
        WHERE file_name GLOB 'export_*.csv' AND {HAS_CONTENT}
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) > 1))"""

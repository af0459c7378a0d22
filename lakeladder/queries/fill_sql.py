"""DuckDB SQL for the expected output of the fill queries."""

from lakeladder.queries.sql_parts import (
    COUNTRIES,
    FILLED_COUNTRIES,
    FILLED_TOWNS,
    QUOTES,
    TOWNS,
    fill_blank_by_lookup,
    field,
    null_if_blank,
    union_all,
)
from lakeladder.shop.lookups import COUNTRY_CODES, COUNTRY_SEAS

SILVER_FILL_SEQUENCE = union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (was.{column} IS DISTINCT FROM now.{column}) AS changed_count,
        count(now.{column}) AS non_null_count
    FROM {before} was JOIN {after} now USING (row_id)"""
    for column, before, after in [
        ("country_code", COUNTRIES, FILLED_COUNTRIES),
        ("oceans", COUNTRIES, FILLED_COUNTRIES),
        ("cod_town", TOWNS, FILLED_TOWNS),
        (
            "value",
            QUOTES,
            f"(SELECT row_id, coalesce(value, 5) AS value FROM {QUOTES})",
        ),
    ]
)

LEGACY_COUNTRY_FILL = f"""
SELECT row_id, country,
    {fill_blank_by_lookup("country_code", "country", COUNTRY_CODES)} AS country_code,
    {fill_blank_by_lookup("oceans", "country", COUNTRY_SEAS)} AS oceans
FROM landing_country
"""

FILL_BLANK_FROM_TABLE = f"""
SELECT row_id, town, coalesce(code, cod_town) AS cod_town, code IS NOT NULL AS filled
FROM landing_towns LEFT JOIN (
    SELECT lower({null_if_blank("town")}) AS name, min({null_if_blank("airport_code")}) AS code
    FROM town_codes GROUP BY name
) ON name = CASE WHEN {null_if_blank("cod_town")} IS NULL THEN lower({null_if_blank("town")}) END
"""

FILL_OVERWRITE_FROM_TABLE = f"""
SELECT row_id, town, coalesce(code, t.cod_town) AS cod_town,
    code IS NOT NULL AND code IS DISTINCT FROM t.cod_town AS changed
FROM landing_towns t LEFT JOIN (
    SELECT town, min({null_if_blank("airport_code")}) AS code FROM town_codes GROUP BY town
) USING (town)
"""

FILL_ISO_FROM_ADDRESS = f"""
SELECT customer_id, address_country, code AS iso_code, code IS DISTINCT FROM was AS filled
FROM (
    SELECT customer_id, iso_code AS was, {field("profile", "address.country")} AS address_country,
        {fill_blank_by_lookup("iso_code", "address_country", COUNTRY_CODES)} AS code
    FROM shop_customers)
"""

FILL_FROM_OWN_ROWS = f"""
WITH winners AS (
    SELECT lower(town) AS name, cod_town AS code, count(*) AS votes
    FROM {TOWNS} WHERE town != '' AND cod_town != '' GROUP BY name, code
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY votes DESC, code) = 1
)
SELECT row_id, town, coalesce(code, cod_town) AS cod_town, votes
FROM {TOWNS} LEFT JOIN winners ON name = CASE WHEN coalesce(cod_town, '') = '' THEN lower(town) END
"""

FILL_LAST_KNOWN_VALUE = f"""
SELECT row_id, lower(q.country) AS country,
    last_value(q.value IGNORE NULLS) OVER earlier AS value,
    last_value(CASE WHEN q.value IS NOT NULL THEN row_id END IGNORE NULLS) OVER earlier
        AS source_row_id
FROM {QUOTES} q
WINDOW earlier AS (
    PARTITION BY lower(q.country), CASE WHEN coalesce(q.country, '') = '' THEN row_id END
    ORDER BY delivery_no, row_id)
"""

LOOKUP_MISS_REPORT = f"""
WITH known AS (
    SELECT DISTINCT lower({null_if_blank("town")}) AS name FROM town_codes
    WHERE {null_if_blank("airport_code")} IS NOT NULL AND name IS NOT NULL
), missed AS (
    SELECT lower({null_if_blank("town")}) AS town_key, count(*) AS row_count FROM landing_towns
    WHERE {null_if_blank("cod_town")} IS NULL AND town_key IS NOT NULL
        AND town_key NOT IN (SELECT name FROM known)
    GROUP BY town_key
), letters AS (
    SELECT list(letter) || [''] AS alphabet
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM known)
), edits AS (
    SELECT town_key, unnest([
        left(town_key, place) || letter || substr(town_key, place + 1),
        left(town_key, place) || letter || substr(town_key, place + 2)]) AS name
    FROM (
        SELECT *, unnest((SELECT alphabet FROM letters)) AS letter
        FROM (SELECT town_key, unnest(range(length(town_key) + 1)) AS place FROM missed))
)
SELECT town_key, row_count, count(DISTINCT name) AS near_count, min(name) AS suggestion
FROM missed LEFT JOIN (FROM edits SEMI JOIN known USING (name)) USING (town_key)
GROUP BY town_key, row_count
"""

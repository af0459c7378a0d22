"""A small snapshot of edge-case rows. All names, addresses and malformed text are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
BLANKS = [None, "", "   "]

COUNTRIES = [
    "España",
    " ESPAÑA ",
    "Espana",
    "India\t",
    "Suiza",
    "turquia",
    "Nowhere",
    *BLANKS,
]
CODES = ["ES", " ES ", "es", "CH", "XX", "\t", *BLANKS]
TOWNS = [
    "Roma",
    " ROMA ",
    "Roma ",
    "Rom",
    "Romma",
    "Asunción",
    "Asuncion",
    "𝒜b",
    "b",
    *BLANKS,
]
AIRPORTS = ["FCO", " FCO", "CIA", "abc", "Ä", *BLANKS]
CURRENCIES = ["Euro", " EURO", "Lira", *BLANKS]
QUOTES = [
    "7",
    " +8\t",
    "-0",
    "007",
    "7.9",
    "7,9",
    ".5",
    "1e3",
    "12d",
    "2147483648",
    "٣",
    *BLANKS,
]
BOOK_IDS = ["B1", " B1 ", "b1", "B2", "B3", "B4\t", *BLANKS]
TITLES = ["Red Sky", " Red  Sky ", "Ünï; code", "𝒜", "￮", *BLANKS]
CATEGORIES = ["Crime", " crime", "Art", *BLANKS]
AMOUNTS = [None, 0.0, 12.0, 26.95, -7.9, 19.999, 20.0, 999999.9, 1e6, NAN, INF, -INF]
TOTALS = [*AMOUNTS, 2147483647.9, 2147483648.0, -2147483648.9]
COUNTS = [None, 0, 1, 2, -3, 2**31 - 1, 2**31]
CUSTOMER_IDS = [None, -5, 0, 1, 1, 1, 2, 3, 4, 2**62]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "b@y.example",
    "c@d@e",
    "end@",
    "nobody",
    *BLANKS,
]
DELIVERIES = [1, 2, 3, 5, 6, 8, 9, 12]

START = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
OFFSETS = [0, 0, 1, 86_400_000_000, 86_400_000_001, 720 * 3_600_000_000, -9_000_000_001]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    *(START + timedelta(microseconds=offset) for offset in OFFSETS),
]
TIMESTAMP_STRINGS = [
    "2025-03-09T02:30:00.000Z",
    " 2025-03-09 02:30:00  ",
    "2025-03-09T08:00:00+05:30",
    "2025-03-08T21:30-0500",
    "2025-03-10",
    "2025-02-30",
    "0000-00-00 00:00:00",
    "2025",
    "09/03/2025",
    *BLANKS,
]
MALFORMED_LINES = [
    "",
    " \t",
    "#ERR",
    "null",
    "12",
    '"text"',
    "[]",
    "{",
    "{}",
    "{'customer_id': 1}",
]
PROFILES = [
    '{"first_name":" Añá ","last_name":"B\\u00f3","gender":1,'
    + '"address":{"city":"Z","country":"Suiza"}}',
    '{"address":{"country":" ESPAÑA ","street":"1 Way","floor":2},"first_name":true}',
    '{"first_name":"C","address":"unknown","last_name":"D"}',
    '{"first_name":"E","address":[{"city":"no"}],"gender":null}',
    '{"First_Name":"F","address":{"country":""}}',
    '{"first_name":"G","address":{"city":"cut',
    '{"first_name":"H"} and more',
    '[{"first_name":"I"}]',
    None,
    *MALFORMED_LINES,
]
CSV_LINES = [
    "B1;Red, Sky;Ann;Crime;12",
    ' B1 ;"Semi; colon";Bo;Art; 26.95 ',
    'B2;"A \\"quoted\\" word";;;12,50',
    "B5;Too few",
    "B6;Too;many;fields;1e2;here",
    "B7;Suffix;Cy;Art;12d",
    "#B8;Not a comment;Di;Art;3",
    ";No id;Ed;Art;n/a",
    ",starts with a comma",
    "book_id;title;author;category;price",
    "",
    "  \t",
]
JSON_FILES = {
    "plain.json": (
        '[\n {"book_id": 1, "title": " T ", "author": "Ñ", "price": 2},\n {"book_id": 1}\n]'
    ),
    "with space+plus%.json": '{"book_id": 9223372036854775807, "price": 1.5, "extra": [1]}',
    "_underscore.json": '[{"book_id": "3", "price": "4", "Title": "x", "author": null}]',
    "colon:star*.json": '[{"book_id": 1.0, "title": "x"}, {"book_id": 9223372036854775808}]',
    "cut.json": '[{"book_id": 5}, {"book_id": 6',
    "trailing.json": '[{"book_id": 7}] ]',
    "two.json": '{"book_id": 7} {"book_id": 8}',
    "mixed.json": '[{"book_id": 8}, 9]',
    "null_element.json": '[{"book_id": 8}, null]',
    "empty_array.json": "[ ]",
    "blank.json": " \n",
    "empty.json": "",
}


def write_edge_case_snapshot(folder, empty=False):
    """Write each raw table to `folder` as Parquet (schema only if `empty`) and return the path."""
    for name, table in _generate_tables(random.Random(7)).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_tables(rng):
    def sample_array(values, count, arrow_type=None):
        """Return a shuffled array that includes every value at least once if `count` allows."""
        sampled = (values + rng.choices(values, k=count))[:count]
        rng.shuffle(sampled)
        return pa.array(sampled, arrow_type)

    def sample_columns(count, **columns):
        return {name: sample_array(values, count) for name, values in columns.items()}

    def make_landing_table(id_column, count, **columns):
        ids = [-(2**40), *rng.sample(range(10**12), count - 1)]
        deliveries = sample_array(DELIVERIES, count, pa.int32())
        return pa.table(
            {
                id_column: ids,
                "delivery_no": deliveries,
                **sample_columns(count, **columns),
            }
        )

    def make_json_lines(count, **fields):
        """Generate JSON lines with shuffled field order, omitting one field from every fifth line."""
        keys_per_line = [
            rng.sample(list(fields), len(fields) - (n % 5 == 0)) for n in range(count)
        ]
        return [
            json.dumps({name: rng.choice(fields[name]) for name in keys})
            for keys in keys_per_line
        ]

    def make_export_table(lines_by_file):
        pairs = [
            (name, line) for name, lines in lines_by_file.items() for line in lines
        ]
        rows = [
            dict(line_id=3 * n - 4, file_name=name, raw_line=line)
            for n, (name, line) in enumerate(pairs)
        ]
        return pa.Table.from_pylist(rng.sample(rows, len(rows)))

    def make_order_item():
        return dict(
            book_id=rng.choice(BOOK_IDS),
            quantity=rng.choice(COUNTS),
            subtotal=rng.choice(AMOUNTS),
        )

    def with_duplicates(columns):
        table = pa.table(columns)
        return pa.concat_tables([table, table.slice(0, 6)])

    book_type = pa.struct(
        {"book_id": pa.string(), "quantity": pa.int64(), "subtotal": pa.float64()}
    )
    book_arrays = [
        None,
        [],
        [None],
        [make_order_item(), None, make_order_item()],
        *([make_order_item()] * (n % 2 + 1) for n in range(40)),
    ]
    book_fields = dict(
        book_id=BOOK_IDS, title=TITLES, author=TITLES, category=CATEGORIES
    )
    change_types = ["INSERT", "UPDATE", "update", "DELETE", " UPDATE", "?", None]
    header = CSV_LINES[-3]
    customer_lines = make_json_lines(
        40,
        customer_id=[*CUSTOMER_IDS, " 2 ", "02", "", 77],
        email=EMAILS,
        profile=PROFILES,
        updated=TIMESTAMP_STRINGS,
        Email=["other case"],
    )
    order_lines = make_json_lines(
        80,
        order_id=[1, 2, 3, 2**63 - 1, 2**63, "4", 5.0, None],
        order_timestamp=[*TIMESTAMP_STRINGS[:6], 20250309, None],
        customer_id=[1, "1", {"id": 1}, None],
        quantity=[1, 2, 3, 0, "1", 2**31, True],
        total=[1, -2.5e-3, "3", "NaN", [4]],
        books=[
            [],
            None,
            "[1]",
            {},
            [7, {"quantity": 0}],
            [{"book_id": 'a": 1, "', "x9": [[1], []]}],
        ],
    )
    return {
        "landing_country": make_landing_table(
            "row_id",
            30,
            country=COUNTRIES,
            citizens=QUOTES,
            continent=["Europa", " EUROPA", "Asia", *BLANKS],
            oceans=["Indico", " x ", "\t", *BLANKS],
            country_code=CODES,
        ),
        "landing_currency": make_landing_table(
            "row_id", 90, country=COUNTRIES, currency=CURRENCIES, value=QUOTES
        ),
        "landing_towns": make_landing_table(
            "row_id",
            120,
            country=COUNTRIES,
            town=TOWNS,
            cod_town=AIRPORTS,
            province=TITLES,
        ),
        "town_codes": with_duplicates(
            sample_columns(
                20,
                town=["Roma", "ROMA ", "Asuncion", "ab", "Roa", *BLANKS],
                airport_code=AIRPORTS,
            )
        ),
        "book_orders": with_duplicates(
            {
                "order_id": sample_array(
                    [None, -1, 2**63 - 1, *range(3_000_000_000, 3_000_000_020)], 90
                ),
                "order_timestamp": sample_array(TIMESTAMPS, 90, TIMESTAMP_TYPE),
                **sample_columns(
                    90,
                    customer_id=[*CUSTOMER_IDS[:-2], 99],
                    quantity=COUNTS,
                    total=TOTALS,
                ),
                "books": sample_array(book_arrays, 90, pa.list_(book_type)),
                "delivery_no": sample_array(DELIVERIES, 90, pa.int32()),
            }
        ),
        "order_feed": make_landing_table(
            "line_id",
            100,
            raw_line=[*order_lines, *MALFORMED_LINES, order_lines[0] + "x"],
        ),
        "shop_customers": with_duplicates(
            sample_columns(
                45,
                customer_id=[*CUSTOMER_IDS, *range(10, 20)],
                email=EMAILS,
                profile=PROFILES,
                updated=TIMESTAMP_STRINGS,
                iso_code=CODES,
            )
        ),
        "customer_export": make_export_table(
            {
                "a.json": customer_lines,
                "b.json": [
                    *MALFORMED_LINES,
                    f"[{customer_lines[1]}]",
                    customer_lines[2] * 2,
                ],
            }
        ),
        "shop_books": with_duplicates(sample_columns(30, **book_fields, price=AMOUNTS)),
        "book_export": make_export_table(
            {
                "export_1.csv": ["", header, *CSV_LINES],
                "export_ 2.csv": [header, "B9;Last;Fay;Art;.5"],
                "export_3.csv": [header],
                "export_4.csv": [" "],
                "Export_5.csv": [header, "B10;Wrong case;Gus;Art;1"],
                "draft_1.csv": [header, "B11;Draft;Hal;Art;1", '"B12, quoted",rest'],
            }
        ),
        "book_json_files": pa.table(
            {"file_name": list(JSON_FILES), "raw_text": JSON_FILES.values()}
        ),
        "book_changes": with_duplicates(
            {
                "change_id": [2**63 - 1, -(2**63), *rng.sample(range(1000), 68)],
                **sample_columns(
                    70, **book_fields, price=AMOUNTS, change_type=change_types
                ),
                "changed_at": sample_array(TIMESTAMPS, 70, TIMESTAMP_TYPE),
                "delivery_no": sample_array(DELIVERIES, 70, pa.int32()),
            }
        ),
        "events": with_duplicates(
            {
                "event_id": list(range(20)),
                "ts": sample_array(TIMESTAMPS, 20, TIMESTAMP_TYPE).cast(
                    pa.timestamp("us")
                ),
                **sample_columns(
                    20, user_id=[1, 2, 3, 9, None], event_type=TITLES, value=TOTALS
                ),
                "props": sample_array(
                    [
                        '{"k": 5}',
                        '{"K": 5}',
                        '{"k": "5"}',
                        '{"k": 5.0}',
                        '{"k": 5}}',
                        None,
                    ],
                    20,
                ),
            }
        ),
        "customer": pa.table(
            {
                "c_custkey": [1, 2, 3],
                "c_name": [" One ", None, "Three"],
                "c_nationkey": pa.array([0, 7, None], pa.int32()),
            }
        ),
        "nation": pa.table(
            {"n_nationkey": pa.array([0], pa.int32()), "n_name": ["Zero"]}
        ),
    }

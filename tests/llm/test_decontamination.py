import re
from itertools import combinations

import pytest

from lakeladder.llm import queries
from lakeladder.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    random_text,
    table,
)
from tests.support import assert_rows, make_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market every morning and meets {} there. On the way back {} carries {} "
    "baskets for {} friend. How many {} does {} walk in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Mary", "Tom", "two", "his", "miles", "Tom"
)
ITEM_VARIANT = QUESTION_TEMPLATE.format(
    "Ann Lee", "1,250.5", "km", "Raj", "Ann Lee", 7, "her", "km", "Ann Lee"
)
ARITHMETIC_ITEM = "12 + 30 = 42, 7 * 6 = 42, 50 - 8 = ?"


def words(text):
    return " ".join(re.findall(r"\w+", text.lower()))


def test_query_finds_exactly_the_quoted_items(spark, sample):
    docs = {doc["doc_id"]: doc["text"] for doc in table(sample, "documents")}
    items = {
        item["item_id"]: words(item["text"]) for item in table(sample, "benchmark")
    }
    normalised = {doc_id: words(text) for doc_id, text in docs.items()}
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in normalised[doc_id]
    }
    leaks = queries.benchmark_leaks(spark, sample).collect()
    assert expected and {(leak.doc_id, leak.item_id) for leak in leaks} == expected
    assert all(
        items[leak.item_id] in words(docs[leak.doc_id][leak.start : leak.end])
        for leak in leaks
    )


@pytest.mark.parametrize("index_bytes", [100, 10**6])
def test_slot_substitutions_match_only_when_consistent(spark, index_bytes):
    passages = {
        1: BENCHMARK_ITEM,
        2: BENCHMARK_ITEM.upper(),
        3: BENCHMARK_ITEM.lower().replace(" ", "\n"),
        4: ITEM_VARIANT,
        5: ITEM_VARIANT.replace("baskets", "very heavy boxes"),
        6: f"{ITEM_VARIANT} {random_text(1, 5)} {BENCHMARK_ITEM}",
        7: " ".join(BENCHMARK_ITEM.split()[5:19]),
        8: ARITHMETIC_ITEM,
        11: QUESTION_TEMPLATE.format(
            "Ann", 5, "km", "Raj", "Bob", 7, "her", "km", "Eve"
        ),
        12: QUESTION_TEMPLATE.format(
            "Ann", 5, "km", "Ann", "Ann", 7, "her", "km", "Ann"
        ),
        13: QUESTION_TEMPLATE.format(
            "Ann", 5, "km", "Raj", "Ann", 7, "her", "hours", "Ann"
        ),
        14: " ".join(BENCHMARK_ITEM.split()[:9]),
        15: "13 + 31 = 44, 2 * 22 = 44, 51 - 7 = ?",
    }
    texts = {
        key: f"{random_text(key, 40)}. {passage} {random_text(-key, 9)}"
        for key, passage in passages.items()
    }
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, ARITHMETIC_ITEM),
            (3, random_text(77, 30)),
        ],
    )
    docs = make_df(spark, DOCS_SCHEMA, texts.items())
    leaks = sorted(collect_rows(find_leaks(docs, items, index_bytes=index_bytes)))
    assert [leak[:2] for leak in leaks] == [
        *((key, 1) for key in (1, 2, 3, 4, 5, 6, 6, 7)),
        (8, 2),
    ]
    _, _, start, end, coverage, changed_slots = leaks[3]
    assert (texts[4][start:end], coverage, changed_slots) == (ITEM_VARIANT[:-1], 1, 9)
    assert leaks[0][4:] == (1, 0)


def test_finds_slot_heavy_item_with_substituted_values(spark):
    # Synthetic benchmark question.
    template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    passages = [
        template.format("Raj", 6, 25, "Eva", 9, 40),
        template.format("tom", 6, 25, "Eva", 9, 40).replace("faster", "Faster"),
        template.format("Raj", 6, 25, "Raj", 9, 40),
    ]
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(i, f"{random_text(i, 30)}. {passage}") for i, passage in enumerate(passages)],
    )
    items = make_df(
        spark, ITEMS_SCHEMA, [(1, template.format("Tom", 5, 20, "Ann", 8, 35))]
    )
    leaks = find_leaks(docs, items).select("doc_id", "coverage", "changed_slots")
    assert_rows(leaks, [(0, 1.0, 6), (1, 1.0, 5)])


@pytest.mark.parametrize(
    ("size", "changes", "share"), [(10, 2, 0.8), (15, 3, 0.8), (10, 5, 0.5)]
)
def test_finds_leaks_regardless_of_edit_positions(spark, size, changes, share):
    item_words = random_text(3, size).split()
    texts = [
        " ".join(
            "other" if i in edit_positions else word
            for i, word in enumerate(item_words)
        )
        for count in (changes, changes + 1)
        for edit_positions in combinations(range(size), count)
    ]
    docs = make_df(spark, DOCS_SCHEMA, [*enumerate(texts)])
    items = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))])
    leaks = find_leaks(docs, items, LeakRule(min_coverage=share)).select("doc_id")
    assert_rows(
        leaks, [i for i, text in enumerate(texts) if text.count("other") == changes]
    )


def test_edge_case_rows_match_only_whole_text_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "one two!"),
        (5, "another text"),
        (6, "漢字"),
    ]
    docs = make_edge_case_docs(spark)
    items = make_df(spark, ITEMS_SCHEMA, items)
    assert_rows(
        find_leaks(docs, items).select("doc_id", "item_id"), [(5, None), (5, None)]
    )
    clean_docs = drop_contaminated(docs, items, index_bytes=20)
    assert clean_docs.columns == docs.columns
    assert_rows(
        clean_docs.select("doc_id"),
        [doc_id for doc_id, text in EDGE_CASE_ROWS if text != "One Two"],
    )


def test_repetitive_item_in_repetitive_text_is_reported_once(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "la " * 5000)])
    items = make_df(spark, ITEMS_SCHEMA, [(2, "la " * 40)])
    assert_rows(
        find_leaks(docs, items).select("doc_id", "item_id", "coverage"), [(1, 2, 1.0)]
    )


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(make_edge_case_docs(spark), make_df(spark, ITEMS_SCHEMA)).count()
        == 0
    )
    assert (
        find_leaks(
            make_df(spark, DOCS_SCHEMA),
            make_df(spark, ITEMS_SCHEMA, [(1, BENCHMARK_ITEM)]),
        ).count()
        == 0
    )

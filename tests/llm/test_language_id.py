import math
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeladder.llm import queries
from lakeladder.llm.characters import CharBuffer
from lakeladder.llm.language_id import (
    Lattice,
    Vocabulary,
    fit_language_identifier,
    identify_languages,
)
from lakeladder.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
TINY_VOCABULARY = Vocabulary(["▁", "a", "b", "ab", "▁a", "▁ab", "bab", "bca"])
ALPHABETS = {
    "front": "abcdefghijklmn",
    "back": "hijklmnopqrstu",
    "runic": "ᚠᚢᚦᚨᚱ",
    "han": "龘靐齉爩",
}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_path(queries.LANGUAGE_VOCABULARY))


def enumerate_segmentations(word):
    """Yield each segmentation of the word as a list of piece IDs. A lone "c" is out of vocabulary."""
    if not word:
        yield []
    for piece_id, piece in enumerate([*TINY_VOCABULARY.pieces, "c"]):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@given(st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(0).uniform(0.01, 0.3, TINY_VOCABULARY.size)
    chars = CharBuffer.of(words)
    lattice = Lattice(
        TINY_VOCABULARY, chars.points, chars.bounds[:-1], np.diff(chars.bounds) - 1
    )
    likelihoods = []
    expected_counts = np.zeros(TINY_VOCABULARY.size)
    for word in words:
        segmentations = list(enumerate_segmentations("▁" + word))
        likelihoods.append(
            sum(math.prod(probs[piece_ids]) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                2 * math.prod(probs[piece_ids]) / likelihoods[-1],
            )
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_pieces(np.log(probs), np.full(len(words), 2)), expected_counts
    )


def test_query_identifies_languages_of_held_out_documents(spark, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(sample, "documents")}
    rows = queries.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_learns_rare_languages_and_out_of_vocabulary_scripts(spark, vocabulary):
    doc_counts = {"front": 300, "back": 10, "runic": 3, "han": 3}
    rows = [
        (i, random_text(i, 40, ALPHABETS[lang]), lang)
        for lang in doc_counts
        for i in range(doc_counts[lang])
    ]
    rows += [(None, None, "empty"), (1, "12 34", "digits"), (2, "no language", None)]
    docs = with_conflicting_columns(make_df(spark, LABELLED_DOCS_SCHEMA, rows))
    model = fit_language_identifier(docs, vocabulary, max_examples=300)
    assert model.languages == sorted(ALPHABETS)

    held_out_rows = [
        (i, random_text(-9, 20, alphabet).upper())
        for i, alphabet in enumerate(ALPHABETS.values())
    ]
    held_out_rows.append(
        (
            9,
            f"{random_text(-1, 500, ALPHABETS['front'])} {random_text(-2, 9000, ALPHABETS['back'])}",
        )
    )
    actual = identify_languages(make_df(spark, DOCS_SCHEMA, held_out_rows), model).drop(
        "score"
    )
    assert_rows(actual, [*enumerate(ALPHABETS), (9, "back")])

    predictions = collect_rows(identify_languages(make_edge_case_docs(spark), model))
    for (_, text), (_, lang, score) in zip(EDGE_CASE_ROWS, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0.25 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_language_is_undetermined_without_training_data(spark, vocabulary):
    model = fit_language_identifier(make_df(spark, LABELLED_DOCS_SCHEMA), vocabulary)
    assert_rows(
        identify_languages(make_edge_case_docs(spark), model),
        [(doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert identify_languages(make_df(spark, DOCS_SCHEMA), model).count() == 0

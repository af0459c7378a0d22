"""Task retry tests: each task reading the documents fails midway once, then retries with reordered input."""

import pytest
from pyspark.sql import functions as F

from lakeladder.llm import queries
from lakeladder.llm.decontamination import find_leaks
from lakeladder.llm.exact_dedup import exact_duplicates
from lakeladder.llm.kneser_ney import score_texts, train_language_model
from lakeladder.llm.line_dedup import dedup_lines
from lakeladder.llm.near_dedup import near_duplicates
from lakeladder.llm.packing import pack_by_mixture
from lakeladder.llm.quality import fit_quality_model, score_quality
from lakeladder.llm.tokenizing import tokenizer_path
from lakeladder.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.support import assert_rows, collect_rows
from tests.test_retries import fail_first_attempt


def packed_lengths(docs):
    windows = pack_by_mixture(
        docs, tokenizer_path(queries.PACKING_TOKENIZER), window=32
    )
    return (
        windows.select(F.inline("pieces")).groupBy("doc_id", "doc_tokens").sum("length")
    )


def perplexities(docs):
    return score_texts(docs, train_language_model(docs))


def leaks(docs):
    return find_leaks(
        docs, docs.filter("doc_id < 5").selectExpr("doc_id AS item_id", "text")
    )


def make_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id % 8 = 0) AS label")


def qualities(docs):
    return score_quality(docs, fit_quality_model(docs, make_labels(docs)))


def toxicities(docs):
    return score_toxicity(docs, fit_toxicity_model(docs, make_labels(docs)))


DEDUP_FUNCTIONS = [exact_duplicates, dedup_lines, near_duplicates]
SCORING_FUNCTIONS = [perplexities, qualities, toxicities]


@pytest.mark.parametrize(
    "operator", [*DEDUP_FUNCTIONS, *SCORING_FUNCTIONS, leaks, packed_lengths]
)
def test_task_retries_do_not_change_results(spark, operator):
    text_expr = "concat_ws('\n', md5(string(id % 40)), 'shared line', id % 8) AS text"
    docs = spark.range(0, 200, 1, 2).selectExpr(
        "id AS doc_id", text_expr, "string(id % 3) AS source"
    )
    assert_rows(operator(fail_first_attempt(docs)), collect_rows(operator(docs)))

"""Jobs that run each corpus operator with standard settings on the full tables in a data directory.

The directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``,
``text``). Jobs that train a model exclude a fraction of the documents from training and mark them
``held_out``, so the output can be used to evaluate the model on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.llm.decontamination import find_leaks
from lakeladder.llm.exact_dedup import exact_duplicates
from lakeladder.llm.kneser_ney import score_texts, train_language_model
from lakeladder.llm.language_id import (
    Vocabulary,
    fit_language_identifier,
    identify_languages,
)
from lakeladder.llm.licenses import scan_licenses
from lakeladder.llm.line_dedup import dedup_lines
from lakeladder.llm.near_dedup import near_duplicates
from lakeladder.llm.packing import pack_by_mixture
from lakeladder.llm.quality import QualityModel, fit_quality_model, score_quality
from lakeladder.llm.tokenizing import tokenizer_path
from lakeladder.llm.toxicity import fit_toxicity_model, score_toxicity
from lakeladder.queries.snapshot import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed windows and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    windows_df = pack_by_mixture(docs, tokenizer_path(PACKING_TOKENIZER))
    return windows_df.select("sequence_id", "input_ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(input_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets ``MIN_QUALITY``."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select("doc_id", _is_in_fold(0, of=5), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a corpus trigram model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that copy a benchmark item verbatim or with changed numbers, names or units."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language among the corpus's language labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    vocabulary = Vocabulary.read(tokenizer_path(LANGUAGE_VOCABULARY))
    model = fit_language_identifier(docs.filter(~held_out), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its number of significant passages."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted")
    num_passages = F.size("passages").alias("n_passages")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, num_passages
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    grouped_df = near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier used by :func:`quality_scores`."""
    labels = _read_labels(spark, data_dir, "quality").filter(~_is_in_fold(0, of=5))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )

"""Pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the input
columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lakeladder.llm.decontamination import drop_contaminated
from lakeladder.llm.line_dedup import drop_repeated_lines
from lakeladder.llm.near_dedup import drop_near_duplicates
from lakeladder.llm.packing import pack_by_mixture
from lakeladder.llm.quality import drop_low_quality
from lakeladder.llm.queries import MIN_QUALITY, PACKING_TOKENIZER, quality_model
from lakeladder.llm.tokenizing import tokenizer_path
from lakeladder.queries.snapshot import read_table
from lakeladder.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence.

    Duplicate rows and documents that lose all their words are dropped.
    """
    return drop_repeated_lines(docs, length_column="n_chars")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token windows, each matching the corpus's source mixture."""
    return pack_by_mixture(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training windows."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the windows")
    folders = parser.parse_args()
    run(build_session(), folders.corpus).write.parquet(folders.output)

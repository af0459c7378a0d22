"""Detect licence notices in documents using only built-in DataFrame functions.

Each text is split into overlapping windows of word shingles, and each template into chunks of half
that size, so any chunk that occurs in a text is fully contained in some window. Windows are joined
to chunks on MinHash band keys, and the candidate templates are verified by exact shingle
containment. Only documents with a candidate are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.llm.documents import (
    doc_key,
    alias_passthrough_columns,
    with_bloom_filter_flag,
)
from lakeladder.llm.license_templates import TEMPLATES
from lakeladder.session import materialize

SHINGLE_WORDS = 3
CHUNK_SHINGLES = 4
WINDOW_SHINGLES = 2 * CHUNK_SHINGLES

_SEED = 0
# This much template text yields about a million band keys. Above it, use a sort-merge join.
_MAX_BROADCAST_CHARS = 500_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per document and detected licence.

    The output columns are ``doc_id``, ``license``, ``containment`` and ``notice``.

    ``templates`` are (licence, notice) pairs, where each notice has at least three words. A notice
    matches if the text contains at least ``min_containment`` of its distinct shingles, and the
    notice with the highest containment is reported for each licence. Related licences that share
    wording are all reported. A passage that keeps that fraction of shingles in position is missed
    with probability at most ``false_negative_rate``. Unmatched documents, including those with null
    text, produce no rows. Documents are deduplicated by id and text.
    """
    if not (0 < min_containment <= 1 and 0 < false_negative_rate < 1 and templates):
        raise ValueError(
            "A scan needs templates, and a containment and chance between 0 and 1."
        )
    notices = _build_notices_df(docs, templates)
    can_broadcast = sum(len(text) for _, text in templates) <= _MAX_BROADCAST_CHARS
    join_hint = "broadcast" if can_broadcast else "merge"
    bands = band_count(min_containment, false_negative_rate)
    index = materialize(
        _build_template_index(notices, bands, min_containment, false_negative_rate)
    )

    texts = alias_passthrough_columns(docs).select(
        "doc_id", "text", doc_key().alias("doc")
    )
    hashed = _with_shingles(texts, "doc", hashed=True).drop("words")
    windows = hashed.withColumn(
        "start", F.explode(_chunk_starts(F.size("shingles") - CHUNK_SHINGLES - 1))
    )
    band_matches = _band_keys(windows, WINDOW_SHINGLES, bands).join(
        index.hint(join_hint), "key"
    )
    candidates = materialize(
        band_matches.select("doc", "template")
        .distinct()
        .groupBy("doc")
        .agg(F.collect_list("template").alias("templates"))
    )

    candidate_docs = with_bloom_filter_flag(
        texts, candidates.select("doc.doc_id")
    ).filter("listed")
    containment = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    notice_shingles = _with_shingles(
        notices, "template", "license", F.col("text").alias("notice")
    )
    notice_shingles = notice_shingles.withColumn(
        "wanted", F.array_distinct("shingles")
    ).drop("shingles", "words")
    return (
        _with_shingles(candidate_docs.join(candidates, "doc"), "doc", "templates")
        .withColumn("template", F.explode("templates"))
        .join(notice_shingles.hint(join_hint), "template")
        .groupBy("doc", "license")
        .agg(F.max(F.struct(containment.alias("containment"), "notice")).alias("best"))
        .select("doc.doc_id", "license", "best.*")
        .filter(F.col("containment") >= min_containment)
    )


def min_jaccard_similarity(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of a match's best window-chunk pair."""
    chunk_size = min(num_shingles, CHUNK_SHINGLES)
    max_missing = num_shingles - math.ceil(num_shingles * min_containment - 1e-9)
    min_overlap = max(chunk_size - max_missing // (num_shingles // chunk_size), 1)
    return min_overlap / (WINDOW_SHINGLES + chunk_size - min_overlap)


def band_count(min_containment: float, false_negative_rate: float) -> int:
    """Return how many two-hash bands the worst-case template needs if indexed by single hashes."""
    min_similarity = min(
        min_jaccard_similarity(size, min_containment)
        for size in range(1, 2 * CHUNK_SHINGLES)
    )
    return math.ceil(math.log(false_negative_rate) / math.log(1 - min_similarity) / 2)


def _build_notices_df(
    docs: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = (F.lit(list(column)) for column in zip(*templates))
    pairs = F.arrays_zip(names.alias("license"), texts.alias("text"))
    notices = docs.sparkSession.range(0, 1, 1, 1).select(F.posexplode(pairs))
    notices = materialize(notices.selectExpr("pos AS template", "col.*"))
    if short_notice := notices.filter(F.size(_extract_words()) < SHINGLE_WORDS).first():
        raise ValueError(
            f"The notice {short_notice.text!r} has fewer than {SHINGLE_WORDS} words."
        )
    return notices


def _build_template_index(
    notices: DataFrame, bands: int, min_containment: float, false_negative_rate: float
) -> DataFrame:
    """Build the LSH index that maps band ``key`` values to each ``template``.

    A template is indexed by full bands, which produce fewer false positives, if that satisfies
    ``false_negative_rate``. Otherwise it is indexed by single hashes.
    """
    hashed = _with_shingles(notices, "template", hashed=True).drop("words")
    num_shingles = F.size("shingles")
    full_band_sizes = [
        count
        for (count,) in hashed.select(num_shingles).distinct().collect()
        if (1 - min_jaccard_similarity(count, min_containment) ** 2) ** bands
        <= false_negative_rate
    ]
    chunks = hashed.withColumn("start", F.explode(_chunk_starts(num_shingles - 1)))
    chunks = chunks.withColumn(
        "start", F.greatest(F.least("start", num_shingles - CHUNK_SHINGLES), F.lit(0))
    )
    keys = _band_keys(chunks, CHUNK_SHINGLES, bands)
    index_keys = keys.filter((F.col("kind") == 0) == num_shingles.isin(full_band_sizes))
    return index_keys.select("key", "template").distinct()


def _band_keys(windows: DataFrame, window_size: int, bands: int) -> DataFrame:
    """Emit three join keys per window and band: both hashes (``kind`` 0), then each hash alone."""
    rng = random.Random(_SEED)
    seeds = (
        f"struct({rng.getrandbits(31)}, {rng.getrandbits(31)})" for _ in range(bands)
    )
    banded = windows.selectExpr(
        "*", f"inline(array({', '.join(seeds)})) AS (upper, lower)"
    )
    # Clamp the indices so a window that runs past the end repeats the last shingle.
    index_exprs = [
        f"least(start + {pos}, size(shingles) - 1)" for pos in range(window_size)
    ]
    signatures = banded.withColumns(
        {
            seed_col: F.least(
                *(F.expr(f"hash(shingles[{pos}] ^ {seed_col})") for pos in index_exprs)
            )
            for seed_col in ("upper", "lower")
        }
    )
    keys = F.expr("array(shiftleft(bigint(upper), 32) ^ lower, upper, lower)")
    return signatures.select("*", F.posexplode(keys).alias("kind", "key"))


def _with_shingles(
    df: DataFrame, *passthrough_cols: Column | str, hashed: bool = False
) -> DataFrame:
    def build_shingle(start: Column) -> Column:
        words = [F.get("words", start + offset) for offset in range(SHINGLE_WORDS)]
        return F.hash(*words) if hashed else F.concat_ws(" ", *words)

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    tokenized = df.select(*passthrough_cols, _extract_words().alias("words"))
    return tokenized.withColumn("shingles", F.transform(starts, build_shingle))


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _chunk_starts(max_start: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(max_start, F.lit(0)), F.lit(CHUNK_SHINGLES))

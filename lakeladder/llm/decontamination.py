"""Detect benchmark items in a corpus, even when their numbers, names and units were changed.

Items and documents are canonicalised into templates. The items' token windows are hashed and
broadcast, then joined map-side with every window of every document. Around the hits, an item is
aligned with the document and its slots are checked for consistency. The corpus is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.llm.arrays import (
    offsets,
    parent_indices,
    concat_ranges,
    hash_rows,
    run_offsets,
    batch_slices,
)
from lakeladder.llm.documents import alias_passthrough_columns, restore_columns
from lakeladder.llm.slots import (
    NAME,
    WORD,
    Templates,
    canonicalise_texts,
    is_consistent_substitution,
)
from lakeladder.llm.tasks import text_batches, text_column
from lakeladder.session import materialize

WINDOW_TOKENS = 5
MAX_INDEX_BYTES = 8 << 20

# Keys are short enough that a passage with every fifth token changed still matches some.
_KEY_TOKENS = 3
# Sentinel key width for items that can only match an entire document.
_WHOLE_TEXT = 0
# Maximum number of tokens inserted or deleted between hits in the same passage.
_MAX_DRIFT = 3
_FILTER_SLOTS_PER_KEY = 16

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
        "changed_slots": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak of an item, ignoring case and punctuation.

    A passage leaks if it copies ``min_copied`` consecutive tokens, or all of a shorter item. It
    also leaks if it matches ``min_coverage`` of the item's template, including at least
    ``min_words`` non-slot words, and fills the slots consistently. An item of under five tokens
    must match the whole document.
    """

    min_copied: int = 13
    min_coverage: float = 0.8
    min_words: int = 5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per passage that leaks one of the ``items`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the zero-based character offsets ``start`` and ``end``,
    the ``coverage`` of the item's tokens, and the number of ``changed_slots``. Clean documents
    produce no rows, and duplicate documents produce duplicate rows. Items are deduplicated. A null
    or wordless text, in either table, matches nothing.

    About ``index_bytes`` of items are broadcast at a time, so larger benchmarks take multiple
    passes over the corpus. This does not affect the result.
    """
    leak_dfs = [
        materialize(
            alias_passthrough_columns(docs)
            .select("doc_id", leaks.alias("leaks"))
            .filter("size(leaks) > 0")
        )
        for leaks in _build_leak_columns(items, rule, index_bytes)
    ]
    return reduce(DataFrame.union, leak_dfs).select("doc_id", F.inline("leaks"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the documents in which :func:`find_leaks` finds no leaks."""
    clean_df = alias_passthrough_columns(docs)
    for pass_idx, leaks in enumerate(_build_leak_columns(items, rule, index_bytes)):
        clean_df = (materialize(clean_df) if pass_idx else clean_df).filter(
            F.size(leaks) == 0
        )
    return restore_columns(clean_df, docs)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Item templates and an inverted index from sorted ``keys`` to ``item`` and offset ``place``."""

    item_ids: list[int | None]
    templates: Templates
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    hits_needed: np.ndarray
    occupied: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, items: pa.Table, rule: LeakRule) -> _BenchmarkIndex:
        """Index each item twice: as written, then lower-cased so that names parse as words."""
        item_ids = []
        template_batches = [canonicalise_texts([])[0]]
        for batch, texts in text_batches(items.to_batches()):
            item_ids += batch["item_id"].to_pylist()
            template_batches.append(
                canonicalise_texts(
                    [form for text in texts for form in (text, text.lower())]
                )[0]
            )
        templates = Templates.joined(template_batches)
        sizes = np.diff(templates.bounds)
        item_by_token = parent_indices(templates.bounds)
        allows_substitution = (
            np.diff(offsets(templates.roles == WORD)[templates.bounds])
            >= rule.min_words
        )
        allows_substitution[1::2] = False
        item_widths, min_hits = _window_match_thresholds(
            sizes, allows_substitution, rule
        )
        # For items that only match verbatim, key slots by value like ordinary words.
        key_templates = replace(
            templates,
            roles=np.where(allows_substitution[item_by_token], templates.roles, WORD),
        )
        widths = np.unique(item_widths).tolist() or [_WHOLE_TEXT]
        chunks = (
            chunk
            for width in widths
            for chunk in _iter_window_keys(key_templates, width, item_widths == width)
        )
        keys, item_indices, positions = map(np.concatenate, zip(*chunks))
        order = np.argsort(keys)
        occupied = np.zeros(_FILTER_SLOTS_PER_KEY * len(order) + 1, bool)
        occupied[keys % len(occupied)] = True
        postings = (
            column[order].astype(np.int32) for column in (item_indices, positions)
        )
        return cls(
            item_ids, templates, keys[order], *postings, min_hits, occupied, widths
        )

    def passages(self, texts: Templates) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, item index and alignment shifts of each large enough hit cluster."""
        for hits in self._hits(texts):
            hits = hits[:, np.lexsort(hits[::-1])]
            deltas = np.diff(hits, prepend=-1)
            starts = np.flatnonzero(deltas[:2].any(axis=0) | (deltas[2] > _MAX_DRIFT))
            ends = np.append(starts, hits.shape[1])[1:]
            has_enough_hits = ends - starts >= self.hits_needed[hits[1, starts]]
            for start, end in zip(starts[has_enough_hits], ends[has_enough_hits]):
                yield hits[0, start], hits[1, start], np.unique(hits[2, start:end])

    def _hits(self, texts: Templates) -> Iterator[np.ndarray]:
        """Join windows on key and yield text indices, item indices and shifts, batched by item."""
        chunks = (
            chunk for width in self.widths for chunk in _iter_window_keys(texts, width)
        )
        keys, text_indices, positions = map(np.concatenate, zip(*chunks))
        candidates = np.flatnonzero(self.occupied[keys % len(self.occupied)])
        candidates = candidates[np.argsort(keys[candidates])]
        bounds = run_offsets(keys[candidates])
        distinct_keys = keys[candidates[bounds[:-1]]]
        entry_starts = np.searchsorted(self.keys, distinct_keys)
        entry_counts = np.searchsorted(self.keys, distinct_keys, "right") - entry_starts
        entries = concat_ranges(entry_starts, entry_counts)
        key_indices = parent_indices(offsets(entry_counts))
        order = np.argsort(self.item[entries])
        entries = entries[order]
        starts = bounds[key_indices[order]]
        counts = np.diff(bounds)[key_indices[order]]
        item_bounds = run_offsets(self.item[entries])
        for batch in batch_slices(np.diff(offsets(counts)[item_bounds]), len(keys)):
            span = slice(item_bounds[batch.start], item_bounds[batch.stop])
            windows = candidates[concat_ranges(starts[span], counts[span])]
            postings = entries[span].repeat(counts[span])
            yield np.stack(
                [
                    text_indices[windows],
                    self.item[postings],
                    positions[windows] - self.place[postings],
                ]
            )


def _build_leak_columns(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[Column]:
    """Yield a column listing each text's leaks for every broadcast-sized shard of the items."""
    spark = items.sparkSession
    items = materialize(items.selectExpr("bigint(item_id)", "text").distinct())
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / index_bytes
    )
    for shard in range(num_shards):
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        index = spark.sparkContext.broadcast(
            _BenchmarkIndex.of(shard_df.toArrow(), rule)
        )
        yield text_column(
            spark,
            partial(_find_batch_leaks, shared=index, rule=rule),
            pa.list_(_LEAK_TYPE),
        )


def _window_match_thresholds(
    sizes: np.ndarray, allows_substitution: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's window width and the minimum number of windows that a leak must match.

    In a run of matching tokens, all but the last ``width - 1`` start a window. Only items that
    allow substitution can leak across several runs: each missing token starts one, and each run
    after an insertion, which has at least ``WINDOW_TOKENS`` tokens, starts at most two.
    """
    min_covered = np.maximum(
        np.ceil(min(rule.min_coverage, 1) * sizes - 1e-9), rule.min_words
    )
    widths = np.ones_like(sizes)
    min_hits = np.ones_like(sizes)
    for width in range(1, _KEY_TOKENS + 1):
        lost_per_run = width - 1
        verbatim_hits = np.minimum(rule.min_copied, sizes) - lost_per_run
        ungapped_hits = min_covered - lost_per_run * (sizes - min_covered + 1)
        template_hits = np.ceil(
            ungapped_hits
            * (WINDOW_TOKENS - lost_per_run)
            / (WINDOW_TOKENS + lost_per_run)
        )
        hits = np.where(
            allows_substitution, np.minimum(verbatim_hits, template_hits), verbatim_hits
        )
        widths[hits > 0], min_hits[hits > 0] = width, hits[hits > 0]
    widths[sizes < WINDOW_TOKENS], min_hits[sizes < WINDOW_TOKENS] = _WHOLE_TEXT, 1
    return widths, min_hits


def _iter_window_keys(
    templates: Templates, width: int, text_mask: np.ndarray | bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the selected texts' window keys, text indices and positions for each slot variant.

    Each window is hashed both with placeholders and with literal values. A name may just be a
    capitalised word, so each name is independently hashed both ways.
    """
    sizes = np.diff(templates.bounds)
    is_whole_text = width == _WHOLE_TEXT
    width = max(width, 1)
    counts = (
        sizes * (sizes < WINDOW_TOKENS)
        if is_whole_text
        else np.maximum(sizes - width + 1, 0)
    ) * text_mask
    text_by_window = parent_indices(offsets(counts))
    window_starts = concat_ranges(templates.bounds[:-1], counts)
    tokens = (templates.canonical, templates.values)
    positions = range(width)
    name_bits, slot_bits = (
        sum(flags[window_starts + pos].view(np.uint8) << pos for pos in positions)
        for flags in (templates.roles == NAME, templates.roles != WORD)
    )
    for literal_bits in range(1 << width):
        selected = np.flatnonzero(
            (name_bits & literal_bits == literal_bits) | (slot_bits == literal_bits)
        )
        text_indices, starts = text_by_window[selected], window_starts[selected]
        columns = [tokens[literal_bits >> pos & 1][starts + pos] for pos in positions]
        keys = hash_rows([sizes[text_indices], *columns] if is_whole_text else columns)
        yield keys, text_indices, starts - templates.bounds[text_indices]


def _find_batch_leaks(
    texts: list[str], shared: Broadcast[_BenchmarkIndex], rule: LeakRule
) -> pa.Array:
    index = shared.value
    templates, starts, ends = canonicalise_texts(texts)
    leaks: list[dict[int | None, list[dict]]] = [{} for _ in texts]
    for text_idx, variant_idx, shifts in index.passages(templates):
        item_idx, is_lowercased = divmod(variant_idx, 2)
        # A lower-cased item has no name slots to validate, so only verbatim copies count.
        item_rule = replace(rule, min_coverage=math.inf) if is_lowercased else rule
        if match := _match_item(
            index.templates.of_text(variant_idx),
            templates.of_text(text_idx),
            shifts,
            item_rule,
        ):
            positions, coverage, changed_slots = match
            positions = positions + templates.bounds[text_idx]
            item_id = index.item_ids[item_idx]
            start = starts[positions].min()
            end = ends[positions].max()
            leak = dict(
                zip(_LEAK_TYPE.names, (item_id, start, end, coverage, changed_slots))
            )
            leaks[text_idx].setdefault(item_id, []).append(leak)
    results = [
        [leak for group in by_item.values() for leak in _drop_overlapping_leaks(group)]
        for by_item in leaks
    ]
    return pa.array(results, pa.list_(_LEAK_TYPE))


def _match_item(
    item: Templates, text: Templates, shifts: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, float, int] | None:
    """Return matched text positions, coverage and changed slot count, or None if not a leak."""
    size = len(item.values)
    alignment = np.full(size, -1)
    best_score = 0
    longest_copy = 0
    run_alignment = alignment.copy()
    for shift in shifts:
        positions = np.arange(max(0, -shift), min(size, len(text.values) - shift))
        is_exact = item.values[positions] == text.values[positions + shift]
        is_match = is_exact | (
            item.roles[positions] == text.roles[positions + shift]
        ) & (item.roles[positions] != WORD)
        longest_copy = max(longest_copy, _run_lengths(is_exact).max())
        run_positions = positions[_run_lengths(is_match) >= WINDOW_TOKENS]
        run_alignment[run_positions] = run_positions + shift
        if is_match.sum() + is_exact.mean() > best_score:
            alignment[:], best_score = -1, is_match.sum() + is_exact.mean()
            alignment[positions[is_match]] = positions[is_match] + shift
    # Keep all matches from the best shift, but only long runs from the others (past an insertion).
    alignment = np.where(alignment >= 0, alignment, run_alignment)

    positions = np.flatnonzero(alignment >= 0)
    roles = item.roles[positions]
    original = item.values[positions]
    observed = text.values[alignment[positions]]
    is_covered = (
        len(positions) / size >= rule.min_coverage
        and (roles == WORD).sum() >= rule.min_words
    )
    if (
        longest_copy >= min(rule.min_copied, size)
        or is_covered
        and is_consistent_substitution(roles, original, observed)
    ):
        return alignment[positions], len(positions) / size, (original != observed).sum()
    return None


def _run_lengths(flags: np.ndarray) -> np.ndarray:
    """Return the length of the run containing each true flag, and zero for false flags."""
    run_ids = np.cumsum(~flags)
    return np.bincount(run_ids, flags)[run_ids] * flags


def _drop_overlapping_leaks(leaks: list[dict]) -> list[dict]:
    """Sort one item's leaks by start offset, keeping the higher coverage where two overlap."""
    disjoint_leaks: list[dict] = []
    for leak in sorted(leaks, key=lambda leak: leak["start"]):
        if not disjoint_leaks or leak["start"] >= disjoint_leaks[-1]["end"]:
            disjoint_leaks.append(leak)
        elif leak["coverage"] > disjoint_leaks[-1]["coverage"]:
            disjoint_leaks[-1] = leak
    return disjoint_leaks

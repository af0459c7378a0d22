"""Fuzzy line deduplication: keep one occurrence per connected component of similar lines.

Lines are normalised and exact duplicates are collapsed before any search. The distinct lines are
joined on pigeonhole blocks of their SimHash, first across the Spark cluster and then on finer
blocks within each task. Many similar lines fall outside that Hamming radius, so lines are also
joined on MinHash bands. Text is fetched only for candidates, which are verified by edit similarity.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.llm import line_bands, simhash
from lakeladder.llm.arrays import (
    union_groups,
    splitmix64,
    factorize_hashes,
    offsets,
    parent_indices,
    concat_ranges,
    hash_rows,
    run_offsets,
    distinct_per_group,
    batch_slices,
    sums,
)
from lakeladder.llm.bk_trees import hamming_distance
from lakeladder.llm.characters import DIGIT, CharBuffer
from lakeladder.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    deduplicate_by_key,
    alias_passthrough_columns,
    restore_columns,
    with_bloom_filter_flag,
)
from lakeladder.llm.line_links import cluster_similar_lines
from lakeladder.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    materialise,
    stored_briefly,
    text_batches,
)
from lakeladder.operators.joins import lookup_join
from lakeladder.session import configured, shuffle_partitions

MAX_DISTANCE = 6
MIN_SIMILARITY = 0.8
SHARD_WEIGHT = 32_768
# A task can hold far more lines without their text, and larger buckets need fewer hash tables.
SIFTED_AT_ONCE = 1 << 21

_PLACE = f"struct<doc: {DOC_KEY_TYPE}, line_no: int, digest: long, fingerprint: long>"
_HASHED = f"{line_bands.SIGNATURES}, places array<{_PLACE}>"
_BLOCK = "table int, shard long, node array<long>, fingerprint array<long>"
_SUSPECT = "node long, fingerprint long, bucket long, cluster long"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark otherwise checks the batch size after every row, which dominates the cost for tiny rows.
_UNMEASURED_BATCHES = {_BATCH_BYTES: str(2**31 - 1)}
# Each batch of lines is split into one block per shard, so it needs far more rows than shards.
_LONG_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(1 << 17)}
# Text and signature rows are large, so a default-sized batch would not fit in the CPU cache.
_SMALL_BATCHES = {
    _BATCH_BYTES: str(3 << 19),
    "spark.sql.parquet.columnarReaderBatchSize": "32",
}
# Hashes do not compress.
_UNCOMPRESSED = {"spark.sql.parquet.compression.codec": "uncompressed"}
_CHARS_PER_WEIGHT = 512
_BUCKETS_PER_SHARD = 8
_SHARDS_PER_TASK = 4
# Between these line lengths the trigram weight decays to zero, leaving only word features.
_SHORT_LINE, _LONG_LINE = 128, 288
# Longer runs sharing the coarse and fine block may be one cluster, so skip enumerating their pairs.
_LONGEST_PAIRED_RUN = 160
_RUN_LENGTH = 64
_LINES_PER_PAGE = 16
_BYTES_SPLIT_AT_ONCE = 1 << 21
_PAIRS_AT_ONCE = 1 << 17
_ROWS_IN_CACHE = 1 << 17
_CHARS_IN_CACHE, _CHARS_PER_LINE = 1 << 17, 32


def dedup_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    shard_weight: int = SHARD_WEIGHT,
) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, remaining ``text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and each line is normalised to lowercase words separated by single
    spaces. Two lines are linked if their edit similarity is at least ``min_similarity`` and they
    are a candidate pair, either from :mod:`line_bands` or from fingerprints within ``max_distance``
    bits. Each connected component keeps the earliest line of the document with the smallest ID;
    null IDs sort last. Lines without a letter or digit are always kept. Null text stays null and
    has no lines. Rows with the same ID and text are one document and are returned once.
    ``shard_weight`` limits the lines per task and does not affect the result.
    """
    rows = _remove_duplicate_lines(docs, max_distance, min_similarity, shard_weight)
    return rows.select("doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    shard_weight: int = SHARD_WEIGHT,
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate text as in :func:`dedup_lines` and drop documents that lose all their words.

    If ``length_column`` exists, it is updated to the character count of the new text.
    """
    rows = _remove_duplicate_lines(docs, max_distance, min_similarity, shard_weight)
    for name, (alias, dtype) in zip(
        docs.columns, alias_passthrough_columns(docs).dtypes
    ):
        if name == length_column:
            rows = rows.withColumn(alias, F.length("text").cast(dtype))
    return restore_columns(rows.filter("array_size(kept) > 0 OR n_removed = 0"), docs)


def normalise_lines(lines: list[str]) -> CharBuffer:
    """Normalise each line to lowercase alphanumeric words separated by single spaces."""
    chars = CharBuffer.of(lines)
    code_points = _normalisation_table().take(chars.points)
    in_word = code_points != ord(" ")
    # Keep one space after each word. The last space of a line becomes its line feed.
    keep = in_word | np.roll(in_word, 1)
    sizes = sums(keep, chars.bounds, np.uint32)
    keep[chars.bounds[:-1][sizes == 0]] = True
    code_points = code_points[keep]
    bounds = offsets(np.maximum(sizes, 1))
    code_points[bounds[1:] - 1] = ord("\n")
    return CharBuffer(code_points, bounds)


def line_fingerprints(lines: CharBuffer) -> np.ndarray:
    """Compute the SimHash of each normalised line's distinct words and character trigrams.

    Trigrams make short lines robust to typos, but even unrelated long lines share most of their
    trigrams, so the trigram weight decays with line length.
    """
    lengths = np.diff(lines.bounds) - 1

    def count_votes(
        line_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        features, bounds = distinct_per_group(
            line_idx, lines.hashes(starts, ends), len(lengths)
        )
        return simhash.bit_votes(splitmix64(features), bounds)

    words = lines.words()
    weights = np.interp(lengths, [_SHORT_LINE, _LONG_LINE], [1, 0])
    counts = np.maximum(lengths - 2, 0) * (weights > 0)
    starts = concat_ranges(lines.bounds[:-1], counts)
    trigram_votes = (
        count_votes(parent_indices(offsets(counts)), starts, starts + 3)
        * weights[:, None]
    )
    return simhash.votes_to_fingerprints(
        count_votes(words.owner, words.starts, words.ends) + trigram_votes
    )


@cache
def _normalisation_table() -> np.ndarray:
    """Build a lookup table mapping letters and digits to lowercase, and all else to a space."""
    all_chars = CharBuffer(np.arange(sys.maxunicode + 1), offsets([sys.maxunicode + 1]))
    return np.where(
        all_chars.kinds >= DIGIT, all_chars.lower.points, np.uint32(ord(" "))
    )


def _remove_duplicate_lines(
    docs: DataFrame, radius: int, similarity: float, shard_weight: int
) -> DataFrame:
    if not 0 <= similarity <= 1:
        raise ValueError("The similarity must be between 0 and 1.")
    rows = alias_passthrough_columns(docs).withColumn("doc", doc_key())
    hash_fn = partial(_hash_lines, similarity=similarity)
    signatures = map_batches(rows.select("doc", "text"), hash_fn, _HASHED)
    # The signatures are larger than the documents, so delete them before shuffling the documents.
    with stored_briefly(
        signatures, settings=_SMALL_BATCHES | _UNCOMPRESSED
    ) as stored_signatures:
        distinct_lines = _distinct_normalised_lines(
            stored_signatures.select(F.inline("places"))
        )
        band_candidates = _find_band_candidates(
            stored_signatures, distinct_lines, similarity
        )
    with configured(docs.sparkSession, _UNMEASURED_BATCHES | _LONG_BATCHES):
        candidates = _find_simhash_candidates(distinct_lines, radius).unionByName(
            band_candidates, allowMissingColumns=True
        )
    nodes = candidates.select("node")
    candidate_lines = materialise(
        with_bloom_filter_flag(distinct_lines, nodes)
        .filter("listed")
        .join(nodes, "node", "semi")
    )
    with_text = materialise(
        _merge_related_buckets(candidates).join(
            _fetch_line_texts(candidate_lines, rows), "node"
        )
    )
    groups = _verified_groups(with_text, radius, similarity, shard_weight)
    lines_to_keep = _select_lines_to_keep(
        distinct_lines, candidate_lines.join(groups, "node")
    )
    return _rebuild_texts(
        deduplicate_by_key(rows, "doc").join(lines_to_keep, "doc", "left")
    )


def _distinct_normalised_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line's ``node``, ``digest``, ``fingerprint`` and ``first`` position."""
    return materialise(
        lines.groupBy("digest", "fingerprint")
        .agg(F.min(F.struct("doc", "line_no")).alias("first"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "fingerprint",
            "first",
        )
    )


def _find_simhash_candidates(distinct_lines: DataFrame, radius: int) -> DataFrame:
    """Return a row for each line and ``bucket`` in which it has a SimHash neighbour to verify."""
    count = distinct_lines.count()
    masks = simhash.table_masks(radius, count, SIFTED_AT_ONCE // _BUCKETS_PER_SHARD)
    skewed = simhash.assign_buckets(
        distinct_lines, masks, count, SIFTED_AT_ONCE
    ).filter("parts > 1")
    # Each skewed bucket exceeds one task's capacity, so there are few enough to collect.
    key = F.col("fingerprint").bitwiseAND(F.get(F.lit(masks), "table"))
    skewed_keys = [
        tuple(row) for row in skewed.select("table", key).distinct().collect()
    ]

    def find_candidates(members: DataFrame, *keys: str) -> DataFrame:
        projected = members.select(*keys, "node", "fingerprint", "table")
        filter_fn = partial(_filter_with_neighbours, masks=masks, radius=radius)
        return map_groups(projected, [*keys], filter_fn, _SUSPECT)

    # A task holding a whole bucket can split it into clusters with no neighbour pairs between them.
    unskewed = _search_unskewed_buckets(
        distinct_lines, count, masks, radius, skewed_keys
    )
    clustered = materialise(
        unskewed.drop("bucket").withColumnRenamed("cluster", "bucket")
    )
    if not skewed_keys:
        return clustered
    # Only lines with no neighbour in their own shard need to probe the bucket's other shards.
    matched = materialise(find_candidates(skewed, "shard"))
    unmatched = materialise(skewed.join(matched, ["node", "bucket"], "anti"))
    probe_groups = _group_index_and_probe_rows(
        skewed, simhash.replicate_probes(unmatched, SIFTED_AT_ONCE)
    )
    matched = matched.union(find_candidates(probe_groups, "shard", "party")).drop(
        "cluster"
    )
    return clustered.union(materialise(matched.distinct()))


def _search_unskewed_buckets(
    distinct_lines: DataFrame,
    count: int,
    masks: np.ndarray,
    radius: int,
    crowded: list[tuple[int, int]],
) -> DataFrame:
    """Search all buckets except the skewed ones, listed in ``crowded`` as (table, key) pairs.

    Lines are shuffled in blocks, as Spark's per-row overhead is about the cost of searching a line.
    """
    tasks_per_table = shuffle_partitions(distinct_lines.sparkSession) / len(masks)
    shards = math.ceil(max(count / SIFTED_AT_ONCE, _SHARDS_PER_TASK * tasks_per_table))
    partition_fn = partial(
        _partition_into_blocks, masks=masks, shards=shards, crowded=crowded
    )
    blocks = map_batches(
        distinct_lines.select("node", "fingerprint"), partition_fn, _BLOCK
    )

    def search_shard(shard_blocks: pa.Table) -> pa.Table:
        return _filter_with_neighbours(_unpack_blocks(shard_blocks), masks, radius)

    return map_groups(blocks, ["table", "shard"], search_shard, _SUSPECT)


def _find_band_candidates(
    signatures: DataFrame, distinct_lines: DataFrame, similarity: float
) -> DataFrame:
    """Return a row for each line, ``shingle`` size and LSH ``bucket`` with a match to verify."""
    passes = line_bands.find_lsh_candidates(signatures, similarity)
    with stored_briefly(*passes, settings=_SMALL_BATCHES) as candidates:
        matched = candidates.distinct().join(distinct_lines, "digest")
        return materialise(matched.select("node", "fingerprint", "bucket", "shingle"))


def _merge_related_buckets(candidates: DataFrame) -> DataFrame:
    """Merge buckets with the same minimum node into one ``bucket``; ``seats`` lists the originals.

    Similar lines collide in many buckets. Merging lets them be shuffled and verified only once.
    """
    min_nodes = candidates.groupBy("bucket").agg(F.min("node").alias("founder"))
    return (
        lookup_join(candidates, min_nodes, "bucket")
        .repartition("node")
        .groupBy("node", "fingerprint", "founder")
        .agg(F.collect_list(F.struct("shingle", "bucket")).alias("seats"))
        .select("node", "fingerprint", F.xxhash64("founder").alias("bucket"), "seats")
    )


def _verified_groups(
    lines: DataFrame, radius: int, similarity: float, limit: int
) -> DataFrame:
    def find_links(index_rows: DataFrame, probe_rows: DataFrame) -> DataFrame:
        verify_fn = partial(_build_verified_links, radius=radius, similarity=similarity)
        return map_groups(
            _group_index_and_probe_rows(index_rows, probe_rows),
            ["shard", "party"],
            verify_fn,
            simhash.LINKS_SCHEMA,
        )

    weighted = lines.withColumn("weight", F.ceil(F.length("line") / _CHARS_PER_WEIGHT))
    total_weight = weighted.agg(F.sum("weight")).first()[0] or 0
    return simhash.find_linked_components(
        simhash.assign_shards(weighted, total_weight, limit), find_links, limit
    )


def _fetch_line_texts(distinct_lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``line`` text, read from the document where it first occurs."""
    lines_by_doc = distinct_lines.groupBy("first.doc").agg(
        F.collect_list(F.struct("node", "first.line_no")).alias("wanted")
    )
    return (
        with_bloom_filter_flag(rows, distinct_lines.select("first.doc.doc_id"))
        .filter("listed")
        .join(lines_by_doc, "doc")
        .select("wanted", F.split("text", "\n").alias("lines"))
        .select("lines", F.inline("wanted"))
        .selectExpr("node", "lines[line_no] AS line")
    )


def _select_lines_to_keep(distinct_lines: DataFrame, linked: DataFrame) -> DataFrame:
    """Return the first-occurrence line numbers per ``doc``, keeping only the earliest per group.

    Uses an XOR bitmap: a line's bit is toggled once for being a first occurrence, again if it is
    linked, and again if it is its group's canonical line.
    """
    canonical = linked.groupBy("group_id").agg(F.min("first").alias("first"))
    toggles = reduce(
        DataFrame.union,
        (df.select("first.*") for df in (distinct_lines, linked, canonical)),
    )
    bitmaps = toggles.groupBy(
        "doc", F.expr(f"line_no - line_no % {_LINES_PER_PAGE} AS start")
    ).agg(F.expr(f"bit_xor(shiftleft(1, line_no % {_LINES_PER_PAGE})) AS bits"))
    line_range = f"sequence(start, start + {_LINES_PER_PAGE - 1})"
    keep_idx = F.expr(f"filter({line_range}, at -> getbit(bits, at - start) = 1)")
    return bitmaps.groupBy("doc").agg(F.flatten(F.collect_list(keep_idx)).alias("kept"))


def _rebuild_texts(rows: DataFrame) -> DataFrame:
    """Rebuild each text from its ``kept`` lines and any lines that contain no words."""
    keep_idx = F.coalesce("kept", F.array())
    other_idx = F.array_except(F.expr("sequence(0, array_size(lines) - 1)"), keep_idx)
    wordless_idx = F.filter(
        other_idx, lambda i: ~F.get("lines", i).rlike(r"[\p{L}\p{M}\p{N}]")
    )
    output_idx = F.concat(keep_idx, wordless_idx)
    return (
        rows.withColumn("lines", F.split("text", "\n"))
        .withColumn("staying", F.sort_array(output_idx))
        .withColumn(
            "text", F.array_join(F.expr("transform(staying, at -> lines[at])"), "\n")
        )
        .withColumn("n_lines", F.expr("nvl(array_size(lines), 0L)"))
        .withColumn("n_removed", F.expr("n_lines - nvl(array_size(staying), 0)"))
    )


def _group_index_and_probe_rows(
    index_rows: DataFrame, probe_rows: DataFrame
) -> DataFrame:
    """Combine the index and probe rows for each pair of ``shard`` and probe group (``party``)."""
    # Each pair is a whole task's work, so the list is small enough to broadcast at any row count.
    replicated = index_rows.join(
        F.broadcast(probe_rows.select("shard", "party").distinct()), "shard"
    )
    return replicated.unionByName(probe_rows.filter("party != shard"))


def _iter_line_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"].cast(pa.large_binary()))
            .fill_null(0)
            .to_numpy()
        )
        line_batches = (
            _split_lines(batch[rows])
            for rows in batch_slices(sizes, _BYTES_SPLIT_AT_ONCE)
        )
        yield from text_batches(line_batches, 2 * _BYTES_SPLIT_AT_ONCE)


def _iter_normalised_batches(lines: list[str]) -> Iterator[CharBuffer]:
    sizes = np.array([len(line) + _CHARS_PER_LINE for line in lines])
    return (
        normalise_lines(lines[batch]) for batch in batch_slices(sizes, _CHARS_IN_CACHE)
    )


def _split_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Explode documents into one row per line, with ``doc``, ``line_no`` and undecoded ``text``."""
    lines = pc.split_pattern(docs["text"].cast(pa.large_binary()), "\n")
    bounds = lines.offsets.to_numpy()
    doc_idx = parent_indices(bounds)
    line_no = (np.arange(len(doc_idx)) - bounds[doc_idx]).astype(np.int32)
    columns = {
        "doc": docs["doc"].take(doc_idx),
        "line_no": line_no,
        "text": lines.flatten(),
    }
    return pa.record_batch(columns)


def _hash_lines(batches: Batches, similarity: float) -> Batches:
    """Yield signature rows, spreading each batch's first occurrences evenly over ``places``."""
    for positions, texts in _iter_line_batches(batches):
        normalised, occurrences = _first_occurrences(positions, texts)
        digests = occurrences.field("digest").to_numpy()
        if signatures := list(
            line_bands.compute_signatures(normalised, digests, similarity)
        ):
            bounds = (
                np.arange(len(signatures) + 1) * len(occurrences) // len(signatures)
            )
            rows = pa.RecordBatch.from_pylist(signatures)
            yield rows.append_column(
                "places", pa.ListArray.from_arrays(bounds, occurrences)
            )


def _first_occurrences(
    positions: pa.RecordBatch, texts: list[str]
) -> tuple[list[str], pa.StructArray]:
    """Return the distinct non-empty normalised lines and each one's first ``_PLACE`` struct."""
    normalised, hashes = [], []
    for lines in _iter_normalised_batches(texts):
        starts = lines.bounds[:-1]
        ends = lines.bounds[1:] - 1
        normalised += lines.strings(starts, ends)
        hashes.append(
            [lines.hashes(starts, ends).view(np.int64), line_fingerprints(lines)]
        )
    digests, fingerprints = np.hstack(hashes)
    keys = pa.Table.from_batches([positions.select(["doc", "line_no"])]).flatten()
    order = pc.sort_indices(
        keys, [(i, "ascending") for i in range(keys.num_columns)]
    ).to_numpy()
    order = order[np.fromiter(map(bool, normalised), bool)[order]]
    first_idx = order[
        np.unique(hash_rows([digests, fingerprints])[order], return_index=True)[1]
    ]
    first_idx.sort()
    columns = [positions["doc"], positions["line_no"], digests, fingerprints]
    occurrences = pa.StructArray.from_arrays(
        columns, ["doc", "line_no", "digest", "fingerprint"]
    )
    return [normalised[i] for i in first_idx.tolist()], occurrences.take(first_idx)


def _partition_into_blocks(
    batches: Batches, masks: np.ndarray, shards: int, crowded: list[tuple[int, int]]
) -> Batches:
    """Hash-partition each batch into one ``_BLOCK`` per table and shard, skipping skewed keys."""
    skewed_keys = [
        [key for key_table, key in crowded if key_table == table]
        for table in range(len(masks))
    ]
    for batch in batches:
        for table, mask in enumerate(masks):
            keys = batch["fingerprint"].to_numpy() & mask
            shard_ids = (splitmix64(keys) % shards).astype(np.int64)
            idx = np.flatnonzero(~np.isin(keys, skewed_keys[table]))
            idx = idx[np.argsort(shard_ids[idx])]
            bounds = run_offsets(shard_ids[idx])
            blocks = {"table": np.full(len(bounds) - 1, table, np.int32)}
            blocks["shard"] = shard_ids[idx[bounds[:-1]]]
            for name in ("node", "fingerprint"):
                blocks[name] = pa.ListArray.from_arrays(bounds, batch[name].take(idx))
            yield pa.record_batch(blocks)


def _unpack_blocks(blocks: pa.Table) -> pa.Table:
    """Flatten blocks into one row per line, with ``node``, ``fingerprint`` and ``table``."""
    members = {name: pc.list_flatten(blocks[name]) for name in ("node", "fingerprint")}
    sizes = pc.list_value_length(blocks["node"]).to_numpy()
    return pa.table(members | {"table": blocks["table"].to_numpy().repeat(sizes)})


def _filter_with_neighbours(
    members: pa.Table, masks: np.ndarray, radius: int
) -> pa.Table:
    """Return the members with a SimHash neighbour in their bucket that no earlier table covers.

    Such neighbours are assigned the same ``cluster``.
    """
    fingerprints = members["fingerprint"].to_numpy()
    tables = members["table"].to_numpy()
    buckets = hash_rows([tables, fingerprints & masks[tables]]).view(np.int64)
    bucket_codes = factorize_hashes(buckets)[0]
    clusters = np.empty(members.num_rows, np.int64)
    sizes = np.bincount(bucket_codes)
    for batch in batch_slices(sizes, _ROWS_IN_CACHE):
        idx = np.flatnonzero(
            (bucket_codes >= batch.start) & (bucket_codes < batch.stop)
        )
        fine_masks = simhash.table_masks(
            radius, sizes[batch].max(), _RUN_LENGTH, woven=True
        )
        columns = buckets[idx], fingerprints[idx], tables[idx]
        clusters[idx] = idx[
            _cluster_by_finer_blocks(*columns, masks, fine_masks, radius)
        ]
    idx = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
    candidates = members.select(["node", "fingerprint"]).take(idx)
    candidates = candidates.append_column("bucket", [buckets[idx]])
    return candidates.append_column("cluster", members["node"].take(clusters[idx]))


def _cluster_by_finer_blocks(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    tables: np.ndarray,
    masks: np.ndarray,
    fine_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Label each member with the index of the first member of its cluster.

    Pairs in a long run are not enumerated, so all members with a neighbour there form one cluster.
    """
    clusters = np.arange(len(buckets))
    for mask in fine_masks:
        keys = splitmix64(buckets ^ (fingerprints & mask)).astype(np.uint16)
        order = np.argsort(keys, kind="stable")
        bounds = run_offsets(keys[order])
        is_long = np.diff(bounds) > _LONGEST_PAIRED_RUN
        short_run_idx = order[~is_long.repeat(np.diff(bounds))]
        left, right = short_run_idx[
            _close_pairs(keys[short_run_idx], fingerprints[short_run_idx], radius)
        ]
        is_new = buckets[left] == buckets[right]
        diff_bits = fingerprints[left] ^ fingerprints[right]
        for table, table_mask in enumerate(masks):
            is_new &= (diff_bits & table_mask != 0) | (tables[left] <= table)
        links = [(left[is_new], right[is_new])]
        for run in (order[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(is_long)):
            matched = run[_has_near_neighbour(fingerprints[run], radius)]
            links.append((matched[:1].repeat(len(matched)), matched))
        clusters = union_groups(clusters, *np.hstack(links))
    return clusters


def _has_near_neighbour(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of fingerprints with a neighbour within ``radius``, probing unmatched ones."""
    has_match = np.zeros(len(fingerprints), bool)
    step = _PAIRS_AT_ONCE // len(fingerprints) + 1
    for start in range(0, len(has_match), step):
        if len(probes := start + np.flatnonzero(~has_match[start : start + step])):
            is_close = (
                hamming_distance(fingerprints[probes, None], fingerprints) <= radius
            )
            is_close[np.arange(len(probes)), probes] = False
            has_match[probes[is_close.any(axis=1)]] = has_match[
                is_close.any(axis=0)
            ] = True
    return has_match


def _close_pairs(keys: np.ndarray, fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Self-join on sorted keys, comparing fingerprints at increasing gaps against ``radius``.

    Runs are ordered longest first, so those longer than a given gap form one contiguous slice.
    """
    bounds = run_offsets(keys)
    sizes = np.diff(bounds)
    longest_first = np.argsort(-sizes)
    order = concat_ranges(bounds[longest_first], sizes[longest_first])
    reordered = fingerprints[order]
    matches = [order[:0]]
    counts = len(keys) - np.bincount(sizes, weights=sizes).cumsum().astype(np.int64)
    for gap, count in enumerate(counts[1:-1], start=1):
        matches.append(
            np.flatnonzero(
                hamming_distance(reordered[: count - gap], reordered[gap:count])
                <= radius
            )
        )
    left = np.concatenate(matches)
    gaps = parent_indices(offsets([len(idx) for idx in matches]))
    pairs = order[np.stack([left, left + gaps])]
    return pairs[:, keys[pairs[0]] == keys[pairs[1]]]


def _build_verified_links(
    members: pa.Table, radius: int, similarity: float
) -> pa.Table:
    """Return spanning links for candidates that share an original bucket and pass verification."""
    lines = []
    for _, texts in text_batches(
        members.select(["line"]).rename_columns(["text"]).to_batches()
    ):
        for chars in _iter_normalised_batches(texts):
            lines += chars.strings(chars.bounds[:-1], chars.bounds[1:] - 1)
    bucket_lists = members["seats"].combine_chunks()
    memberships = pa.Table.from_struct_array(bucket_lists.flatten())
    order = pc.sort_indices(
        memberships, [("shingle", "ascending"), ("bucket", "ascending")]
    )
    memberships = memberships.take(order)
    member_idx = bucket_lists.value_parent_indices().take(order).to_numpy()
    for name in ("node", "fingerprint"):
        memberships = memberships.append_column(name, members[name].take(member_idx))
    groups = cluster_similar_lines(
        memberships, [lines[i] for i in member_idx.tolist()], radius, similarity
    )
    return simhash.spanning_links(memberships["node"].to_numpy(), groups)

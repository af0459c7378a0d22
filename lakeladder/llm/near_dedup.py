"""Near-duplicate document detection using SimHash and BK-tree search.

Fingerprints are deduplicated before searching. With a single tree, every query would traverse
nearly all nodes, so each pigeonhole bucket has its own tree and a query searches only the trees for
its buckets. A shard's trees are serialized as one row. These rows are broadcast if together they
fit the session's broadcast threshold, and otherwise shuffled to the search tasks by a join.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.llm import simhash
from lakeladder.llm.arrays import union_groups, offsets
from lakeladder.llm.bk_trees import BKForest
from lakeladder.llm.documents import (
    doc_key,
    deduplicate_by_key,
    alias_passthrough_columns,
    restore_columns,
    with_bloom_filter_flag,
)
from lakeladder.llm.tasks import Batches, map_batches, map_groups, text_column
from lakeladder.operators.joins import lookup_join
from lakeladder.operators.sizes import broadcast_threshold
from lakeladder.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 2048

_HASH_SEED = 42
_TREE_SIZE = 128
_FOREST_SCHEMA = "buckets array<long>, fingerprints array<long>, parents array<int>, edges array<byte>"
# A node's four values take 21 bytes. The rest is the amortized overhead of its shard's row.
_NODE_BYTES = 32


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. A component's id is its smallest document id, which is null only if all are.
    Null, empty and blank texts have fingerprint zero and are linked like any other text. Duplicate
    rows are preserved. ``shard_size`` does not affect the result.
    """
    grouped_df = _with_duplicate_groups(docs, shingle_words, max_distance, shard_size)
    return grouped_df.selectExpr(
        "doc.doc_id", "fingerprint", "nvl(first, doc).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`near_duplicates`.

    Null ids sort last. Ties are broken by a hash of the text, and duplicate rows are returned
    only once.
    """
    duplicates_df = _with_duplicate_groups(
        docs, shingle_words, max_distance, shard_size
    ).filter("first IS NOT NULL")
    duplicates_df = materialize(duplicates_df.selectExpr("doc", "doc = first AS stays"))
    flagged_df = with_bloom_filter_flag(
        alias_passthrough_columns(docs), duplicates_df.select("doc.doc_id")
    )
    candidates_df = deduplicate_by_key(
        flagged_df.filter("listed").withColumn("doc", doc_key()), "doc"
    )
    deduped_df = candidates_df.join(
        duplicates_df.filter("NOT stays").distinct(), "doc", "anti"
    )
    return restore_columns(
        flagged_df.filter("NOT listed").unionByName(deduped_df.drop("doc")), docs
    )


def shingle_fingerprints(texts: list[str], shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text's word shingles, including repeated shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    hashes = []
    for text in texts:
        words = text.encode().lower().split()
        shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
        )
        hashes.append(np.fromiter(digests, np.uint64))
    votes = simhash.bit_votes(
        np.concatenate(hashes), offsets([len(doc_hashes) for doc_hashes in hashes])
    )
    return pa.array(simhash.votes_to_fingerprints(votes))


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's ``doc`` key, its ``fingerprint`` and its group's smallest key, ``first``.

    ``first`` is null for rows with no duplicates.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    spark = docs.sparkSession
    fingerprint_fn = partial(shingle_fingerprints, shingle_words=shingle_words)
    fingerprint = text_column(spark, fingerprint_fn, pa.int64()).alias("fingerprint")
    hashed_df = materialize(
        alias_passthrough_columns(docs).select(doc_key().alias("doc"), fingerprint)
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), F.count("*").alias("rows")
        )
    )

    num_nodes = distinct_df.count()
    masks = simhash.table_masks(radius, num_nodes, _TREE_SIZE)
    nodes_df = distinct_df.selectExpr("fingerprint AS node", "fingerprint")
    can_broadcast = num_nodes * len(masks) * _NODE_BYTES <= broadcast_threshold(spark)
    find_links = partial(_search_trees, radius=radius, broadcast=can_broadcast)
    groups_df = simhash.find_linked_components(
        simhash.assign_buckets(nodes_df, masks, num_nodes, shard_size),
        find_links,
        shard_size,
    )

    duplicates_df = materialize(
        distinct_df.join(
            groups_df.toDF("fingerprint", "group_id"), "fingerprint", "left"
        )
        .filter("group_id IS NOT NULL OR rows > 1")
        .selectExpr("fingerprint", "doc", "nvl(group_id, fingerprint) AS group_id")
    )
    min_keys_df = duplicates_df.groupBy("group_id").agg(F.min("doc").alias("first"))
    canonical_df = lookup_join(duplicates_df, min_keys_df, "group_id").select(
        "fingerprint", "first"
    )
    return lookup_join(hashed_df, canonical_df, "fingerprint")


def _search_trees(
    hosts: DataFrame, visitors: DataFrame, radius: int, broadcast: bool
) -> DataFrame:
    hosts = hosts.select("shard", "bucket", "fingerprint")
    trees_df = map_groups(
        hosts, ["shard"], _build_forest, f"shard long, {_FOREST_SCHEMA}"
    )
    queries = F.collect_list(F.struct("bucket", "fingerprint")).alias("queries")
    probes_df = visitors.groupBy("shard", "party").agg(queries)
    searches_df = probes_df.join(
        trees_df.hint("broadcast" if broadcast else "merge"), "shard"
    )
    return map_batches(
        searches_df, partial(_search_batches, radius=radius), simhash.LINKS_SCHEMA
    )


def _build_forest(members: pa.Table) -> pa.Table:
    forest = BKForest.grow(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )
    arrays = {name: pa.array([values]) for name, values in vars(forest).items()}
    return pa.table({"shard": members["shard"][:1], **arrays})


def _search_batches(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            forest = BKForest(
                *(row[name].values.to_numpy() for name in BKForest.__match_args__)
            )
            buckets, queries = (
                field.to_numpy() for field in row["queries"].values.flatten()
            )
            nodes, inverse = np.unique(
                np.append(queries, forest.fingerprints), return_inverse=True
            )
            groups = np.arange(len(nodes))
            for query_idx, match_idx in forest.neighbours(buckets, queries, radius):
                groups = union_groups(
                    groups, inverse[query_idx], inverse[len(queries) + match_idx]
                )
            yield from simhash.spanning_links(nodes, groups).to_batches()

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeladder.llm import queries
from lakeladder.llm.packing import pack_by_mixture
from lakeladder.llm.round_robin import (
    UNITS_PER_TOKEN,
    NestedRoundRobin,
    RoundRobin,
    allocate_quanta,
)
from lakeladder.llm.tokenizing import Encoder, shared_encoder, tokenizer_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
FRAGMENTS = [*" \n\t\r \u0085 .,!'aZé9ß漢😀", "  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


def reference_weighted_interleave(sizes, weights, cycle_tokens):
    remaining = sizes.copy()
    deficits = np.zeros_like(sizes)
    stream = []
    while remaining.any():
        quanta = allocate_quanta(remaining, weights, cycle_tokens)
        num_active_queues = np.count_nonzero(remaining)
        while np.count_nonzero(remaining) == num_active_queues:
            for queue, quantum in enumerate(quanta):
                deficits[queue] += quantum
                while remaining[queue] and deficits[queue] >= UNITS_PER_TOKEN:
                    deficits[queue] -= UNITS_PER_TOKEN
                    remaining[queue] -= 1
                    stream.append(queue)
    return stream


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_chunked_encoding_matches_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist() for ids in encoder.encode(texts)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    queues=st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 9)), min_size=1, max_size=5
    ),
    data=st.data(),
)
def test_round_robin_matches_reference_from_any_offset(queues, data):
    sizes, weights = np.array(queues).T
    cycle_tokens = data.draw(st.integers(1, 12))
    scheduler = RoundRobin(sizes, weights.astype(float), cycle_tokens)
    stream = reference_weighted_interleave(sizes, weights.astype(float), cycle_tokens)
    start, stop = sorted(data.draw(st.integers(0, len(stream))) for _ in range(2))
    assert scheduler.queues_between(start, stop).tolist() == stream[start:stop]
    queue_offsets = np.array(
        [stream[:i].count(queue) for i, queue in enumerate(stream)], int
    )
    assert scheduler.position_of(np.array(stream, int), queue_offsets).tolist() == list(
        range(len(stream))
    )


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=20), st.integers(1, 12), st.data()
)
def test_nested_round_robin_emits_each_token_once_and_resumes_from_any_offset(
    sizes, cycle_tokens, data
):
    scheduler = NestedRoundRobin(np.array(sizes), cycle_tokens)
    stream = scheduler.queues_between(0, sum(sizes))
    positions = np.arange(sum(sizes))
    assert np.bincount(stream, minlength=len(sizes)).tolist() == sizes
    start, stop = sorted(data.draw(st.integers(0, len(stream))) for _ in range(2))
    assert scheduler.queues_between(start, stop).tolist() == stream[start:stop].tolist()
    queue_offsets = np.array(
        [(stream[:i] == queue).sum() for i, queue in enumerate(stream)], int
    )
    assert scheduler.position_of(stream, queue_offsets).tolist() == positions.tolist()
    assert scheduler.given_by(stream, positions).tolist() == queue_offsets.tolist()


def test_packing_job_covers_each_token_once_without_gaps(spark, sample, ids_of):
    token_ids = {
        doc["doc_id"]: ids_of(doc["text"]) for doc in table(sample, "documents")
    }
    pieces = (
        queries.mixture_packing(spark, sample)
        .orderBy("sequence_id", "offset")
        .toArrow()
    )
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
        _,
    ) in collect_rows(pieces):
        piece_tokens = np.array(token_ids[doc_id][start : start + length], "<u4")
        assert (start, offset) == (doc_lengths[doc_id], sequence_lengths[sequence_id])
        assert (checksum, doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[doc_id]),
        )
        doc_lengths[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert set(list(sequence_lengths.values())[:-1]) == {1024}


def test_windows_preserve_mixture_weights_across_tasks(
    spark, as_if_large, tokenizer_file
):
    rows = [
        (i, random_text(i, 20 + i % 50), ["a", "a", "b", "c", None][i % 5])
        for i in range(200)
    ]
    weights = {"a": 0.17, "b": 0.5, "c": 0.33, "absent": 0.0}
    docs = make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows)
    baseline_df = pack_by_mixture(docs, tokenizer_file, weights, window=64)
    multi_task_df = pack_by_mixture(
        docs, tokenizer_file, weights, window=64, tokens_per_task=200
    )
    windows = sorted(collect_rows(multi_task_df))
    assert windows == sorted(collect_rows(baseline_df))

    window_counts = [Counter() for _ in windows]
    for source_counts, (_, _, _, pieces) in zip(window_counts, windows):
        for _, source, _, _, length, _ in pieces:
            source_counts[source] += length
    counts_before_b_exhausted = [counts for counts in window_counts if counts["b"]][:-2]
    cumulative_counts = Counter()
    assert len(counts_before_b_exhausted) > 100
    for source_counts in counts_before_b_exhausted:
        cumulative_counts += source_counts
        for source, weight in weights.items():
            assert abs(source_counts[source] - 64 * weight) <= 2
            assert (
                abs(cumulative_counts[source] - cumulative_counts.total() * weight) <= 2
            )
    assert set(window_counts[-1]) == {None} and not cumulative_counts[None]


def test_preserves_proportions_with_hundreds_of_sources(spark, tokenizer_file, ids_of):
    rows = [(i, random_text(i, 8), f"site {i // 2}") for i in range(1200)]
    rows.append((1200, random_text(1200, 4000), "one long book"))
    token_ids = {doc_id: ids_of(text) for doc_id, text, _ in rows}
    sizes = Counter()
    unpacked = defaultdict(list)
    for doc_id, _, source in rows:
        sizes[source] += len(token_ids[doc_id])
    packed_df = pack_by_mixture(
        make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows),
        tokenizer_file,
        tokens_per_task=8192,
    )
    for _, n_tokens, token_bytes, pieces in sorted(collect_rows(packed_df)):
        window, source_counts, fraction = (
            np.frombuffer(token_bytes, "<u4").tolist(),
            Counter(),
            n_tokens / sizes.total(),
        )
        for piece_doc_id, source, _, _, length, offset in pieces:
            unpacked[piece_doc_id] += window[offset : offset + length]
            source_counts[source] += length
        assert (
            max(
                abs(source_counts[source] - size * fraction)
                for source, size in sizes.items()
            )
            <= 4
        )
    assert unpacked == token_ids


def test_edge_case_rows_unpack_to_original_token_ids(spark, tokenizer_file, ids_of):
    rows = [(*row, [None, "", "web"][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    docs = with_conflicting_columns(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows))
    queues = defaultdict(list)
    for _, n_tokens, token_bytes, pieces in sorted(
        collect_rows(pack_by_mixture(docs, tokenizer_file))
    ):
        window = np.frombuffer(token_bytes, "<u4").tolist()
        assert window[n_tokens:] == [0] * (1024 - n_tokens)
        for doc_id, source, _, start, length, offset in pieces:
            if not start:
                queues[source].append((doc_id, source, []))
            queues[source][-1][2].extend(window[offset : offset + length])
    unpacked = [doc for queue in queues.values() for doc in queue]
    expected = [(doc_id, source, ids_of(text)) for doc_id, text, source in rows]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


def test_source_with_fewer_tokens_than_tasks_is_evenly_distributed(
    spark, tokenizer_file
):
    docs = make_df(
        spark,
        DOCS_WITH_SOURCE_SCHEMA,
        [(1, random_text(1, 600), "large"), (2, "a b c", "tiny")],
    )
    windows = sorted(
        collect_rows(
            pack_by_mixture(docs, tokenizer_file, window=16, tokens_per_task=16)
        )
    )
    assert windows == sorted(
        collect_rows(pack_by_mixture(docs, tokenizer_file, window=16))
    )
    tiny_sequence_ids = [
        sequence_id
        for sequence_id, _, _, pieces in windows
        for piece in pieces
        if piece[0] == 2
    ]
    assert np.diff(tiny_sequence_ids) == pytest.approx([len(windows) / 4] * 3, abs=1.5)


def test_tokenizer_is_not_loaded_on_driver(spark, tokenizer_file, ids_of):
    shared_encoder.cache_clear()
    windows = pack_by_mixture(
        make_df(spark, DOCS_WITH_SOURCE_SCHEMA, [(1, "a b c", "web")]), tokenizer_file
    )
    assert [row.n_tokens for row in windows.collect()] == [len(ids_of("a b c"))]
    assert shared_encoder.cache_info().currsize == 0


def test_rejects_negative_weights(spark, tokenizer_file):
    with pytest.raises(ValueError, match="weights"):
        pack_by_mixture(
            make_df(spark, DOCS_WITH_SOURCE_SCHEMA), tokenizer_file, {"a": -1}
        )

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark import SparkFiles

from lakeladder.llm import hash_arrays, queries
from lakeladder.llm.arrays import splitmix64
from lakeladder.llm.hash_arrays import ShardedHashTable, write_shard
from lakeladder.llm.kneser_ney import LanguageModel, score_texts, train_language_model
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, make_edge_case_docs, table
from tests.support import make_df, collect_rows

START, END = "start", "end"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(word for text in texts for word in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts, self.discounts[length] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_of_counts[count] for count in range(1, 5)):
                base = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * base * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, n) for n in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[i:] for i in range(self.order)))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.chance(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        counts = [self.words[word] for word in tokenize(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


def assert_scores(scored, reference_model, texts):
    expected = np.array(sorted(map(reference_model.scores, texts)))
    assert np.array(sorted(row[1:] for row in collect_rows(scored))) == pytest.approx(
        expected
    )


def test_query_matches_reference_model_and_beats_unigram_baseline(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in table(sample, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferenceKneserNeyModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference_model.words.total(),
        )
        actual = (row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity)
        assert actual == pytest.approx(reference_model.scores(texts[row.doc_id]))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_matches_reference_for_any_ngram_order(
    spark, as_if_large, tmp_path, order
):
    rng = random.Random(order)
    words = ["the"] * 30 + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=size)) for size in range(80)]
    docs = make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))
    train_language_model(
        docs.filter("doc_id < 60"), order, str(tmp_path), tokens_per_shard=100
    )
    reference_model = ReferenceKneserNeyModel(texts[:60], order)
    assert_scores(
        score_texts(docs, LanguageModel.load(spark, str(tmp_path))),
        reference_model,
        texts,
    )
    context = (b"the",) * (order - 1)
    total = sum(
        reference_model.chance((*context, word))
        for word in [*reference_model.words, b"unknown"]
    )
    assert total == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_language_model(docs, order, str(tmp_path))


@pytest.mark.parametrize("trained", [True, False])
def test_scores_edge_case_rows_with_and_without_training_data(spark, trained):
    docs = make_edge_case_docs(spark)
    texts = [text for _, text in EDGE_CASE_ROWS]
    model = train_language_model(docs if trained else docs.limit(0))
    assert_scores(
        score_texts(docs, model), ReferenceKneserNeyModel(texts * trained, 3), texts
    )
    assert score_texts(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("size", [1, 9, 5000])
@pytest.mark.parametrize("whole_keys", [True, False])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, size, whole_keys
):
    hashes = splitmix64(np.arange(2 * size))
    order = np.argsort(hashes[:size])
    path = write_shard(
        str(tmp_path), hashes[order], [order + 1, order << 33], whole_keys
    )
    actual = ShardedHashTable([path], 2).look_up(hashes)
    assert (
        actual.T.tolist() == [[i + 1, i << 33] for i in range(size)] + [[0, 0]] * size
    )


def test_remote_table_is_memory_mapped_from_one_copy_per_executor(
    tmp_path, monkeypatch
):
    bucket_dir = tmp_path / "bucket"
    executor_dir = tmp_path / "executor"
    bucket_dir.mkdir()
    executor_dir.mkdir()
    # Like an object store, this file system exposes no local path to memory-map.
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(hash_arrays, "_locate", lambda path: (remote_fs, path))
    monkeypatch.setattr(SparkFiles, "get", lambda name: str(executor_dir / name))
    hashes = np.sort(splitmix64(np.arange(50)))
    remote_table = ShardedHashTable(
        [write_shard("bucket", hashes, [np.arange(50)], whole_keys=True)], 1
    )

    assert remote_table.look_up(hashes).tolist() == [list(range(50))]
    [local_copy] = executor_dir.iterdir()
    original_inode = local_copy.stat().st_ino
    hash_arrays._memory_map_arrays.cache_clear()
    assert remote_table.look_up(hashes).tolist() == [list(range(50))]
    assert [path.stat().st_ino for path in executor_dir.iterdir()] == [original_inode]

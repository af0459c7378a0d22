"""Small synthetic corpora for tests."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Null and duplicate IDs, a duplicate row, and null, empty, wordless, non-ASCII or long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "?! -- ..."),
    (5, "One Two"),
    (5, "One Two"),
    (5, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-7, "İstanbul ÉCOLE école straße no-break \x00 \x1c 😀 漢字かな\r\nsecond line"),
    (8, "x" * 5000),
    (2**62, " ".join(f"word{i % 997}" for i in range(30_000))),
]

# Names that collide with the operators' internal columns, plus a case variant and a dotted name.
CONFLICTING_COLUMNS = (
    """doc rank listed kept lines first score digest size winner claim fingerprint queue
    leaks own label weight _other_1 _word TEXT a.b""".split()
)


def random_text(seed, words, alphabet=string.ascii_lowercase):
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(words)
    )


def replace_random_words(text, seed, changes=1):
    """Return the text with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = random_text(rng.random(), 1)
    return " ".join(words)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), F.create_map()
    )


def make_edge_case_docs(spark):
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, EDGE_CASE_ROWS))


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force_components(num_nodes, has_edge):
    """Label each node with the smallest node in its connected component by checking every pair."""
    labels = list(range(num_nodes))
    for j in range(num_nodes):
        for i in range(j):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels

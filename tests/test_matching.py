"""Check connected components and fuzzy key matching against brute-force implementations."""

import random
from itertools import product
from os.path import commonprefix

import pytest

from lakeladder.operators.components import connected_components
from lakeladder.operators.near_keys import near_keys
from lakeladder.shop.customers import resolve_identities
from tests.support import assert_rows, make_df


def flood_fill_components(edges):
    groups = []
    for edge in map(set, edges):
        if len(edge) == 2 and None not in edge:
            connected = [group for group in groups if group & edge]
            groups = [group for group in groups if not group & edge] + [
                edge.union(*connected)
            ]
    return [(node, min(group), len(group)) for group in groups for node in group]


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


@pytest.mark.parametrize("links_per_merge", [40, 1_000_000])
def test_connected_components_on_chain_star_and_random_edges(spark, links_per_merge):
    rng = random.Random(4)
    chain = rng.sample(range(-(2**61), 2**61), 600)
    edges = list(zip(chain, chain[1:])) + [(5000, n) for n in range(4700, 5300)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] * 2 + [
        (1, None)
    ]
    result = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_merge
    )
    assert_rows(result, flood_fill_components(edges))


def test_identity_resolution_ignores_email_shared_by_too_many_accounts(spark):
    # Synthetic emails: one shared by ten accounts, one shared by eleven, and one invalid address.
    rows = [(n, " Ten@x.example") for n in range(10)] + [
        (9, "ten@x.example"),
        (None, "ten@x.example"),
    ]
    rows += [(n, "many@x.example") for n in range(20, 31)] + [
        (20, "none"),
        (21, "none"),
    ]
    expected = [(n, 0, 10) for n in range(10)] + [(n, n, 1) for n in range(20, 31)]
    assert_rows(
        resolve_identities(make_df(spark, "customer_id bigint, email string", rows)),
        expected,
    )


def test_near_keys_counts_each_match_once(spark):
    rng = random.Random(5)
    keys = sorted(
        {"".join(rng.choices("aañ𝒜 ", k=rng.randint(1, 5))) for _ in range(500)}
    )
    keys += [
        pattern.format(key)
        for pattern in ("x" * 98 + "{}", "{}" + "y" * 99)
        for key in keys
    ]
    known = keys[::2] + ["b" * 100_001]
    unknown = keys[1::2] + ["b" * 100_000]
    matches_by_key = {
        key: [other for other in known if is_one_edit_apart(key, other)]
        for key in unknown
    }
    result = near_keys(
        make_df(spark, "key string", unknown), make_df(spark, "key string", known)
    )
    assert_rows(
        result,
        [
            (key, len(matches), min(matches))
            for key, matches in matches_by_key.items()
            if matches
        ],
    )


def test_long_keys_are_compared_by_code_point_at_either_end(spark):
    affixes = [
        "".join(chars) for size in range(4) for chars in product("aé😀", repeat=size)
    ]
    keys = sorted(
        {key for affix in affixes for key in (affix + "a" * 120, "a" * 120 + affix)}
    )
    unknown, known = keys[::2], keys[1::2]
    matches_by_key = {
        key: [other for other in known if is_one_edit_apart(key, other)]
        for key in unknown
    }
    result = near_keys(
        make_df(spark, "key string", unknown), make_df(spark, "key string", known)
    )
    assert_rows(
        result,
        [
            (key, len(matches), min(matches))
            for key, matches in matches_by_key.items()
            if matches
        ],
    )

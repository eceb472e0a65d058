"""Tests for SimHash, bit-sliced Hamming distances and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from examlake.llm import simhash
from examlake.llm.bitslice import find_pairs_within_radius
from examlake.llm.components import EDGE_SCHEMA, connected_components
from examlake.operators.summaries import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
    generate_text,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return (sum(1 << bit for bit in bits) + 2**63) % 2**64 - 2**63


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


@pytest.mark.parametrize(
    "text", ["", "One", "a  B", "a b c d", "É É\x0bÉ\x85x y", "a b " * 900]
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.simhash(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    values = np.repeat(generate_clustered_fingerprints(150, radius), 2)
    bucket_ends = np.where(np.arange(len(values)) < 70, 70, len(values))
    batches = find_pairs_within_radius(values, bucket_ends, range(63), radius)
    assert sorted(pair for left, right in batches for pair in zip(left, right)) == [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if j < bucket_ends[i]
        and (int(values[i] ^ values[j]) % 2**63).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    values = generate_clustered_fingerprints(400, 1).tolist()
    df = create_inline_table(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    actual = connected_components(simhash.link_similar_fingerprints(df, bucket_rows=10))
    similar_pairs = (pair for pair in combinations(values, 2) if distance(*pair) <= 2)
    expected = reference_connected_components(values, similar_pairs)
    assert dict(actual.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_components_spanning_tasks_are_merged_iteratively(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (900, 900),
    ]
    df = create_inline_table(spark, edges, EDGE_SCHEMA).repartition(4)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(connected_components(df, links_per_task=20).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def make_near_duplicate_cases():
    texts = (
        generate_text(n % 3, 600) + " " + generate_text(n, n // 3) for n in range(45)
    )
    rows = [
        *enumerate(texts),
        *((n, "COPY of this") for n in range(50, 80)),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_connected_components(
        fingerprints, (p for p in combinations(fingerprints, 2) if distance(*p) <= 2)
    )
    ids_by_root = {root: [] for root in roots.values()}
    for row, value in zip(rows, fingerprints):
        ids_by_root[roots[value]] += [row[0]] * (row[0] is not None)
    min_ids = {
        root: min(members, default=None) for root, members in ids_by_root.items()
    }
    return (
        rows,
        [
            (row[0], value, min_ids[roots[value]])
            for row, value in zip(rows, fingerprints)
        ],
        min_ids,
    )


def test_assigns_each_row_the_min_doc_id_of_its_component(spark, as_if_large):
    rows, expected, min_ids = make_near_duplicate_cases()
    assert len(min_ids) < len({value for _, value, _ in expected})
    assert bag(simhash.near_duplicate_groups(make_documents(spark, rows)), "*") == bag(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows, _, min_ids = make_near_duplicate_cases()
    deduplicated = simhash.drop_near_duplicates(make_documents(spark, rows))
    assert bag(deduplicated, "doc_id") == bag((min_id,) for min_id in min_ids.values())
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []

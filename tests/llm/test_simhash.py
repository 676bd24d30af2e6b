"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from pulsemill.llm import jobs, simhash
from pulsemill.llm.components import connected_components
from pulsemill.llm.hamming_trie import find_close_pairs, link_fingerprints
from tests.comparing import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, read_table_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    is_close = np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(count, seed=0):
    """Generate distinct fingerprints in clusters and chains by flipping bits of earlier ones."""
    rng = random.Random(seed)
    values = [0, (1 << 64) - 1, rng.getrandbits(64)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(values))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_once(budget):
    values = make_clustered_fingerprints(1_500)
    pair_batches = find_close_pairs(
        np.array(values, np.uint64), np.array([0, len(values)]), budget
    )
    actual = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == sorted(brute_force_close_pairs(values, budget))


@pytest.mark.parametrize("max_subtree", [10_000, 12])
def test_splitting_oversized_subtrees_preserves_components(spark, max_subtree):
    values = make_clustered_fingerprints(400)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = link_fingerprints(df, 3, max_subtree).collect()
    expected = [
        (signed_values[a], signed_values[b])
        for a, b in brute_force_close_pairs(values, 3)
    ]
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(signed_values, expected)


def test_connected_components_of_chain_star_and_isolated_edges(spark, either_join):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 400)),
        (50, 51),
        (51, 50),
    ]
    roots = dict(
        connected_components(spark.createDataFrame([*edges, (70, 70)])).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_edge_case_texts_match_reference(spark):
    rows = index_by_key(
        simhash.near_duplicate_groups(documents(spark, EDGE_CASE_TEXTS)), "doc_id"
    )
    fingerprints = list(map(plain_fingerprint, EDGE_CASE_TEXTS))
    assert [
        rows[n]["fingerprint"] % (1 << 64) for n in range(len(fingerprints))
    ] == fingerprints
    expected = reference_connected_components(
        rows, brute_force_close_pairs(fingerprints, 3)
    )
    assert {n: row["component_id"] for n, row in rows.items()} == expected


def test_job_matches_reference_on_sample(spark, sample):
    docs = read_table_rows(sample, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [plain_fingerprint(doc["text"]) for doc in docs]
    component_ids = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in brute_force_close_pairs(fingerprints, 3))
    )
    expected = {
        (n, f"{value:016x}", component_ids[n]) for n, value in zip(ids, fingerprints)
    }
    assert set(map(tuple, jobs.near_duplicates(spark, sample).collect())) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark, either_join):
    long_text = generate_prose(1, 5_000)
    texts = [
        long_text,
        long_text + " more",
        long_text,
        "alone",
        "twice here",
        "twice here",
        None,
        "",
        "no id",
    ]
    docs = documents(spark, texts, ids=[5, 4, None, 6, 7, 7, 9, 8, None])
    docs = docs.withColumns(
        {name: lit("x") for name in ("key", "fingerprint", "row", "count")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        4,
        6,
        7,
        8,
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []

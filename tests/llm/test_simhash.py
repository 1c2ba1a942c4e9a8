"""Test SimHash and the pigeonring search against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from partflow.llm.pigeonring import (
    chain_masks,
    has_viable_chain,
    build_fingerprint_edges,
)
from partflow.llm.queries import dedup_simhash
from partflow.llm.simhash import drop_near_duplicates
from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    write_corpus,
)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_document_clusters_match_brute_force(spark, tmp_path):
    variants = [
        (doc_id, f"{random_text(300, doc_id % 4)} {random_text(2, doc_id)}")
        for doc_id in range(60)
    ]
    rows = [
        *variants,
        (60, "Two WORDS"),
        (61, "two\twords"),
        (62, "one"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    actual = dedup_simhash(spark, write_corpus(tmp_path, documents=rows)).collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 12), (3, 500)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    dense = (rng.getrandbits(16) for _ in range(250))
    sparse = (sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(150))
    fingerprints = {bits - 2**63 for bits in (*dense, *sparse)}
    fingerprints_df = make_df(
        spark, "fingerprint BIGINT", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, bucket_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", range(4))
def test_pairs_within_distance_share_a_key_and_have_a_viable_chain(distance):
    differences = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    differences = np.array(differences, np.uint64)
    masks = np.array(chain_masks(2**64 - 1, distance), np.uint64)
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert has_viable_chain(differences, distance).all()


def test_chains_prune_pairs_that_share_a_segment():
    differences = np.random.default_rng(0).integers(2**38, size=1000, dtype=np.uint64)
    assert not has_viable_chain(differences, 2).any()


def test_drop_near_duplicates_keeps_min_doc_id_per_cluster(large_spark):
    rows = [
        (5, random_text(50)),
        (3, random_text(50).upper()),
        (3, random_text(50).upper()),
        (None, random_text(9)),
    ]
    docs_df = make_documents_df(large_spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == rows[2:]

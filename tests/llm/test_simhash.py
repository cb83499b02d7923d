"""Test SimHash groups against a brute-force comparison of all fingerprint pairs."""

import random
from collections import Counter

import pytest
import xxhash

from gapwatch.llm.queries import simhash_groups
from gapwatch.llm.simhash import drop_near_duplicates, link_fingerprints, simhash
from gapwatch.schemas import LONG, schema
from tests.helpers import assert_same_rows, make_dataframe, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_documents,
    collect_records,
    stored,
    add_conflicting_columns,
    split_words,
)

ALL_BITS = 2**64 - 1


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def expected_groups(docs: list[dict]) -> list[tuple]:
    doc_fingerprints = [
        (row["doc_id"], compute_reference_fingerprint(row["text"])) for row in docs
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )

    def get_min_doc_id(members) -> int | None:
        return min(
            (i for i, fp in doc_fingerprints if fp in members and i is not None),
            default=None,
        )

    return [
        (doc_id, f"{fp:016x}", get_min_doc_id(components[fp]))
        for doc_id, fp in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, corpus):
    assert_same_rows(simhash_groups(spark, corpus), expected_groups(stored(corpus)))


def test_tied_bits_resolve_to_zero():
    first, second = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert simhash(b"A b\tc\n\nd") & ALL_BITS == first & second


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_components_match_brute_force_for_chains_and_dense_clusters(spark, distance):
    rng, fingerprints = random.Random(distance), {0, ALL_BITS}
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(15):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(fp)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(50, 64), 4)) for _ in range(300)
    }
    signed = [fp - (fp >> 63 << 64) for fp in fingerprints]
    fingerprints_df = make_dataframe(
        spark, [(fp,) for fp in signed], schema(fingerprint=LONG)
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, distance))
    expected_edges = find_pairs_within_distance(signed, distance)
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, expected_edges
    )


def test_deduplication_keeps_one_intact_row_per_group(spark, limits):
    limits(group_rows=2)
    docs = make_edge_case_documents()
    deduplicated_rows = collect_records(
        drop_near_duplicates(make_documents_df(spark, docs))
    )
    canonical_ids = {
        int(fp, 16): min_doc_id for _, fp, min_doc_id in expected_groups(docs)
    }
    components = find_connected_components(
        canonical_ids, find_pairs_within_distance(canonical_ids, 3)
    )
    actual = Counter(
        (components[compute_reference_fingerprint(row["text"])], row["doc_id"])
        for row in deduplicated_rows
    )
    assert actual == {(components[fp], canonical_ids[fp]): 1 for fp in canonical_ids}
    assert all(row in add_conflicting_columns(docs) for row in deduplicated_rows)

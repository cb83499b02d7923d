"""Test that source mixing meets its targets, respects its caps and is deterministic."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from gapwatch.llm.mixing import MixtureConfig, mix_documents, plan_mix
from gapwatch.llm.queries import source_mix
from tests.helpers import assert_same_rows, configured
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_edge_case_documents,
    collect_records,
    stored,
    add_conflicting_columns,
    split_words,
)


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, corpus):
    docs, sizes = stored(corpus), defaultdict(list)
    for row in docs:
        sizes[row["source"]].append(len(split_words(row["text"])))
    totals = {source: sum(lengths) for source, lengths in sizes.items()}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        totals, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    result = source_mix(spark, corpus).toArrow()
    assert_same_rows(
        result.select(["doc_id", "size", "source_size", "target"]),
        [
            (
                row["doc_id"],
                len(split_words(row["text"])),
                totals[source],
                targets[source],
            )
            for row, source in ((row, row["source"]) for row in docs)
        ],
    )
    sampled_words = Counter()
    for row in result.to_pylist():
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source])
        for source in sizes
    )


def test_named_weights_are_exact_with_equal_document_sizes(spark):
    sources = ["big"] * 40 + ["small"] * 5 + [None] * 10 + ["unwanted"] * 5
    rows = [
        document(doc_id, "a b", source=source) for doc_id, source in enumerate(sources)
    ]
    config = MixtureConfig({"big": 1, "small": 100, None: 2, "absent": 7})
    copies_df = (
        plan_mix(make_documents_df(spark, rows), config).groupBy("source").sum("copies")
    )
    assert_same_rows(
        copies_df, [("small", 15), ("big", 15), (None, 30), ("unwanted", 0)]
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark, limits):
    rows = make_edge_case_documents()
    config = MixtureConfig((1,), scale=2.5, seed=4)
    planned_copies = Counter()
    for row in collect_records(plan_mix(make_documents_df(spark, rows), config)):
        planned_copies[row["doc_id"], row["size"]] += row["copies"]
    limits(group_rows=2, broadcast_rows=2)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        mixed_rows = collect_records(
            mix_documents(make_documents_df(spark, rows[::-1]), config)
        )
    assert (
        Counter((row["doc_id"], len(split_words(row["text"]))) for row in mixed_rows)
        == +planned_copies
    )
    assert all(row in add_conflicting_columns(rows) for row in mixed_rows)
    assert len(mixed_rows) > len(rows)


@pytest.mark.parametrize("weights", [(), (1, -1), {"web": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig(weights)

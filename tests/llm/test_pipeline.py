"""Test that each pipeline stage is applied to the full output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from gapwatch.llm.bpe import BytePairTokenizer
from gapwatch.llm.corpus import load
from gapwatch.sources.scratch import materialise
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_documents,
    generate_text,
    collect_records,
    write_corpus,
)


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    # The toxic term is synthetic.
    toxic = {
        n: f"{generate_text(60, n)} blorgface {generate_text(30, -n)} blorgface"
        for n in range(100, 120)
    }
    clean = {doc_id: generate_text(100, doc_id) for doc_id in range(60)}
    original = generate_text(3000, "original")
    passage = generate_text(100, "passage")
    duplicates = {200: original, 201: original, 202: f"{original} more"}
    with_passage = {
        300: f"{generate_text(90, 300)}[{passage}]",
        301: f"({passage}){generate_text(90, 301)}",
    }
    without_passage = {
        doc_id: text.replace(passage, "") for doc_id, text in with_passage.items()
    }
    rows = [
        document(doc_id, text, source="rare" if doc_id < 5 else "web")
        for doc_id, text in (clean | toxic | duplicates | with_passage).items()
    ]
    corpus_dir = write_corpus(
        tmp_path, rows, [(n, 1, int(n in toxic)) for n in clean | toxic]
    )
    docs_df = load(spark, corpus_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == load(spark, corpus_dir, "documents").dtypes
        docs_df = materialise(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df)

    def count_documents(df) -> Counter:
        return Counter(map(tuple, df.select("doc_id", "text").collect()))

    non_toxic, deduplicated, passages_removed, mixed = map(
        count_documents, stage_outputs[:4]
    )
    assert non_toxic == Counter((clean | duplicates | with_passage).items())
    assert deduplicated == Counter((clean | {200: original} | with_passage).items())
    assert passages_removed == Counter(
        (clean | {200: original} | without_passage).items()
    )
    assert set(mixed) < set(passages_removed) and all(
        mixed[doc_id, clean[doc_id]] == 3 for doc_id in range(5)
    )
    decoded = BytePairTokenizer.from_file().decode("ids").cast("string")
    assert count_documents(stage_outputs[4].withColumn("text", decoded)) == mixed


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, empty_corpus
):
    over_limit, at_limit = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in [("é", 51), ("b", 50)]
    )
    unspaced = "".join(generate_text(100, "unspaced").split())
    assert len(over_limit.encode()) < 400 < len(unspaced)
    cleaned_by_input = {
        f"one {over_limit} two": "one  two",
        "three\t"
        + over_limit.replace(" ", "\n", 9)
        + f" four [{unspaced}]": "three\t four []",
        f"({unspaced})": "()",
    }
    expected_by_input = cleaned_by_input | {
        text: text for text in (f"five {at_limit} six", f"seven {at_limit} eight")
    }
    docs_df = make_documents_df(spark, make_documents([*expected_by_input, over_limit]))
    assert_same_rows(
        corpus_pipeline.without_repeated_passages(spark, docs_df, empty_corpus),
        make_documents_df(spark, make_documents(expected_by_input.values())),
    )


BLANK = document(None, None, None, None)
EMPTY = document(1, "")
SHORT = document(2, "two words")
LONG_DOCUMENT = document(3, generate_text(150, "repeated row"))


@pytest.mark.parametrize(
    "stage, staying",
    [
        (
            corpus_pipeline.without_toxic,
            [BLANK, EMPTY, SHORT, SHORT, LONG_DOCUMENT, LONG_DOCUMENT],
        ),
        (corpus_pipeline.without_near_duplicates, [EMPTY, SHORT, LONG_DOCUMENT]),
        (corpus_pipeline.without_repeated_passages, [BLANK, EMPTY, SHORT, SHORT]),
        (corpus_pipeline.mixed, [EMPTY, SHORT, SHORT, LONG_DOCUMENT, LONG_DOCUMENT]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(
    spark, empty_corpus, stage, staying
):
    docs_df = make_documents_df(
        spark, [BLANK, EMPTY, SHORT, SHORT, LONG_DOCUMENT, LONG_DOCUMENT]
    )
    assert_same_rows(
        stage(spark, docs_df, empty_corpus), make_documents_df(spark, staying)
    )


@pytest.mark.parametrize(
    "name, has_rows", [("odd_corpus", True), ("empty_corpus", False)]
)
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, request, tmp_path, name, has_rows
):
    output_path = str(tmp_path / "tokens")
    corpus_pipeline.main(
        ["--data-dir", request.getfixturevalue(name), "--output", output_path]
    )
    token_rows = collect_records(spark.read.parquet(output_path))
    assert bool(token_rows) is has_rows
    assert all(
        row["n_tokens"] == len(row["ids"]) and row["row"] == "extra"
        for row in token_rows
    )


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--data-dir", str(tmp_path / "missing"), "--output", str(tmp_path)]
        )

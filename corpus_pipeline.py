"""Build training tokens from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes the previous stage's output, plus the corpus directory for any other table it
needs. All stages but the last preserve the input columns and values, except where repeated spans
are removed from a text. Every stage processes texts without truncation, treats null ids like any
other id, passes extra columns through regardless of name, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from gapwatch.llm.bpe import BytePairTokenizer, encode_documents
from gapwatch.llm.corpus import in_fold, load
from gapwatch.llm.mixing import mix_documents
from gapwatch.llm.queries import MIXTURE, TOXICITY_TEST_FOLD
from gapwatch.llm.simhash import drop_near_duplicates
from gapwatch.llm.suffix_dedup import MIN_REPEAT_WORDS, remove_repeated_spans
from gapwatch.llm.toxicity import drop_toxic, train_toxicity
from gapwatch.sources.scratch import IterationCheckpointer, scratch_scope
from gapwatch.sources.storage import StoragePath


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop the documents it classifies as toxic.

    Null text is scored as empty text, which the model learns as non-toxic. A score of exactly 0.5
    is toxic. Duplicate rows are kept or dropped together. If no label is toxic, all rows are kept.
    """
    labels = load(spark, sf_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))
    return drop_toxic(docs, train_toxicity(docs, labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster.

    Null texts and texts with no words form one cluster. A null id is kept only if its cluster has
    no other id. Ties between duplicate rows or ids are broken deterministically by a row hash.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that occur more than once, and drop documents that become empty.

    A span qualifies at 400 bytes or more than 50 words. Every occurrence is removed, so duplicate
    rows lose all their text. Null, empty and other texts below the minimum span length are
    unchanged. ``n_chars`` is updated to match the text.
    """
    return remove_repeated_spans(docs, words=MIN_REPEAT_WORDS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Copies keep their id.

    Null is treated as a separate source. Null and empty texts have size 0, and sources with no
    words are dropped. Ties on size are broken by a hash of the id. Duplicate rows count separately.
    """
    return mix_documents(docs, MIXTURE)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``, overwriting those columns if present.

    Null and empty texts produce no tokens. Duplicate rows are encoded independently.
    """
    tokens = encode_documents(docs, BytePairTokenizer.from_file()).drop("text")
    return tokens.withColumn("n_tokens", array_size("ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("byte_level_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, checkpointing the output of each stage."""
    docs = load(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Process a corpus directory and write its training tokens to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and their labels"
    )
    parser.add_argument("--output", required=True, help="must not exist yet")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    if StoragePath(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    with scratch_scope(spark):
        run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()

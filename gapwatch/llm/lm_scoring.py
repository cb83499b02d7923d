"""Document likelihood scoring with a byte-level PPM model and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from gapwatch.llm.batches import make_arrow_udf
from gapwatch.llm.corpus import with_row_ids, text_or_empty
from gapwatch.llm.counts import (
    complete_partial_sums,
    count_words,
    collect_most_frequent,
    partial_sums,
    partial_sums_type,
)
from gapwatch.llm.ppm import PpmModel
from gapwatch.llm.words import split_words
from gapwatch.sources.scratch import materialise

_PSEUDO_COUNT = 0.5


class UnigramModel:
    """A unigram model with add-0.5 smoothing over words, end-of-text and an unknown-word token.

    A token's weight is its log10 probability minus ``unknown``, the log10 probability of an
    unknown word.
    """

    def __init__(self, docs: DataFrame, max_broadcast_keys: int):
        counts = materialise(count_words(docs))
        self.weights = counts.withColumn(
            "weight", log10(col("count") / _PSEUDO_COUNT + 1)
        )
        self.ends = docs.count()
        num_words, num_distinct = counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        self.tokens = num_words + self.ends
        vocab_size = num_distinct + (self.ends > 0) + 1
        self.unknown = -math.log10(self.tokens / _PSEUDO_COUNT + vocab_size)
        self._frequent = collect_most_frequent(
            self.weights, max_broadcast_keys
        ).drop_columns("count")

    def partial_sums(self, text: Column | str = "text") -> Column:
        """Sum a text's token weights map-side, leaving rare words for a join with ``weights``."""
        frequent = self._frequent
        end_weight = math.log10(self.ends / _PSEUDO_COUNT + 1)

        def sum_frequent_weights(texts: pa.Array) -> pa.StructArray:
            words, doc_indices = split_words(texts)
            weights = (
                frequent["weight"].take(pc.index_in(words, frequent["key"])).to_numpy()
            )
            is_rare = np.isnan(weights)
            sizes = np.bincount(doc_indices, minlength=len(texts)) + 1
            sums = (
                np.bincount(doc_indices, np.where(is_rare, 0, weights), len(texts))
                + end_weight
            )
            return partial_sums(
                sizes, sums, words.filter(is_rare), doc_indices[is_rare]
            )

        return make_arrow_udf(sum_frequent_weights, partial_sums_type("string"))(
            text_or_empty(text)
        )


def score_with_language_model(
    docs: DataFrame,
    train_docs: DataFrame,
    order: int = 4,
    max_broadcast_keys: int = 500_000,
) -> DataFrame:
    """Score full texts with models trained on all of ``train_docs``. ASCII letters are lowercased.

    Returns one row per input row, with its ``doc_id`` and:

    - ``score``: the log10 probability of its bytes and end token under prediction by partial
      matching (PPM) with contexts of up to ``order`` bytes, also expressed as ``bits_per_byte``;
    - ``base_score``: the log10 probability of its words and end token under a unigram model;
    - ``n_tokens``: its word count plus one, of which ``n_known`` were seen in training;
    - ``train_tokens``: the total number of training tokens.

    At most ``max_broadcast_keys`` entries per model are sent to the tasks and the rest are joined;
    this setting does not affect the scores. A null text is treated as empty and has only an end
    token. Long texts are processed in blocks. Duplicate rows and rows with null ids each count, in
    training too. With no training rows, all symbols are equally likely. Other columns are ignored,
    and empty input gives empty output.
    """
    unigrams = UnigramModel(train_docs, max_broadcast_keys)
    ppm = PpmModel(train_docs, order, max_broadcast_keys)
    partial_cols = [
        unigrams.partial_sums().alias("base"),
        ppm.partial_sums().alias("ppm"),
    ]
    partials = with_row_ids(docs.select("doc_id", *partial_cols))
    size, weight = col("size"), col("weight")
    unigram_df = complete_partial_sums(partials, "base", unigrams.weights).select(
        "serial",
        size.alias("n_tokens"),
        (size - col("missing") - int(unigrams.ends == 0)).alias("n_known"),
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        (weight + size * unigrams.unknown).alias("base_score"),
    )
    ppm_df = complete_partial_sums(partials, "ppm", ppm.weights).select(
        "serial",
        weight.alias("score"),
        (-weight * math.log2(10) / size).alias("bits_per_byte"),
    )
    scored = (
        partials.select("serial", "doc_id")
        .join(unigram_df, "serial")
        .join(ppm_df, "serial")
    )
    return scored.drop("serial")

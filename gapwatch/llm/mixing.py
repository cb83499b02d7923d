"""Mixing sources to target weights by systematic sampling, in built-in functions only.

Every document of a source is expected ``target / source_size`` times. These expectations are
summed along the source, one random offset is added, and a document is emitted once for each whole
number that the sum crosses on it. Documents are lined up by size, so the words taken from a source
miss its target by no more than its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gapwatch.llm.corpus import (
    ROW_KEY,
    to_keyed_rows,
    with_row_ids,
    deduplicate_by_key,
    row_key,
    word_count,
)
from gapwatch.operators.joins import lookup_join, skew_join
from gapwatch.operators.running import (
    RunningAggregate,
    with_distributed_running_aggregates,
)
from gapwatch.sources.scratch import materialise

# A source as two columns without nulls, which sort by code point with the null source last.
_SOURCE_KEY = ["unnamed", "name"]
# Sums of decimals do not depend on how the rows are split, so reruns agree exactly.
_COPIES_TYPE = "decimal(20, 12)"
_OFFSET_RESOLUTION = 10**12


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should hold.

    ``weights`` maps sources to weights, with ``None`` for the null source and 0 for any that is
    not named. A sequence is instead dealt out in turn to the sources, ordered by code point with
    null last. The mix has ``scale`` times the words of the corpus, unless that would take a source
    more than ``max_copies`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_copies) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its figures may be negative"
            )


def _row_as_string() -> Column:
    return struct("*").cast("string")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = lit(list(named)).cast("array<string>")
        by_name = map_from_arrays(names, lit(list(named.values())))[col("name")]
        weight = when(col("unnamed"), float(weights.get(None, 0))).otherwise(by_name)
        return sources.withColumn("weight", zeroifnull(weight))
    place = RunningAggregate(
        "place", "sum", lit(1), [col(name) for name in _SOURCE_KEY]
    )
    turn = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), turn)
    return (
        with_distributed_running_aggregates(sources, [], place)
        .withColumn("weight", weight)
        .drop("place")
    )


def _compute_words_per_weight(sources: DataFrame, mixture: MixtureConfig) -> float:
    """The words that a unit of weight gets once the excess of all capped sources is reshared.

    Sources reach their cap in order of size per weight. Each way to cut that order into free and
    capped sources gives a lower bound on the answer, and the right cut attains it.
    """
    size = col("source_size")
    weighted = col("weight") > 0
    words, usable = sources.agg(F.sum(size), F.sum(when(weighted, size))).first()
    if not usable:
        return 0.0
    order = [-size / col("weight"), *map(col, _SOURCE_KEY)]
    cuts = with_distributed_running_aggregates(
        sources.filter(weighted),
        [],
        RunningAggregate("free_words", "sum", size, order),
        RunningAggregate("free_weight", "sum", col("weight"), order),
    )
    left_over = mixture.scale * words - mixture.max_copies * (
        usable - col("free_words")
    )
    return cuts.agg(F.max(left_over / col("free_weight"))).first()[0]


def _compute_source_targets(sized: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sources = sized.groupBy(*_SOURCE_KEY).agg(F.sum("size").alias("source_size"))
    sources = materialise(_with_weights(sources, mixture.weights))
    share = col("weight") * _compute_words_per_weight(sources, mixture)
    return sources.withColumn(
        "target", least(share, col("source_size") * mixture.max_copies)
    )


def _with_copy_counts(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sized = with_row_ids(
        docs.select(
            "doc_id",
            *row_key(_row_as_string()),
            isnull("source").alias("unnamed"),
            coalesce("source", lit("")).alias("name"),
            word_count().alias("size"),
        )
    )
    expected = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    seed = lit(mixture.seed)
    order = [col("size"), xxhash64(seed, "id_hash"), col("text_hash"), col("serial")]
    lined_up = with_distributed_running_aggregates(
        lookup_join(sized, _compute_source_targets(sized, mixture), _SOURCE_KEY),
        _SOURCE_KEY,
        RunningAggregate("expected_so_far", "sum", expected, order),
    )
    offset = (
        pmod(xxhash64(seed, *_SOURCE_KEY), lit(_OFFSET_RESOLUTION)) / _OFFSET_RESOLUTION
    ).cast(_COPIES_TYPE)
    reached = col("expected_so_far") + offset
    crossed = floor(reached) - floor(reached - expected)
    return lined_up.withColumn("copies", crossed.cast("int"))


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """How often the mix takes each document, without moving any text.

    Needs ``doc_id``, ``text`` and ``source``. Returns for every row its ``doc_id``, ``source``,
    ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A null source is a source of its own. Null and empty texts have size 0, and a source without
    words gets no copies. A text of any length is taken whole or not at all. Equal sizes are
    ordered by a seeded hash of the id; other columns only order the rows of one id. Repeated rows
    and null ids each count. No rows give none.
    """
    source = when(~col("unnamed"), col("name")).alias("source")
    planned = _with_copy_counts(docs, mixture)
    return planned.select("doc_id", source, "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each row, with all its columns unchanged, as many times as ``plan_mix`` takes it."""
    taken = materialise(
        _with_copy_counts(docs, mixture).filter("copies > 0").select(*ROW_KEY, "copies")
    )
    rows = deduplicate_by_key(to_keyed_rows(docs, _row_as_string()))
    return skew_join(taken, rows, ROW_KEY).select(inline(array_repeat("row", "copies")))

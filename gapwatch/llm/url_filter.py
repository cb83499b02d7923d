"""URL allow/block rules, applied as a sort-merge range join using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form
an interval. Rules and URLs are sorted together, then swept once for hosts and once for paths. The
sweeps are range-partitioned, so neither host skew nor a large rule set overloads a single task.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
    when,
)

from gapwatch.llm.corpus import lower_ascii, with_row_ids, text_or_empty
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.running import (
    RunningAggregate,
    with_distributed_running_aggregates,
)
from gapwatch.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by ``apply_url_rules``."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def _host_key(host: Column) -> Column:
    labels = reverse(split(host, r"\."))
    return concat(array_join(labels, "."), lit(".")).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit(b"/"), path.cast("binary"))


def _interval_end(prefix: Column) -> Column:
    return concat(prefix, lit(_UPPER_BOUND_SENTINEL))


def _with_depths(prefixes: DataFrame) -> DataFrame:
    """Add ``depth`` to each distinct prefix ``key``: the number of intervals open at its start."""
    key = col("key")
    boundaries = prefixes.select(
        F.stack(lit(2), key, lit(1), _interval_end(key), lit(-1)).alias("key", "step")
    )
    depths = with_distributed_running_aggregates(
        boundaries, [], RunningAggregate("depth", "sum", col("step"), [key])
    )
    return materialise(depths.filter("step = 1").select("key", "depth"))


def _with_stacks(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of the prefixes matching each point's ``key``, shortest first.

    The sweep pushes each prefix into the slot for its depth, and treats it as popped after the
    end of its interval.
    """
    interval_starts = _with_depths(prefixes)
    max_depth = interval_starts.agg(F.max("depth")).first()[0] or 1
    key = col("key")
    # Prefix rows have a null serial, so they sort before points with the same key.
    order_by = [key, col("serial")]
    slots = [
        RunningAggregate(
            f"slot_{depth}", "max", when(col("depth") == depth, key), order_by
        )
        for depth in range(1, max_depth + 1)
    ]
    with_slots = with_distributed_running_aggregates(
        points.unionByName(interval_starts, allowMissingColumns=True), [], *slots
    )
    candidates = array(*(slot.name for slot in slots))
    stack = F.filter(candidates, lambda prefix: key < _interval_end(prefix))
    return with_slots.filter(isnotnull("serial")).select(
        *points.columns, stack.alias("stack")
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return one row per host and path, with its keys and a ``ruling`` that sorts by precedence."""
    host = lower_ascii(col("host"))
    path = text_or_empty("path")
    rule_name = concat(host, path)
    precedence = struct(
        length(rule_name), length(host), col("verdict"), rule_name.alias("rule")
    )
    return (
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _host_key(host).alias("host_key"),
            _path_key(_host_key(host), path).alias("key"),
        )
        .agg(F.max(precedence).alias("ruling"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply the longest matching rule to each page's ``url``.

    ``rules`` has the columns of ``Rule``. Returns each row's ``page_id``, ``host`` (ASCII
    lower-cased), ``path``, matched ``rule`` (host plus path) and ``verdict``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Other columns are ignored.

    URLs are never truncated. A URL that is null or lacks ``://`` has an empty host and path. Ties
    in rule length go to the longer host, and conflicting rules resolve to block. Rules without a
    host or a valid verdict are ignored, and a null path matches every path. Duplicate rows and
    rows with null IDs are each evaluated. Empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = with_row_ids(
        pages.select("page_id", lower_ascii(host).alias("host"), path.alias("path"))
    )
    rules = materialise(_normalise_rules(rules))

    host_keys = urls.select("serial", "path", _host_key(col("host")).alias("key"))
    path_keys = (
        _with_stacks(host_keys, rules.select(col("host_key").alias("key")).distinct())
        .select("serial", "path", explode("stack").alias("host_key"))
        .select("serial", _path_key(col("host_key"), col("path")).alias("key"))
    )
    longest_path_matches = (
        _with_stacks(path_keys, rules.select("key"))
        .filter(array_size("stack") > 0)
        .select("serial", try_element_at("stack", lit(-1)).alias("key"))
    )
    best_matches = (
        lookup_join(
            longest_path_matches, rules.select("key", "ruling"), ["key"], costly=True
        )
        .groupBy("serial")
        .agg(F.max("ruling").alias("ruling"))
    )
    verdict = coalesce("ruling.verdict", lit(default)).alias("verdict")
    urls_with_rules = urls.join(best_matches, "serial", "left")
    return urls_with_rules.select("page_id", "host", "path", "ruling.rule", verdict)

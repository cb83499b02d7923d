"""Strict JSON encoding and decoding of flat numeric messages.

A payload must be exactly one JSON object. Integer fields accept 64-bit integer literals. Double
fields accept any number, plus NaN, Infinity and -Infinity, quoted or unquoted. Keys are
case-sensitive, and the last value of a duplicate key is used.

``from_json`` alone is too lenient: it ignores trailing text, accepts other representations of
infinity, and falls back to an earlier value of a duplicate key. The payload is therefore
preprocessed, and every field is parsed as a string and then cast. Payloads in the canonical format
that publishers produce take a fast path that skips the parser and is several times faster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from gapwatch.functions.evaluation import evaluate_once_per_row
from gapwatch.schemas import STRING, schema

# Prepended to every JSON string, including keys, to distinguish "7" from 7 when read as strings.
_STRING_PREFIX = "quoted_"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+(?:"|\\?\z))'
_NUMBER_LITERAL = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NONSTANDARD_INFINITIES = ("INF", "+Inf")
# Matches the parser's output for a non-finite number: group 1 if quoted, group 2 if unquoted.
_NON_FINITE_PATTERN = rf'^(?:{_STRING_PREFIX}(NaN|-?Infinity)|"(NaN|-?Infinity)")\z'
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}


def encode_messages(df: DataFrame, fields: StructType) -> DataFrame:
    """Serialise the given fields of each row to a JSON ``payload``, keeping nulls as JSON null."""
    payload = to_json(struct(*fields.names), {"ignoreNullFields": "false"})
    return df.select(payload.alias("payload"))


def _split_numeric_payload(payload: Column, fields: StructType) -> Column:
    """Split a canonical payload into key-value pairs; return null for any other payload.

    A canonical payload contains exactly the given fields, in order, as plain numbers.
    """
    pairs_pattern = ", ?+".join(
        f'"{name}": ?+{_NUMBER_LITERAL}' for name in fields.names
    )
    is_canonical = payload.rlike(rf"^\{{{pairs_pattern}\}}\z")
    return when(
        is_canonical, split(substring(payload, 2, octet_length(payload) - 2), ",")
    )


def _parse_payload(payload: Column, fields: StructType) -> Column:
    """Parse the payload as the first element of a JSON array that ends with a sentinel.

    The sentinel's key lacks the prefix added to every payload string, so it cannot be forged.
    It is the second element only if the payload is a single JSON value.
    """
    for literal in _NONSTANDARD_INFINITIES:
        # The replacement is harmless inside a string and a syntax error outside one.
        payload = replace(payload, lit(literal), lit("?"))
    prefixed_payload = regexp_replace(payload, _STRING_LITERAL, f'"{_STRING_PREFIX}$1')
    document = concat(lit('{"items":['), prefixed_payload, lit(',{"end":""}]}'))
    item_schema = schema(
        **{_STRING_PREFIX + name: STRING for name in fields.names}, end=STRING
    )
    return from_json(
        document, schema(items=ArrayType(item_schema), corrupt=STRING), _JSON_OPTIONS
    )


def decode_messages(messages: DataFrame, fields: StructType) -> DataFrame:
    """Add ``is_object`` and one column per field, null where the value is missing or invalid.

    Decoding never raises an error, so a malformed message cannot fail a streaming query.
    """
    payload = col("payload")
    pairs = col("_plain")
    items = col("_parsed.items")
    body = get(items, 0)
    is_parsed = (
        col("_parsed.corrupt").isNull()
        & body.isNotNull()
        & get(items, 1)["end"].isNotNull()
    )

    def extract_raw_value(index: int, name: str) -> Column:
        fast_path_value = substring_index(get(pairs, index), ":", -1)
        parsed_value = regexp_replace(
            body[_STRING_PREFIX + name], _NON_FINITE_PATTERN, "$1$2"
        )
        return when(pairs.isNotNull(), fast_path_value).when(is_parsed, parsed_value)

    raw_values = {
        name: extract_raw_value(index, name) for index, name in enumerate(fields.names)
    }
    values = {f.name: col(f.name).try_cast(f.dataType.simpleString()) for f in fields}
    return (
        messages.withColumn("_plain", _split_numeric_payload(payload, fields))
        .withColumn("_parsed", when(pairs.isNull(), _parse_payload(payload, fields)))
        .withColumns({"is_object": pairs.isNotNull() | is_parsed, **raw_values})
        .select(
            *messages.columns,
            evaluate_once_per_row(is_object=col("is_object"), **values),
        )
    )


def decode_error_reason(required_fields: list[str]) -> Column:
    """Return the reason a decoded message lacks a required field, or null if all are present."""
    reason = when(coalesce(trim("payload"), lit("")) == "", "empty payload")
    reason = reason.when(~col("is_object"), "not one well-formed JSON object")
    for name in required_fields:
        reason = reason.when(
            col(name).isNull(), f"{name} is missing or has the wrong type"
        )
    return reason

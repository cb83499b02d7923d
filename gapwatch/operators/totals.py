"""Small summary tables of global aggregates, computed in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[dict[str, Column]]
) -> DataFrame:
    """Return one row for each set of named global aggregates, even if the input is empty."""
    structs = (
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    )
    return df.agg(array(*structs).alias("results")).select(inline("results"))

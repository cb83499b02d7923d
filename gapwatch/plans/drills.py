"""Fault injection for the batch job on copies of its tables: what readers see if a reload fails."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from gapwatch.plans.ingest import reload_tables, restore_csv_files
from gapwatch.plans.maintenance import store_summaries
from gapwatch.schemas import LONG, TRACK_SCHEMA, schema
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise, scratch_path
from gapwatch.sources.tables import Table, read_table

_INJECTED_FAILURE_MESSAGE = "write stopped by the drill"
_RELOAD_PHASES = ["while_writing", "after_failure", "after_success"]


class _FailingTable:
    """Table wrapper that calls ``before_failure`` halfway through a write, then fails the write."""

    def __init__(self, table: Table, before_failure: Callable[[], None]):
        self._table = table
        self._meanwhile = before_failure

    def replace(self, df: DataFrame) -> None:
        self._table.replace_in_parts(self._parts(df))

    def _parts(self, df: DataFrame) -> Iterator[DataFrame]:
        yield df.sample(0.5, seed=0)
        self._meanwhile()
        error_columns = (
            raise_error(_INJECTED_FAILURE_MESSAGE).cast(f.dataType).alias(f.name)
            for f in df.schema
        )
        yield df.sparkSession.range(1, numPartitions=1).select(*error_columns)


def interrupted_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per id during a failing reload, after the failure, and after a rerun."""
    table_paths = {"tracks": scratch_path(spark), "summaries": scratch_path(spark)}
    tracks = Table(spark, table_paths["tracks"], TRACK_SCHEMA)
    tracks.replace(load(spark, data_dir, "tracks"))
    summaries = store_summaries(
        load(spark, data_dir, "stored_summaries"), table_paths["summaries"]
    )
    tables = {"tracks": tracks, "summaries": summaries}
    input_path = restore_csv_files(spark, data_dir)
    snapshots = []

    def record_row_counts(table_name: str, current_phase: str) -> None:
        counts = (
            read_table(spark, table_paths[table_name], schema(id=LONG))
            .groupBy("id")
            .count()
        )
        phase_counts = [
            (col("count") * int(phase == current_phase)).alias(phase)
            for phase in _RELOAD_PHASES
        ]
        snapshot = counts.select(
            lit(table_name).alias("table_name"), "id", *phase_counts
        )
        snapshots.append(materialise(snapshot))

    for name, table in tables.items():
        failing_table = _FailingTable(
            table, partial(record_row_counts, name, "while_writing")
        )
        try:
            reload_tables(spark, input_path, **{**tables, name: failing_table})
        except PySparkException as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
        record_row_counts(name, "after_failure")
    reload_tables(spark, input_path, **tables)
    for name in tables:
        record_row_counts(name, "after_success")
    totals = [F.sum(phase).alias(phase) for phase in _RELOAD_PHASES]
    return reduce(DataFrame.union, snapshots).groupBy("table_name", "id").agg(*totals)

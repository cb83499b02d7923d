"""Parquet tables that support overwrite, exactly-once append and merge.

A table is identified by a path (anything with a slash) or by a catalog name. Every change is first
written in full to a hidden staging directory in the table, and then committed by renaming, so its
rows are written once and a failed write leaves the table intact. A job interrupted mid-commit
recovers the staged change and commits it. A run deletes only what it wrote itself: data from
earlier runs that a change overwrites is archived in the table's ``_replaced`` directory.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gapwatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_period_index,
)
from gapwatch.operators.joins import lookup_join
from gapwatch.schemas import LONG, schema, column_types
from gapwatch.settings import ranges_per_partition
from gapwatch.sources.scratch import materialise_with_metrics
from gapwatch.sources.storage import StoragePath, parallel_map

_APPEND = "_appends"
_MERGE = "_merges"
_REPLACE = "_replacements"
_SWAP = "_swaps"
_COMPLETE = "_COMPLETE"
_CLEARED = "_CLEARED"
_APPLIED = "_APPLIED"
_WRITE_SALTS = 16
MAX_WRITES_PER_FOLDER = 16


def _validate_overwrite(folder: StoragePath, df: DataFrame) -> None:
    """Raise if the directory to overwrite contains non-table files or input files of ``df``."""
    names = folder.names()
    for name in names:
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise ValueError(f"{folder} holds {name}, which is not part of a table")
    if names and folder.holds_any(df.inputFiles()):
        raise ValueError(f"{folder} cannot be replaced by rows that are read from it")


def _catalog_location(spark: SparkSession, name: str) -> str:
    if spark.catalog.tableExists(name):
        details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
        metadata = {row.col_name: row.data_type for row in details.collect()}
        if metadata.get("Provider", "").lower() != "parquet":
            raise ValueError(f"{name} is not a Parquet table")
        return metadata["Location"]
    database, _, table = name.rpartition(".")
    db_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{db_uri}/{table.lower()}"


def read_table(
    spark: SparkSession, name: str, columns: StructType | None = None
) -> DataFrame:
    """Read any existing table by path or catalog name. Given a schema, select only its columns."""
    if "/" not in name:
        df = spark.read.table(name)
    else:
        df = (spark.read.schema(columns) if columns else spark.read).parquet(name)
    return df.select(*columns.names) if columns else df


class Table:
    """A table with a declared schema, optionally partitioned by ``partition_by``.

    A change id is any name without a hyphen, or ``<writer>-<number>`` for a sequence of changes.
    """

    _format = "parquet"
    # The kinds of change whose files may be deleted by a later change in the same run.
    _tracked_kinds: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._columns = columns
        self._stored_columns = columns
        self._partition_by = list(partition_by)
        self._catalog_name = None if "/" in name else name
        self._folder = StoragePath(
            spark, name if "/" in name else _catalog_location(spark, name)
        )
        # The file names written by tracked changes, keyed by partition directory.
        self._own_folders: dict[str, set[str]] = {}

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        names = self._folder.names()
        if names:
            self._require_own_layout(names)
            return
        self._folder.make_folder()
        if not self._partition_by:
            # Write a zero-row file so that other tools can infer the declared schema.
            self._writer(self.read()).mode("append").save(
                str(self._folder), self._format
            )
        self._announce()

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self._scan("")

    def annex(self, name: str) -> str:
        """Return a path for auxiliary data stored with the table but hidden from its readers."""
        return f"{self._folder}/_annexes/{name}"

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table. Existing rows remain until the new ones are staged."""
        self.replace_in_parts([df])

    def replace_in_parts(self, dfs: Iterable[DataFrame]) -> None:
        """Like ``replace``, for one or more DataFrames. None is visible until all are staged."""

        def validate(df: DataFrame) -> DataFrame:
            _validate_overwrite(self._folder, df)
            return df

        self._require_own_layout([])
        self.recover()
        self._change(_REPLACE, None, map(validate, dfs))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._require_own_layout(self._folder.names())
        self.recover()
        self._change(_SWAP if self._partition_by else _REPLACE, None, [df])

    def append(self, df: DataFrame, change_id: str) -> None:
        """Append rows idempotently, skipping the write if ``change_id`` is already committed."""
        if not self._was_appended(change_id):
            self._change(_APPEND, change_id, [df])

    def recover(self) -> None:
        """Complete any overwrite or merge that was interrupted mid-commit."""
        for kind in (_REPLACE, _SWAP, _MERGE):
            for change_id, staged in self._unfinished(kind).items():
                self._apply(kind, change_id, staged)

    def _require_own_layout(self, retained_names: list[str]) -> None:
        """Raise on a partitioning or catalog schema mismatch, which would hide rows from reads."""
        prefix = f"{self._partition_by[0]}=" if self._partition_by else ""
        if not all(name.startswith((prefix, "_", ".")) for name in retained_names):
            raise ValueError(f"{self._folder} must first be stored in {prefix} folders")
        if self._catalog_name and self._spark.catalog.tableExists(self._catalog_name):
            catalog_schema = self._spark.table(self._catalog_name).schema
            if column_types(catalog_schema) != column_types(self._stored_columns):
                raise ValueError(
                    f"the catalog has other columns for {self._catalog_name}"
                )

    def _scan(self, *partitions: str) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in partitions]
        df = self._spark.read.load(paths, self._format, self._stored_columns)
        return df.select(*self._columns.names)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.to(self._columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._as_stored(df)
        if not self._partition_by:
            return df.write
        # Salt and rebalance so small partitions get few files and large ones span many tasks.
        salted = df.withColumn("_salt", spark_partition_id() % _WRITE_SALTS)
        rebalanced = salted.hint("rebalance", *self._partition_by, "_salt").drop(
            "_salt"
        )
        return rebalanced.write.partitionBy(*self._partition_by)

    def _announce(self, partitions: list[str] | None = None) -> None:
        """Register the table in the catalog and sync all partitions, or just the given ones."""
        if self._catalog_name is None:
            return
        params = {"table": self._catalog_name, "folder": str(self._folder)}
        clause = (
            f"PARTITIONED BY ({', '.join(self._partition_by)})"
            if self._partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({self._stored_columns.toDDL()})"
            f" USING parquet {clause} LOCATION :folder",
            params,
        )
        if len(self._partition_by) == 1 and partitions:
            specs = " ".join(
                "PARTITION ({} = '{}')".format(*name.split("=")) for name in partitions
            )
            self._spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {specs}", params
            )
        elif self._partition_by and partitions != []:
            self._spark.sql("REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", params)
        self._spark.catalog.refreshTable(self._catalog_name)

    def _was_appended(self, change_id: str) -> bool:
        """Complete any interrupted commit of this append, then return whether it is committed."""
        if pending := self._unfinished(_APPEND).get(change_id):
            self._apply(_APPEND, change_id, pending)
        return self._is_recorded(change_id)

    def _is_recorded(self, change_id: str) -> bool:
        writer_id, _, version = change_id.partition("-")
        markers = (self._folder / f"_receipts/{writer_id}").names()
        return any(
            int(committed_version) >= int(version or 0) for committed_version in markers
        )

    def _record(self, change_id: str) -> None:
        """Record a commit. Each writer has one marker file, named after its latest change."""
        writer_id, _, version = change_id.partition("-")
        marker_dir = self._folder / f"_receipts/{writer_id}"
        existing_markers = marker_dir.names()
        marker = marker_dir / (version or "0")
        if not existing_markers:
            marker.touch()
        elif not self._is_recorded(change_id):
            (marker_dir / existing_markers[0]).move_to(marker)

    def _unfinished(self, kind: str) -> dict[str, StoragePath]:
        """Return the fully staged but uncommitted changes of one kind, keyed by change id."""
        staging_root = self._folder / kind
        attempts = (
            (name.partition(".")[2], staging_root / name)
            for name in staging_root.names()
        )
        return {
            change_id: staged
            for change_id, staged in attempts
            if (staged / _COMPLETE).exists() and not (staged / _APPLIED).exists()
        }

    def _change(
        self,
        kind: str,
        change_id: str | None,
        dfs: Iterable[DataFrame],
        input_partitions: Sequence[str] = (),
    ) -> list[str]:
        """Stage and commit a change, and return the affected partitions if its kind is tracked.

        The ``input_partitions`` read for the change are overwritten even if they get no new rows.
        """
        staged = (
            self._folder
            / f"{kind}/{uuid.uuid4().hex}{f'.{change_id}' if change_id else ''}"
        )
        for df in dfs:
            self._writer(df).mode("append").save(str(staged), self._format)
        parallel_map(lambda name: (staged / name).make_folder(), input_partitions)
        (staged / _COMPLETE).touch()
        partitions = staged.visible_names() if kind in self._tracked_kinds else []
        listings = parallel_map(lambda name: set((staged / name).names()), partitions)
        self._apply(kind, change_id, staged)
        for partition, file_names in zip(partitions, listings):
            self._own_folders.setdefault(partition, set()).update(file_names)
        staged.remove()
        return partitions

    def _apply(self, kind: str, change_id: str | None, staged: StoragePath) -> None:
        """Commit a staged change to the table. Safe to retry after a failure at any point."""
        entries = staged.data_folders() if kind == _SWAP else staged.visible_names()
        resumed = (staged / _CLEARED).exists()
        if not resumed:
            if kind != _APPEND:
                self._displace(
                    self._folder.visible_names() if kind == _REPLACE else entries
                )
            (staged / _CLEARED).touch()
        to_move = staged.data_files() if kind == _APPEND else entries
        parallel_map(lambda name: (staged / name).move_to(self._folder / name), to_move)
        self._announce(None if resumed or kind in (_REPLACE, _SWAP) else entries)
        if change_id:
            self._record(change_id)
        (staged / _APPLIED).touch()

    def _displace(self, names: list[str]) -> None:
        archive_dir = self._folder / f"_replaced/{uuid.uuid4().hex}"

        def delete_or_archive(name: str) -> None:
            entry = self._folder / name
            if name in self._own_folders and self._own_folders.pop(name) == set(
                entry.names()
            ):
                entry.remove()
            elif entry.exists():
                entry.move_to(archive_dir / name)

        parallel_map(delete_or_archive, names)


class JsonFolder(Table):
    """A JSON Lines directory for external tools, with the same write guarantees as ``Table``."""

    _format = "json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: StructType,
        compression: str | None = None,
    ):
        super().__init__(spark, f"{folder}/", columns)
        self._options = {"compression": compression} if compression else {}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).options(**self._options)


class MergeTable(Table):
    """A single-writer table whose upsert cost depends on the affected partitions, not table size.

    ``locality`` is the index of a small range of keys that tend to be updated together, such as an
    id range or an hour. It must be derived from the merge key. Each partition holds a fixed number
    of consecutive ranges, set at table creation, so a growing table gets more partitions rather
    than larger ones.
    """

    _tracked_kinds = (_APPEND, _MERGE)

    def __init__(
        self, spark: SparkSession, name: str, columns: StructType, locality: Column
    ):
        super().__init__(spark, name, columns, ["bucket"])
        self._stored_columns = schema(**column_types(columns), bucket=LONG)
        self._layout = self._folder / "_ranges_per_folder"
        self._ranges = int(
            next(iter(self._layout.names()), ranges_per_partition(spark))
        )
        first_range = locality - pmod(locality, lit(self._ranges))
        self._bucket = zeroifnull(first_range).cast("long")

    def create(self) -> None:
        """Create an empty table if it does not exist. Skips file listing for an existing table."""
        is_new = not self._layout.exists()
        if is_new and self._folder.visible_names():
            raise ValueError(f"{self._folder} must first be stored in bucket= folders")
        self._require_own_layout([])
        if is_new:
            self._announce()

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to, without listing any others."""
        return self._scan(*self._folders_near(df))

    def append(self, df: DataFrame, change_id: str) -> None:
        """Append rows idempotently, then compact affected partitions fragmented by many writes.

        This lets a stream append every micro-batch, however small, and keeps partition reads cheap.
        """
        self.recover()
        if self._was_appended(change_id):
            return
        partitions = self._change(_APPEND, change_id, [df])
        if fragmented := list(
            compress(partitions, parallel_map(self._is_scattered, partitions))
        ):
            self._change(_MERGE, None, [self._scan(*fragmented)], fragmented)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
        costly: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, changes)``.

        A change with an id is committed only once, so ``merge_fn`` can safely accumulate counts.
        ``changes`` is read more than once. Unless it is already materialised, set ``costly`` to
        materialise it first and collect its partition values in the same pass.
        """
        self.recover()
        self.create()
        if change_id is None or not self._is_recorded(change_id):
            buckets = None
            if costly:
                changes, metrics = materialise_with_metrics(
                    changes, buckets=collect_set(self._bucket)
                )
                buckets = metrics["buckets"]
            partitions = self._folders_near(changes, buckets)
            self._change(
                _MERGE,
                change_id,
                [merge_fn(self._scan(*partitions), changes)],
                partitions,
            )

    def upsert(
        self, keys: DataFrame, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``. Keys must be distinct and materialised."""

        def replace_matching_rows(
            existing: DataFrame, changed_keys: DataFrame
        ) -> DataFrame:
            unchanged = lookup_join(
                existing, changed_keys, changed_keys.columns, "left_anti"
            )
            return unchanged.unionByName(df.select(*existing.columns))

        self.merge(keys, replace_matching_rows, change_id)

    def _is_scattered(self, folder: str) -> bool:
        """Return whether a partition needs compaction.

        Counts writes rather than files, since a large partition needs many files. File names have
        the form ``part-<task>-<write>.*``.
        """
        stems = (
            name.partition(".")[0] for name in (self._folder / folder).visible_names()
        )
        return len({stem.split("-", 2)[-1] for stem in stems}) > MAX_WRITES_PER_FOLDER

    def _folders_near(
        self, df: DataFrame, buckets: list[int] | None = None
    ) -> list[str]:
        if buckets is None:
            buckets = [
                bucket for (bucket,) in df.select(self._bucket).distinct().collect()
            ]
        partitions = [f"bucket={bucket}" for bucket in buckets]
        exists = parallel_map(lambda name: (self._folder / name).exists(), partitions)
        return list(compress(partitions, exists))

    def _announce(self, partitions: list[str] | None = None) -> None:
        (self._layout / str(self._ranges)).touch()
        super()._announce(partitions)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return super()._as_stored(df).withColumn("bucket", self._bucket)


def id_bucket() -> Column:
    """Return the ``locality`` for tables keyed by vehicle: ranges of 65,536 sequential ids."""
    return shiftright(col("id").cast("long"), 16)


def recording_bucket() -> Column:
    """Return the ``locality`` for tables keyed by recording: ranges of 32 sequential ids."""
    return shiftright("recording_id", 5)


def hour_bucket(timestamp_col: str) -> Column:
    """Return an hourly ``locality`` for tables keyed by timestamp."""
    return epoch_period_index(timestamp_col, SECONDS_PER_HOUR)


def day_bucket(timestamp_col: str) -> Column:
    """Return a daily ``locality`` for tables keyed by timestamp with a bounded daily row count."""
    return epoch_period_index(timestamp_col, SECONDS_PER_DAY)

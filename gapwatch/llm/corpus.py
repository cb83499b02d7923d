"""Column expressions and DataFrame transformations shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    struct,
    translate,
    xxhash64,
)

from gapwatch.operators.joins import lookup_join
from gapwatch.sources.dataset import table_path
from gapwatch.sources.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5
# Composite join key for a document. Both hashes are non-null, and together they distinguish rows
# that share an id but differ in content.
ROW_KEY = ["id_hash", "text_hash"]
# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_DOC_SAMPLE_FRACTION = 1 / 16


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def row_key(content: Column | str = "text") -> list[Column]:
    """Build the ``ROW_KEY`` columns by hashing a document's id and content."""
    return [
        xxhash64(value).alias(name) for name, value in zip(ROW_KEY, ["doc_id", content])
    ]


def to_keyed_rows(docs: DataFrame, content: Column | str = "text") -> DataFrame:
    """Select each document's key and nest its columns in ``row`` to avoid name collisions."""
    return docs.select(*row_key(content), struct("*").alias("row"))


def deduplicate_by_key(keyed_rows: DataFrame) -> DataFrame:
    """Deterministically keep one row per key from the output of ``to_keyed_rows``.

    Most duplicates are dropped before the shuffle.
    """
    window = Window.partitionBy(*ROW_KEY).orderBy(xxhash64(col("row").cast("string")))
    return (
        keyed_rows.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``serial`` id and materialise the result so retries cannot reassign ids."""
    return materialise(df.withColumn("serial", monotonically_increasing_id()))


def get_distinct_texts(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``text`` values for the given distinct ``doc_id`` values.

    Duplicates are identified by hash and length to avoid shuffling the full texts.
    """
    fingerprint = {"text_hash": xxhash64("text"), "bytes": octet_length("text")}
    texts = docs.select("doc_id", "text").withColumns(fingerprint).filter("bytes > 0")
    join_keys = ["doc_id", *fingerprint]
    selected_keys = materialise(
        texts.groupBy(*join_keys)
        .agg(count("*").alias("rows"))
        .join(doc_ids, "doc_id", "left_semi")
        .groupBy(*fingerprint)
        .agg(F.min("doc_id").alias("doc_id"), min_by("rows", "doc_id").alias("rows"))
    )
    result = lookup_join(texts, selected_keys.filter("rows = 1"), join_keys)
    duplicate_keys = selected_keys.filter("rows > 1")
    if not duplicate_keys.isEmpty():
        result = result.unionByName(
            lookup_join(texts, duplicate_keys, join_keys).dropDuplicates(join_keys)
        )
    return result.select("text")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Deterministically sample distinct labelled texts within the document and byte limits.

    ``labels`` must have one row per ``doc_id``. Returns its columns, the full ``text``, and
    ``draw``, the text hash that sets the sampling order. Among labelled duplicates of a text, the
    smallest id is kept. Empty texts are excluded, as are texts larger than 1/16 of
    ``max_bytes``.
    """
    hashed_docs = docs.select("doc_id", xxhash64("text").alias("draw"), "text")
    sampled_labels = (
        hashed_docs.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .filter(col("bytes").between(1, max_bytes * _MAX_DOC_SAMPLE_FRACTION))
        .distinct()
        .join(labels, "doc_id")
        .withColumn(
            "place", row_number().over(Window.partitionBy("draw").orderBy("doc_id"))
        )
        .filter("place = 1")
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes") <= max_bytes)
        .drop("bytes", "place")
    )
    join_keys = ["doc_id", "draw"]
    return hashed_docs.join(
        broadcast(materialise(sampled_labels)), join_keys
    ).dropDuplicates(join_keys)

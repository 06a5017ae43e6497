"""Shared operator utilities for reading documents, batching text for tasks and staging intermediate tables."""

import math
import string
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    octet_length,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.llm.arrays import slice_by_size
from gaugeline.operators.skew import join_many_to_one
from gaugeline.sources.folders import Folder, new_run_folder
from gaugeline.sources.tables import create_local_dataframe, table_path, write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Bytes of text a task processes at a time, sized so that its arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead on top of the text size. Bounds the row count of a batch of very short texts.
ROW_BYTES = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``doc_id`` whose minimum quality label is 1, or an empty DataFrame if there is no labels table."""
    if not Folder(spark, data_dir).has("labels.parquet"):
        return create_local_dataframe(spark, [], "doc_id bigint")
    min_quality_df = (
        read(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return min_quality_df.where(col("quality") == 1).select("doc_id")


def valid(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the largest ``order_column`` for each ID.

    No text is shuffled if the IDs are already unique.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().agg(F.max("count")).first()[0] in (None, 1):
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(col(order_column), row_struct.cast("string")))
    return df.groupBy(id_column).agg(max_row.alias("chosen")).select("chosen.*")


def prepare_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a unique, non-null ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), valid().alias("text"), *extra_columns)
    )


def size_in_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus ``ROW_BYTES`` of overhead per row."""
    return docs.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0


def count_partitions(total_size: float, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size`` (at least one)."""
    return max(1, math.ceil(total_size / partition_size))


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize an intermediate table at a new path in the shared folder."""
    return materialize_table(df, new_run_folder(df.sparkSession, name))


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table with shuffle file cleanup enabled and return a DataFrame that reads it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(columns))


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each value of a string column as UTF-8 bytes. The column must not contain nulls."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def iter_chunks[Rows: (pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows], size: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield slices of each batch with about ``size`` bytes of ``text``. A longer text is never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(lengths + ROW_BYTES, size)
        )


def text_digest() -> Column:
    """Return the MD5 digest of ``text``, which :func:`annotate` uses as the join key for notes."""
    return md5(valid()).alias("digest")


def annotate(
    docs: DataFrame,
    annotator: Callable[[pa.RecordBatch], dict],
    columns: str,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Add the ``columns`` that ``annotator`` computes from each chunk of ``text``. Other columns stay in the JVM.

    ``notes`` is an optional lookup table with at most one ``note`` per :func:`text_digest`. If given, it is
    left-joined to ``docs`` and each chunk also includes the ``note`` column.
    """
    schema = arrow_schema(columns)
    temp_column = f"scratch_{uuid.uuid4().hex}"
    df, inputs = docs, {"text": valid()}
    if notes is not None:
        join_key, inputs["note"] = f"{temp_column}_key", col(temp_column)
        lookup_df = notes.select(
            col("digest").alias(join_key), col("note").alias(temp_column)
        )
        df = join_many_to_one(
            docs.withColumn(join_key, text_digest()), lookup_df, [join_key], "left"
        ).drop(join_key)
    input_names = list(inputs)

    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(arrays), input_names)
        annotated = [
            pa.record_batch(annotator(chunk), schema=schema)
            for chunk in iter_chunks([batch])
        ]
        return pa.concat_batches(annotated).to_struct_array()

    # Mark the UDF as nondeterministic so that Catalyst does not re-evaluate it in every filter on its result.
    annotate_udf = arrow_udf(annotate_batch, f"struct<{columns}>").asNondeterministic()
    annotated = df.withColumn(temp_column, annotate_udf(*inputs.values()))
    return annotated.withColumns(
        {name: col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)

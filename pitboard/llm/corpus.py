"""Corpus table readers, and the helpers and conventions shared by all operators.

A corpus is a table with an integer ``doc_id`` and a ``text``. A *word* is a run of characters other
than the six ASCII whitespace characters, unless an operator documents otherwise.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.session import get_size_setting_bytes
from pitboard.sources import files

WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Size of the id bitmap in 64-bit words, which also caps the number of rows broadcast.
ID_BITMAP_WORDS = 1 << 20

# Minimum on-disk input size that justifies a separate task.
MIN_TASK_BYTES = 1 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars.

    A single file that fits in one input split usually has one row group and would be processed by
    one task, so it is repartitioned across the cores. Other tables keep their input partitioning.
    """
    path = files.join_path(folder, "documents.parquet")
    docs = spark.read.parquet(path)
    sizes = [file.size for file in islice(files.list_data_files(spark, path), 2)]
    if len(sizes) != 1 or sizes[0] > get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return docs
    n_partitions = min(
        spark.sparkContext.defaultParallelism, sizes[0] // MIN_TASK_BYTES
    )
    return docs.repartition(n_partitions) if n_partitions > 1 else docs


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels from the ``labels`` table as doc_id and label."""
    labels = spark.read.parquet(files.join_path(folder, "labels.parquet"))
    return labels.select("doc_id", F.col("quality").alias("label"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. Single spaces need not be matched."""
    return F.regexp_replace(
        text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
    )


def row_key() -> Column:
    """Build the non-null composite key ``row_key`` from the id and a hash of the text.

    It serves as a join key without carrying the text, even when ids are null or duplicated.
    """
    key = F.struct("doc_id", F.xxhash64(null_to_empty("text")))
    return key.cast("struct<doc_id long, content long>").alias("row_key")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit integer with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def prefilter_texts_by_id(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return doc_id and text for all rows whose id is in ``target_ids``, plus any false positives.

    Ids are checked against a fixed-size broadcast bitmap, so most non-matching texts are dropped
    before a shuffle. The false positive rate grows with the number of target ids.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(ID_BITMAP_WORDS))
    bit = bit_mask(id_hash.bitwiseAND(63))
    bitmap = (
        target_ids.select("doc_id")
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    join_condition = (F.col("word") == word_index) & (
        F.col("bits").bitwiseAND(bit) != 0
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(bitmap), join_condition, "semi"
    )


def filter_by_row_keys(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` in ``selected_keys``.

    Rows with the same id and text are duplicates, and an arbitrary one is kept.
    """
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed_docs.join(selected_keys.select("row_key"), "row_key", "semi")
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )

"""Token ids in raw binary shards, with constant-time lookup by document key.

A store is a directory containing these files::

    shard-*.ids     token ids in ascending doc_id order; little-endian, 16-bit if they all fit
    index-*.mph     one index partition: the pilots of a minimal perfect hash, then its slots
    keys.parquet    all document keys, since a perfect hash does not store them
    manifest.json   the token id dtype and the committed files; written last

A key's SHA-256 determines its index partition, pilot and slot. The slot holds the document's
location and a fingerprint used to reject unknown keys. Each task attempt writes uniquely named
files and the manifest lists only successful attempts, so executor loss cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    to_ragged_bytes,
    mark_run_starts,
    chunk_by_size,
)
from pitboard.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    get_bucket_indices,
    find_pilots,
    get_slot_indices,
)
from pitboard.llm.piece_cache import TOKEN_DTYPE
from pitboard.llm.tokenization import CHUNK_BYTES, DocumentTokenizer
from pitboard.llm.workers import map_partitions, chunk_by_bytes, sanitize_text
from pitboard.session import shuffle_partitions
from pitboard.sources import files
from pitboard.sources.scratch import materialize, scratch_scope

MANIFEST_FILE = "manifest.json"
KEYS = "keys.parquet"

LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

# Bounds on the average number of keys per index partition.
MIN_PART_KEYS = 1 << 8
MAX_PART_KEYS = 1 << 19

TOKENS_PER_READ = 1 << 20

# Shards are range-partitioned by doc_id and a text prefix of this length, so an id can span shards.
BOUNDARY_CHARACTERS = 32


@dataclass(frozen=True)
class TokenStore:
    """A committed token store.

    ``shards`` holds (file name, global token offset) pairs. ``parts`` holds a (file name, key
    count) pair for each index partition.
    """

    uri: str
    id_type: str
    shards: list[tuple[str, int]]
    parts: list[tuple[str, int]]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        output_dir: str,
        shards: int | None = None,
    ) -> TokenStore:
        """Tokenize each full text into an empty directory accessible to both Spark and PyArrow.

        Writes at most ``shards`` shard files, defaulting to the session's shuffle partition count.
        A null or empty text is stored as the end token id. Null doc_ids sort first. Rows with a
        duplicate doc_id are all stored, ordered by text and distinguished by a zero-based
        ``occurrence``. A heavily duplicated doc_id spans several shards. Other columns are
        ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        if files.list_names(spark, output_dir):
            raise FileExistsError(f"{output_dir} is not empty")
        uri = files.qualify_path(spark, output_dir)
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path)
        id_type = "<u2" if tokenizer.largest_id < 1 << 16 else "<u4"
        partition_keys = "doc_id", F.substring("text", 1, BOUNDARY_CHARACTERS)
        sorted_df = (
            docs.select(
                F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
            )
            .repartitionByRange(shards or shuffle_partitions(spark), *partition_keys)
            .sortWithinPartitions("doc_id", "text")
        )
        schema = "doc_id long, occurrence long, file string, offset long, n_tokens long"
        shard_keys_df = map_partitions(
            lambda batches: _write_shard(batches, tokenizer, uri, id_type),
            sorted_df,
            schema,
        )
        with scratch_scope(spark):
            renumbered_df = _renumber_occurrences_across_shards(
                materialize(shard_keys_df, "shard-keys")
            )
            renumbered_df.write.parquet(files.join_path(output_dir, KEYS))

        keys_df = spark.read.schema(schema).parquet(files.join_path(output_dir, KEYS))
        shard_stats = sorted(
            keys_df.groupBy("file").agg(F.sum("n_tokens"), F.count("*")).collect()
        )
        shard_names = [name for name, _, _ in shard_stats]
        shard_starts = lengths_to_bounds(
            np.array([n_tokens for _, n_tokens, _ in shard_stats], np.int64)
        )[:-1].tolist()
        index_parts = _write_index(
            keys_df, sum(count for _, _, count in shard_stats), shard_names, uri
        )
        store = cls(
            uri, id_type, list(zip(shard_names, shard_starts, strict=True)), index_parts
        )
        manifest = {
            name: value for name, value in asdict(store).items() if name != "uri"
        }
        files.write_text(
            spark, files.join_path(output_dir, MANIFEST_FILE), json.dumps(manifest)
        )
        return store

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at an absolute path or URI. Neither this nor ``get`` needs Spark."""
        with _open_input_file(uri, MANIFEST_FILE) as manifest:
            return cls(str(uri), **json.load(manifest))

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids using three small reads, or None if the key is unknown."""
        if not self.parts:
            return None
        key = ":".join(
            str(value) for value in (doc_id, occurrence) if value is not None
        )
        digest = hashlib.sha256(key.encode()).digest()
        bucket_hash, slot_hash, fingerprint = _hashes(pa.array([digest]))
        file_name, n_keys = self.parts[
            int.from_bytes(digest[:4], "big") % len(self.parts)
        ]
        with _open_input_file(self.uri, file_name) as index_file:
            pilot = _read_array(
                index_file, PILOT_DTYPE, get_bucket_indices(bucket_hash, n_keys)[0], 1
            )
            slot = _read_array(
                index_file,
                SLOT,
                get_slot_indices(pilot, slot_hash, n_keys)[0],
                1,
                _pilot_bytes(n_keys),
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        return self._read_ids(*(int(slot[field]) for field in LOCATION_COLUMNS))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the doc_id and occurrence of every stored document."""
        path = files.join_path(unquote(self.uri), KEYS)
        return spark.read.schema("doc_id long, occurrence long").parquet(path)

    def lookup(self, keys_df: DataFrame, occurrence: Column | int = 0) -> DataFrame:
        """Return doc_id, occurrence, start, n_tokens and packed ``ids`` per row of ``keys_df``.

        ``keys_df`` must have a doc_id column. ``start`` is the document's global token offset.
        Unknown keys are dropped.
        """
        requests_df = keys_df.select(
            F.col("doc_id").cast("long"),
            F.lit(occurrence).cast("long").alias("occurrence"),
        )
        partitioned_df = (
            _with_index_partition(requests_df, max(1, len(self.parts)))
            .filter(F.lit(bool(self.parts)))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        schema = "doc_id long, occurrence long, shard long, offset long, n_tokens long"
        locations_df = (
            map_partitions(self._find_places, partitioned_df, schema)
            .repartition(
                max(1, len(self.shards)),
                "shard",
                F.floor(F.col("offset") / TOKENS_PER_READ),
            )
            .sortWithinPartitions("shard", "offset")
        )
        schema = "doc_id long, occurrence long, start long, n_tokens long, ids binary"
        return map_partitions(self._read_places, locations_df, schema)

    def _find_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_slices = (
            batch[start:stop]
            for batch in batches
            for start, stop in _iter_run_bounds(
                mark_run_starts(batch["part"].to_numpy())
            )
        )
        for partition_id, key_batches in groupby(
            partition_slices, lambda key_batch: key_batch["part"][0].as_py()
        ):
            file_name, n_keys = self.parts[partition_id]
            with _open_input_file(self.uri, file_name) as index_file:
                pilots = _read_array(index_file, PILOT_DTYPE, 0, bucket_count(n_keys))
                slots = _read_array(index_file, SLOT, 0, n_keys, _pilot_bytes(n_keys))
            for key_batch in key_batches:
                bucket_hashes, slot_hashes, fingerprints = _hashes(key_batch["digest"])
                candidate_slots = slots[
                    get_slot_indices(
                        pilots[get_bucket_indices(bucket_hashes, n_keys)],
                        slot_hashes,
                        n_keys,
                    )
                ]
                locations = {
                    field: candidate_slots[field].astype(np.int64)
                    for field in LOCATION_COLUMNS
                }
                result = pa.record_batch({**_key_columns(key_batch), **locations})
                yield result.filter(candidate_slots["fingerprint"] == fingerprints)

    def _read_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read the token ids at each location, coalescing contiguous documents into one read."""
        shard_starts = np.array([start for _, start in self.shards])
        for batch in batches:
            for chunk in chunk_by_size(batch["n_tokens"].to_numpy(), TOKENS_PER_READ):
                shards, offsets, lengths = (
                    batch[field][chunk].to_numpy() for field in LOCATION_COLUMNS
                )
                bounds = lengths_to_bounds(lengths)
                ids = [
                    self._read_ids(
                        shards[first], offsets[first], bounds[stop] - bounds[first]
                    )
                    for first, stop in _iter_run_bounds(
                        mark_run_starts(shards) | mark_run_starts(offsets - bounds[:-1])
                    )
                ]
                yield pa.record_batch(
                    {
                        **_key_columns(batch[chunk]),
                        "start": shard_starts[shards] + offsets,
                        "n_tokens": lengths,
                        "ids": to_binary_column(
                            np.concatenate(ids, dtype=TOKEN_DTYPE), bounds
                        ),
                    }
                )

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        with _open_input_file(self.uri, self.shards[shard][0]) as shard_file:
            return _read_array(shard_file, np.dtype(self.id_type), offset, n_tokens)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: DocumentTokenizer,
    uri: str,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = _make_attempt_file_name("shard", TaskContext.get().partitionId(), "ids")
    tokens_written = 0
    previous_id = object()
    occurrence = 0
    with _open_output_stream(uri, file_name) as shard_file:
        for batch in chain([first_batch], batches):
            for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
                ids, bounds = tokenizer.encode_portion(batch["text"][chunk])
                shard_file.write(ids.astype(id_type))
                occurrences = []
                for doc_id in batch["doc_id"][chunk].to_pylist():
                    previous_id, occurrence = doc_id, (
                        occurrence + 1 if doc_id == previous_id else 0
                    )
                    occurrences.append(occurrence)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "occurrence": occurrences,
                        "file": pa.repeat(file_name, len(occurrences)),
                        "offset": tokens_written + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                    }
                )
                tokens_written += len(ids)


def _renumber_occurrences_across_shards(keys_df: DataFrame) -> DataFrame:
    """Offset ``occurrence`` by the number of rows with the same doc_id in earlier shards.

    Only a shard's first doc_id can appear earlier, so the broadcast has at most one row per shard.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("file")
    prior_count = F.sum("count").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts_df = (
        keys_df.groupBy("doc_id", "file")
        .count()
        .select("file", F.col("doc_id").alias("first_id"), prior_count.alias("earlier"))
        .dropna(subset="earlier")
    )
    occurrence_offset = F.when(
        F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("earlier")
    )
    return (
        keys_df.join(F.broadcast(prior_counts_df), "file", "left")
        .withColumn("occurrence", F.col("occurrence") + F.zeroifnull(occurrence_offset))
        .select(keys_df.columns)
    )


def _write_index(
    keys_df: DataFrame, n_docs: int, shard_names: list[str], uri: str
) -> list[tuple[str, int]]:
    def write_partition(table: pa.Table) -> pa.Table:
        bucket_hashes, slot_hashes, fingerprints = _hashes(
            table["digest"].combine_chunks()
        )
        pilots = find_pilots(bucket_hashes, slot_hashes)
        slot_indices = get_slot_indices(
            pilots[get_bucket_indices(bucket_hashes, len(table))],
            slot_hashes,
            len(table),
        )
        slots = np.zeros(len(table), SLOT)
        slots["fingerprint"][slot_indices] = fingerprints
        slots["shard"][slot_indices] = pc.index_in(
            table["file"], pa.array(shard_names, table["file"].type)
        )
        slots["offset"][slot_indices], slots["n_tokens"][slot_indices] = (
            table["offset"],
            table["n_tokens"],
        )
        file_name = _make_attempt_file_name("index", table["part"][0].as_py(), "mph")
        with _open_output_stream(uri, file_name) as index_file:
            index_file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"file": [file_name], "keys": [len(table)]})

    if not n_docs:
        return []
    parallelism = min(shuffle_partitions(keys_df.sparkSession), n_docs // MIN_PART_KEYS)
    grouped_keys = _with_index_partition(
        keys_df, max(parallelism, math.ceil(n_docs / MAX_PART_KEYS))
    ).groupBy("part")
    return sorted(
        map(
            tuple,
            grouped_keys.applyInArrow(
                write_partition, "file string, keys long"
            ).collect(),
        )
    )


def _with_index_partition(keys_df: DataFrame, n_partitions: int) -> DataFrame:
    digest = F.sha2(F.concat_ws(":", "doc_id", "occurrence"), 256)
    digest_prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return keys_df.withColumns(
        {"digest": F.unhex(digest), "part": digest_prefix % n_partitions}
    )


def _hashes(digests: pa.Array) -> np.ndarray:
    """Split the last 24 bytes of each digest into a bucket hash, a slot hash and a fingerprint."""
    return to_ragged_bytes(digests)[0].view("<u8").reshape(-1, 4).T[1:]


def _key_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: batch[name] for name in ("doc_id", "occurrence")}


def _iter_run_bounds(is_run_start: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.flatnonzero(is_run_start).tolist(), len(is_run_start)])


def _pilot_bytes(n_keys: int) -> int:
    return bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _make_attempt_file_name(prefix: str, partition_id: int, extension: str) -> str:
    return f"{prefix}-{partition_id:08d}-{uuid.uuid4().hex[:12]}.{extension}"


def _open_output_stream(uri: str, file_name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(files.join_path(uri, file_name))
    return file_system.open_output_stream(path)


def _open_input_file(uri: str, file_name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(files.join_path(uri, file_name))
    return file_system.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read ``count`` values from index ``start``. Raises an error if the file is truncated."""
    buffer = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype, count)

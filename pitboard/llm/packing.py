"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Documents are assigned to pseudo-random
groups by a hash of id and text, and each group is packed independently: Spark sorts its pieces by
descending length, and a tournament tree finds the first sequence each fits in logarithmic time.
The result does not depend on the input partitioning, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
)
from pitboard.llm.piece_cache import TOKEN_DTYPE
from pitboard.llm.tokenization import CHUNK_BYTES, DocumentTokenizer
from pitboard.llm.workers import map_partitions, chunk_by_bytes, sanitize_text

# First-fit decreasing waste grows roughly as sqrt(group size), so larger groups gain little.
DOCUMENTS_PER_GROUP = 4096

PLACEMENT_SCHEMA = "sequence_id long, offset long"


class TournamentTree:
    """Tracks the remaining capacity of each bin. Internal nodes hold the max of their children."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits. Return the bin index and the item's offset."""
        if not 0 < size <= self.capacity:
            raise ValueError(f"a piece of {size} tokens does not fit {self.capacity}")
        if self._room[1] < size:
            self._double()
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self.capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._leaves :] + [self.capacity] * self._leaves
        self._leaves = len(leaves)
        self._room = remaining = [0] * self._leaves + leaves
        for node in reversed(range(1, self._leaves)):
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def tokenize_and_split(
    docs: DataFrame, tokenizer: DocumentTokenizer, max_tokens: int
) -> DataFrame:
    """Tokenize each text and split it into pieces of ``max_tokens``; the last may be shorter.

    Returns doc_id, start, length, doc_tokens, the packed ``ids`` and ``doc_key`` (a hash of id and
    text); other columns are dropped. A null or empty text yields one piece containing the end token.
    Every row is treated as a separate document, even if its id is null or duplicated.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
                ids, bounds = tokenizer.encode_portion(batch["text"][chunk])
                token_counts = np.diff(bounds)
                piece_counts = -(-token_counts // max_tokens)
                doc_idx = bounds_to_row_indices(lengths_to_bounds(piece_counts))
                starts = concat_ranges(0, piece_counts) * max_tokens
                lengths = np.minimum(token_counts[doc_idx] - starts, max_tokens)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[doc_idx],
                        "ids": to_binary_column(ids, lengths_to_bounds(lengths)),
                        "doc_key": batch["doc_key"][chunk].take(doc_idx),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, doc_key long"
    return map_partitions(
        tokenize_partition,
        texts.withColumn("doc_key", F.xxhash64("doc_id", "text")),
        schema,
    )


def compute_num_groups(
    docs: DataFrame, docs_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of groups needed for about ``docs_per_group`` documents each."""
    return max(1, math.ceil(docs.count() / docs_per_group))


def pack_pieces(
    pieces: DataFrame, max_tokens: int, groups: int, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have doc_id, doc_key, start and length.

    Other columns are passed through, and existing placements are overwritten. Pieces in a sequence
    are contiguous from offset 0; sequence ids are unique but not consecutive. Ties on length are
    broken by doc_id, doc_key and start. Groups are assigned by ``doc_key``, so null or duplicate
    ids do not cause skew.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, tree = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            lengths = batch["piece"].field("length").to_pylist()
            for group, length in zip(batch["group"].to_pylist(), lengths, strict=True):
                if group != current_group:
                    current_group = group
                    tree = TournamentTree(max_tokens)
                bin_idx, offset = tree.place(length)
                sequence_ids.append(bin_idx * groups + group)
                offsets.append(offset)
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    pieces = pieces.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64("doc_key", F.lit(seed)), F.lit(groups)).cast("int")
    tiebreak_cols = ["piece.doc_id", "piece.doc_key", "piece.start"]
    sorted_pieces = (
        pieces.select(group.alias("group"), F.struct("*").alias("piece"))
        .repartitionById(groups, "group")
        .sortWithinPartitions("group", F.desc("piece.length"), *tiebreak_cols)
    )
    schema = f"{sorted_pieces.select('piece').schema.toDDL()}, {PLACEMENT_SCHEMA}"
    return map_partitions(pack_partition, sorted_pieces, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int, pad_id: int, keep_powers_of_two: bool = True
) -> DataFrame:
    """Build one row per sequence with its padded ``ids``, ``n_tokens`` and piece offsets.

    If ``keep_powers_of_two`` is set, sequences whose length is a power of two are left unpadded,
    for trainers that batch by length.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    n_tokens = F.col("n_tokens")
    skip_padding = F.lit(keep_powers_of_two) & (F.bit_count(n_tokens) == 1)
    target_bytes = (
        F.when(skip_padding, n_tokens).otherwise(max_tokens) * TOKEN_DTYPE.itemsize
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, target_bytes.cast("int"), padding).alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )

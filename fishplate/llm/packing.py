"""Pack tokenized documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. Pieces are hash-partitioned into pools of bounded size. Each pool is
packed with best-fit decreasing, then refined by a local search that moves and swaps pieces between underfull sequences.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishplate.functions.cells import unique_column_name
from fishplate.llm.kernels import bin_swaps
from fishplate.llm.kernels.encoder import Encoder
from fishplate.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_binaries,
)
from fishplate.llm.steps import num_partitions_for, stored, partition_by_group
from fishplate.llm.tasks import broadcast, map_chunks

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_PER_POOL = 50_000
# Larger chunks have a higher proportion of repeated words.
CHUNK_BYTES = 2 * 2**20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into pieces of ``capacity`` tokens; only piece 0 can be shorter.

    Returns ``doc_id``, ``piece``, ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian uint32 token ids). A null or empty text yields only ``end_id``. Each row is treated as a document,
    including duplicate rows and rows with a null id. Other columns are ignored. The tokenizer file is read locally
    by the application, by default from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoder_bc = broadcast(docs.sparkSession, Encoder(path.read_text(encoding="utf-8")))

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        token_ids, offsets = encoder_bc.value.encode(chunk["text"])
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_index = parent_indices(n_pieces)
        piece_index = concat_ranges(0, n_pieces)
        end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        start = np.maximum(end - capacity, 0)
        return {
            "doc_id": chunk["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": to_binaries(
                np.insert(token_ids, offsets[1:], end_id),
                counts_to_offsets(end - start),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        docs.select("doc_id", "text"), tokenize_chunk, schema, CHUNK_BYTES
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Pieces in a sequence are contiguous from offset 0. ``pieces`` requires ``doc_id``, ``piece`` and a ``length``
    between 1 and ``capacity``; other columns are passed through. Ties on length are broken by ``doc_id`` and
    ``piece``, so the result is independent of input partitioning. Duplicate rows are placed separately, and empty
    input produces empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    n_pools = num_partitions_for(pieces.count(), pieces_per_pool)
    pool_col = unique_column_name(pieces, "pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        sequence_index, offset = _compute_placements(
            table["length"].to_pylist(), capacity
        )
        sequence_id = pa.array(sequence_index * n_pools + table[pool_col][0].as_py())
        return (
            table.drop_columns(pool_col)
            .append_column("sequence_id", sequence_id)
            .append_column("offset", [offset])
        )

    pooled_pieces = pieces.withColumn(
        pool_col, F.pmod(F.xxhash64(F.struct("*")), F.lit(n_pools)).cast("int")
    )
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return partition_by_group(pooled_pieces, pool_col, n_pools).applyInArrow(
        pack_pool, output_schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _compute_placements(
    sorted_lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset for each piece, given the piece lengths in ascending order."""
    if not 0 < sorted_lengths[0] <= sorted_lengths[-1] <= capacity:
        raise ValueError(f"pieces must hold from 1 to {capacity} tokens")
    bins = bin_swaps.improve_packing(
        bin_swaps.best_fit_decreasing(sorted_lengths, capacity), capacity
    )
    counts = np.array([len(items) for items in bins])
    lengths = np.array([length for items in bins for length in items])
    sequence_index = parent_indices(counts)
    global_offsets = counts_to_offsets(lengths)[:-1]
    offset = global_offsets - global_offsets[counts_to_offsets(counts)[sequence_index]]
    order = np.argsort(lengths, kind="stable")
    return sequence_index[order], offset[order]

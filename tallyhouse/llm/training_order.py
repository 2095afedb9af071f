"""Token shards in training order: shuffled once at write time, then read sequentially.

Documents are sorted by id, terminated with an end token and concatenated into one token stream,
which is split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot
(its position in training order), and each slot range maps to one partition and one file. Files hold
raw little-endian token ids with a fixed stride, so a trainer can resume at any slot with one seek.
The output depends only on the documents and parameters, not on the input partitioning.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from tallyhouse.llm.batches import (
    Columns,
    pack_binaries,
    lengths_to_offsets,
    unpack_binaries,
    map_batches,
    map_partitions,
    positions_in_segments,
)
from tallyhouse.llm.bpe import codec_of
from tallyhouse.llm.corpus import select_keyed_texts, scratch_tables
from tallyhouse.llm.feistel import permute
from tallyhouse.sources.workspace import output_folder, create_small_dataframe

MANIFEST = "manifest.json"

_PIECES_SCHEMA = "slot long, sequence long, position int, doc_id long, ids binary"
_INDEX_SCHEMA = (
    "slot long, sequence long, shard string, byte_offset long, n_tokens long, "
    "doc_ids array<long>, crc32 long"
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot, stored as the manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def write_training_order(
    docs: DataFrame,
    rank_path: str,
    out_dir: str | None = None,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2_048,
    sequences_per_shard: int = 4_096,
    passes: int = 3,
) -> DataFrame:
    """Write the shards, their index and finally the manifest to `out_dir`, and return the index.

    The index has one row per sequence: `slot`, `sequence` (position in the stream), `shard` (file
    name), `byte_offset`, `n_tokens` before padding, ordered `doc_ids`, and `crc32`. Shards are
    written in `passes` groups, so only that fraction of the tokens is shuffled at a time. Raises
    FileExistsError if the output directory is not empty.

    Every row is a document, including duplicates. Null ids sort last, and ties on id are broken by
    a hash of the text. A null or empty text produces only the end token, and a long text spans
    multiple sequences. The stream's last sequence is padded with end tokens. Empty input produces
    no shards, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, out_dir, "training-order")
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    index_dir = (folder / "index").create()
    rank_bytes = Path(rank_path).read_bytes()
    end_id = codec_of(rank_bytes).size
    dtype = "<u2" if end_id < 1 << 16 else "<u4"

    with scratch_tables(spark) as store:
        stream, n_tokens = _assign_global_offsets(
            store(_tokenize_range_partitions(docs, rank_bytes, dtype))
        )
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, dtype, end_id, key
        )
        shards_per_pass = max(-(-layout.n_shards // passes), 1)
        for first_shard in range(0, layout.n_shards, shards_per_pass):
            shards = range(
                first_shard, min(first_shard + shards_per_pass, layout.n_shards)
            )
            _write_shards(stream, layout, shards, folder.uri).write.parquet(
                index_dir.path, "append"
            )
    folder.write_record(MANIFEST, asdict(layout))
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_dir.path)


def read_sequences(folder_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield token sequences in training order, starting at `first_slot`."""
    fs, folder = FileSystem.from_uri(folder_uri)
    with fs.open_input_stream(f"{folder}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        slots = layout.slots(shard)
        n_skipped = min(max(first_slot - slots.start, 0), len(slots))
        with fs.open_input_file(f"{folder}/{_shard_name(shard)}") as source:
            source.seek(n_skipped * layout.stride)
            for _ in slots[n_skipped:]:
                yield np.frombuffer(source.read(layout.stride), layout.dtype)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _tokenize_range_partitions(
    docs: DataFrame, rank_bytes: bytes, dtype: str
) -> DataFrame:
    """Range-partition documents by key and tokenize them, with a partition-local `start` offset."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec, batch_start = codec_of(rank_bytes), 0
        for batch in batches:
            ids, offsets = codec.encode(batch["text"])
            ids = np.insert(ids.astype(dtype), offsets[1:], codec.size)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "start": batch_start + offsets[:-1],
                "length": np.diff(offsets),
                "ids": pack_binaries(ids, offsets),
            }
            batch_start += len(ids)

    # Salt with the input partition id to spread duplicate rows; their order does not matter.
    salted = select_keyed_texts(docs).withColumn("origin", spark_partition_id())
    ordered = salted.repartitionByRange("key", "origin").sortWithinPartitions("key")
    schema = "doc_id long, start long, length long, ids binary"
    encoded = map_partitions(
        ordered.select("key.doc_id", "text"), encode_partition, schema
    )
    return encoded.withColumn("range", spark_partition_id())


def _assign_global_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with global `start` offsets, and the total token count.

    Only one total per partition is collected to the driver.
    """
    totals = sorted(encoded.groupBy("range").agg(F.sum("length")).collect())
    offsets = list(accumulate((total for _, total in totals), initial=0))
    rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    offsets_df = create_small_dataframe(
        encoded.sparkSession, rows, "range int, opening long"
    )
    start = (col("opening") + col("start")).alias("start")
    return (
        encoded.join(broadcast(offsets_df), "range").select("doc_id", start, "ids"),
        offsets[-1],
    )


def _write_shards(
    stream: DataFrame, layout: ShardLayout, shards: range, folder_uri: str
) -> DataFrame:
    partition_id = expr(f"slot div {layout.sequences_per_shard}") - shards.start
    chunks = map_batches(
        stream, partial(_split_at_sequence_boundaries, layout), _PIECES_SCHEMA
    )
    pass_chunks = chunks.filter(partition_id.between(0, len(shards) - 1))
    by_shard = pass_chunks.repartitionById(len(shards), partition_id.cast("int"))
    return map_partitions(
        by_shard, partial(_write_shard, layout, folder_uri), _INDEX_SCHEMA
    )


def _split_at_sequence_boundaries(
    layout: ShardLayout, batch: pa.RecordBatch
) -> Columns:
    """Split documents at sequence boundaries and assign each chunk to its sequence's slot."""
    seq_len = layout.sequence_length
    ids, offsets = unpack_binaries(batch["ids"], layout.dtype)
    starts = batch["start"].to_numpy()
    ends = starts + np.diff(offsets)
    n_chunks = (ends - 1) // seq_len - starts // seq_len + 1
    row_indices = np.repeat(np.arange(len(starts)), n_chunks)
    sequences = starts[row_indices] // seq_len + positions_in_segments(n_chunks)
    positions = np.maximum(starts[row_indices] - sequences * seq_len, 0)
    lengths = np.minimum(ends[row_indices] - sequences * seq_len, seq_len) - positions
    return {
        "slot": permute(sequences, layout.n_sequences, layout.key),
        "sequence": sequences,
        "position": positions,
        "doc_id": batch["doc_id"].take(row_indices),
        "ids": pack_binaries(ids, lengths_to_offsets(lengths)),
    }


def _write_shard(
    layout: ShardLayout, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assemble and write one shard, then yield its index rows. The layout bounds its size."""
    sort_keys = [("slot", "ascending"), ("position", "ascending")]
    chunks = pa.Table.from_batches(list(batches)).sort_by(sort_keys)
    slots, first_chunk_indices = np.unique(chunks["slot"].to_numpy(), return_index=True)
    chunk_offsets = np.append(first_chunk_indices, len(chunks))
    ids, id_offsets = unpack_binaries(chunks["ids"].combine_chunks(), layout.dtype)
    lengths = np.diff(id_offsets[chunk_offsets])
    shard = np.full((len(slots), layout.sequence_length), layout.end_id, layout.dtype)
    shard[np.arange(layout.sequence_length) < lengths[:, None]] = ids

    name = _shard_name(slots[0] // layout.sequences_per_shard)
    _write_atomically(folder_uri, name, shard)
    yield {
        "slot": slots,
        "sequence": chunks["sequence"].to_numpy()[first_chunk_indices],
        "shard": [name] * len(slots),
        "byte_offset": np.arange(len(slots)) * layout.stride,
        "n_tokens": lengths,
        "doc_ids": pa.ListArray.from_arrays(
            chunk_offsets, chunks["doc_id"].combine_chunks()
        ),
        "crc32": [zlib.crc32(sequence) for sequence in shard],
    }


def _write_atomically(folder_uri: str, name: str, shard: np.ndarray) -> None:
    """Write to a temporary file, then rename it into place. Task retries are idempotent."""
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as sink:
        sink.write(shard.tobytes())
    fs.move(temp_path, f"{folder}/{name}")

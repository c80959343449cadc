"""Write packed sequences to binary shards in training order.

A shard contains only fixed-length sequences of little-endian unsigned token ids. Slot ``s`` of the training order
is row ``s % sequences_per_shard`` of shard ``s // sequences_per_shard``, so a trainer can read sequentially and
resume from a slot number alone.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_xor, col, expr, xxhash64

from bankloom.llm.arrays import mix64
from bankloom.llm.corpus import freeing_shuffles, map_batches, prepare_workers
from bankloom.llm.packing import SEQUENCE_TOKENS
from bankloom.sources.folders import STAGING_PREFIX, Folder
from bankloom.sources.tables import Table

FEISTEL_ROUNDS = 8
PLAN_FILE = "plan.json"
MANIFEST_FILE = "manifest.json"
INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, crc32 long, doc_ids array<long>"


def feistel_slots(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through a permutation of ``range(count)`` seeded by ``key``, without a lookup table or a sort.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are permuted again until
    they fall below ``count`` (cycle-walking; Black and Rogaway, 2002), which takes under four iterations on average.
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if (slots >= count).any():
        raise ValueError(f"Only the numbers from 0 to {count - 1} have a slot")
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot."""

    sequences: int
    sequence_tokens: int
    id_bytes: int
    sequences_per_shard: int
    pad_id: int
    key: str
    content_hash: int

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.id_bytes

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[Iterator[tuple]]:
    """Stream slot-ordered segments to shard files. Each file is renamed once complete, and retries are idempotent."""
    fs, root = FileSystem.from_uri(folder)
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.sequence_tokens
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for shard, shard_segments in groupby(segments, itemgetter("shard")):
        index_rows = []
        staging_path = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"
        with fs.open_output_stream(staging_path, buffer_size=1 << 20) as stream:
            for slot, (*parts,) in groupby(shard_segments, itemgetter("slot")):
                ids = b"".join(part["ids"] for part in parts)
                record = ids + padding[len(ids) :]
                if len(
                    record
                ) != layout.stride or slot != shard * layout.sequences_per_shard + len(
                    index_rows
                ):
                    raise ValueError(
                        "Sequences must fit the stride and be numbered from 0 without gaps"
                    )
                stream.write(record)
                location = (
                    slot,
                    shard,
                    len(index_rows) * layout.stride,
                    parts[0]["sequence_id"],
                )
                index_rows.append(
                    (
                        *location,
                        len(ids) // layout.id_bytes,
                        zlib.crc32(record),
                        [p["doc_id"] for p in parts],
                    )
                )
        fs.move(staging_path, f"{root}/{shard_name(shard)}")
        yield map(list, zip(*index_rows))


def write_training_shards(
    segments: DataFrame,
    folder: str,
    key: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_bytes: int = 4,
    sequences_per_shard: int = 4096,
    pad_id: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Write the output of ``pack_documents`` to ``folder`` in a random order seeded by ``key``, and return the index.

    The index has one row per sequence: its ``slot, shard, byte_offset, sequence_id``, its ``n_tokens`` before padding,
    the ``crc32`` of its stored bytes and its ``doc_ids``. Empty input produces no shards and an empty index, and extra
    columns are ignored. ``folder`` must be on shared storage that PyArrow can open.

    Slots are written in ``waves``, each range-partitioned separately to limit shuffle storage. A rerun resumes after
    the last completed wave, and raises ``ValueError`` if the folder was initialized with different sequences or
    settings. The manifest is written last, so readers never see partial output.
    """
    spark = segments.sparkSession
    prepare_workers(spark)
    aggregates = [
        F.max("sequence_id") + 1,
        bit_xor(xxhash64("sequence_id", "offset", "doc_id", "ids")),
    ]
    sequences, content_hash = segments.agg(*aggregates).first()
    layout = ShardLayout(
        sequences or 0,
        sequence_tokens,
        id_bytes,
        sequences_per_shard,
        pad_id,
        key,
        content_hash or 0,
    )
    target = Folder(spark, folder)
    plan = json.dumps(asdict(layout))
    if PLAN_FILE not in target.names():
        target.publish_text(PLAN_FILE, plan)
    if target.read_text(PLAN_FILE) != plan:
        raise ValueError(f"{folder} holds shards of other sequences or settings")

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(feistel_slots(sequence_ids.to_numpy(), layout.sequences, key))

    # Mark the UDF nondeterministic so Spark does not evaluate it twice, for a wave's filter and for its projection.
    slot = assign_slots.asNondeterministic()("sequence_id")
    with_slots = segments.select(
        "sequence_id", "offset", "doc_id", "ids", slot.alias("slot")
    )
    with_slots = with_slots.withColumn("shard", expr(f"slot DIV {sequences_per_shard}"))
    write = partial(_write_shards, folder=target.uri(), layout=layout)
    index = Table(spark, f"{folder}/index")
    index.ensure(INDEX_SCHEMA)
    wave_size = max(-(-layout.shards // waves), 1)
    for start in range(
        max(map(int, index.labels()), default=0), layout.shards, wave_size
    ):
        wave = with_slots.filter(col("shard").between(start, start + wave_size - 1))
        # Slots are contiguous, so the range partition boundaries are known without sampling.
        wave = wave.repartitionById(wave_size, (col("shard") - start).cast("int"))
        with freeing_shuffles(spark):
            index.append(
                map_batches(
                    wave.sortWithinPartitions("slot", "offset"), write, INDEX_SCHEMA
                ),
                str(start + wave_size),
            )
    if MANIFEST_FILE not in target.names():
        target.publish_text(MANIFEST_FILE, plan)
    return index.read()


def read_sequences(
    folder: str, start_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``start_slot``. Runs in the trainer and starts no Spark job.

    With ``n`` workers, worker ``i`` should read from ``start_slot + i`` with a ``step`` of ``n``. A truncated shard
    raises ``EOFError``, since skipping the missing rows would shift every later slot.
    """
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    locations = (
        divmod(slot, layout.sequences_per_shard)
        for slot in range(start_slot, layout.sequences, step)
    )
    for shard, shard_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as stream:
            for _, row in shard_locations:
                record = stream.read_at(layout.stride, row * layout.stride)
                if len(record) != layout.stride:
                    raise EOFError(
                        f"{shard_name(shard)} ends before the end of its sequence {row}"
                    )
                yield np.frombuffer(record, f"<u{layout.id_bytes}")

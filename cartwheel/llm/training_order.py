"""Training-order materialisation: packed token sequences in a seeded global order.

Documents are tokenised and packed into sequences of a fixed length. A keyed
Feistel permutation gives every sequence a slot in the training order, and
shards of consecutive slots are written as fixed-stride binary records, so a
reader can start at any slot by arithmetic alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm import tokens
from cartwheel.llm.corpus import in_slices, mix64, read_table, stage, texts_of
from cartwheel.session import new_work_dir

_PACKED = pa.schema([("part", pa.int32()), ("seq", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("n_tokens", pa.int32()), ("ids", pa.binary())])

FEISTEL_ROUNDS = 6


def permute(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each index under a keyed permutation of 0..total-1.

    A balanced Feistel network permutes the smallest even-bit domain that holds
    ``total``; results outside 0..total-1 are sent through it again (cycle
    walking) until they fall inside, which keeps the map one-to-one.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix64(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + np.uint64(key & 0xFFFFFFFFFFFFFFFF))
    out = np.asarray(index, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix64(right + k) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= np.uint64(total)]
    return out.astype(np.int64)


def _pack(ranks: bytes, length: int, dtype: str):
    """Concatenate a task's documents, each followed by the end token, and cut compressed sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.encoding_of(ranks)
        codec = pa.Codec("zstd", 3)
        end = encoding.n_vocab
        part, seq = TaskContext.get().partitionId(), 0
        pieces: list[np.ndarray] = []
        owners: list[int] = []
        filled = 0

        def sequence() -> tuple:
            ids = np.concatenate(pieces)
            padded = np.full(length, end, dtype=dtype)
            padded[:len(ids)] = ids
            return part, seq, list(owners), len(ids), codec.compress(padded, asbytes=True)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED)],
                                              schema=_PACKED)

        rows: list[tuple] = []
        for b in in_slices(batches):
            for doc_id, text in zip(b.column("doc_id").to_pylist(), texts_of(b)):
                ids = encoding.encode_ordinary(text.decode("utf-8", "replace"))
                ids.append(end)
                ids = np.array(ids, dtype=dtype)
                while len(ids):
                    pieces.append(ids[:length - filled])
                    owners.append(doc_id)
                    filled += len(pieces[-1])
                    ids = ids[len(pieces[-1]):]
                    if filled == length:
                        rows.append(sequence())
                        pieces, owners, filled, seq = [], [], 0, seq + 1
                        if len(rows) == 256:
                            yield batch(rows)
                            rows = []
        if filled:
            rows.append(sequence())
        if rows:
            yield batch(rows)

    return run


def _unpacked(size: int):
    """Decompress the sequences, a few hundred at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches):
            ids = [pa.decompress(v, size, "zstd", asbytes=True) for v in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("shard"), b.column("slot"), pa.array(ids, pa.binary())],
                                             names=["shard", "slot", "ids"])

    return run


def write_training_order(documents: DataFrame, path: str, vocabulary: str, length: int = 4096,
                         shard_sequences: int = 8192, key: int = 1) -> DataFrame:
    """Write ``documents`` as shards of token sequences in a seeded order; return the manifest.

    Each document's tokens are followed by one end token (the id after the
    vocabulary) and documents are packed back to back; only the last sequence
    of a task is padded, with end tokens. Null and empty texts contribute their
    end token alone, repeated rows are written as often as they occur, and an
    empty table gives no shard. Every token of every document is written.

    ``path/shard=K`` holds slots ``K * shard_sequences`` onwards, one file per
    shard. A record is ``length`` little-endian ids followed by one zero id
    (two bytes per id for vocabularies below 65,536, else four), so slot ``s``
    starts at byte ``s % shard_sequences * record_bytes`` of its shard.

    Manifest: ``slot, shard, byte_offset, n_tokens, doc_ids`` (documents in the
    order they appear in the sequence).
    """
    ranks = tokens.read_vocabulary(vocabulary)
    wide = tokens.encoding_of(ranks).n_vocab + 1 > 1 << 16
    dtype, width = ("<u4", 4) if wide else ("<u2", 2)
    packed = stage(documents.select("doc_id", "text").mapInArrow(
        _pack(ranks, length, dtype),
        "part int, seq bigint, doc_ids array<bigint>, n_tokens int, ids binary"), "packed-sequences")

    # One row per task that packed sequences: small whatever the corpus holds.
    parts = packed.groupBy("part").agg(F.count("*").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    total = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.pandas_udf("bigint")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    placed = (packed.join(F.broadcast(offsets), "part")
              .withColumn("slot", slot_of(F.col("first") + F.col("seq")))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int")))
    shards = -(-total // shard_sequences)
    # Each shard is one task. Its sequences cross the network compressed, each on its own.
    (placed.select("shard", "slot", "ids").repartitionById(max(1, shards), "shard")
     .mapInArrow(_unpacked(length * width), "shard int, slot bigint, ids binary")
     .sortWithinPartitions("shard", "slot")
     .select("shard", F.col("ids").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\0" * width).option("compression", "none").text(path))
    return placed.select("slot", "shard",
                         (F.col("slot") % shard_sequences * ((length + 1) * width)).alias("byte_offset"),
                         "n_tokens", "doc_ids")


def read_sequences(spark: SparkSession, path: str, first: int, count: int, length: int = 4096,
                   shard_sequences: int = 8192, width: int = 2) -> DataFrame:
    """``slot, ids`` of ``count`` sequences from slot ``first`` on, opening only the shards that hold them."""
    stride = (length + 1) * width
    inside = F.col("shard").between(first // shard_sequences, (first + count - 1) // shard_sequences)
    files = (spark.read.format("binaryFile").option("basePath", path).load(path).filter(inside)
             .select("shard", "content"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, content in zip(b.column("shard").to_pylist(), b.column("content").to_pylist()):
                base = shard * shard_sequences
                slots = range(max(first, base), min(first + count, base + len(content) // stride))
                ids = [np.frombuffer(content, dtype=f"<u{width}", count=length, offset=(s - base) * stride)
                       .astype(np.int32) for s in slots]
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["slot", "ids"])

    return files.mapInArrow(cut, "slot bigint, ids array<int>")


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenised and written in training order; returns the manifest of the shards."""
    return write_training_order(read_table(spark, folder, "documents"), new_work_dir(spark, "training-order"),
                                tokens.vocabulary_path())

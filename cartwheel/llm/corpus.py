"""Shared helpers of the corpus operators: reading tables, staging results, splitting words.

Every operator takes a ``documents`` DataFrame with at least ``doc_id`` and
``text``; further columns are ignored unless an operator's docstring says
otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import new_work_dir

# One byte table: A-Z lowered, every byte that cannot be part of an
# alphanumeric word turned into a space. Bytes from 0x80 on belong to non-ASCII
# characters and stay.
_ALNUM = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
               else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

# As above, with digits turned into spaces too.
_LETTERS = bytes(0x20 if 0x30 <= b <= 0x39 else _ALNUM[b] for b in range(256))

# Folders that this process staged, in order.
_STAGED: list[str] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared work folder and read it back.

    Cuts the lineage: a lost executor rereads the stored rows instead of
    repeating the work above.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    _STAGED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage what ``build`` returns, then delete the folders that it staged on the way.

    For small results of large intermediate tables, which would otherwise stay on disk.
    """
    before = len(_STAGED)
    result = stage(build(), label)
    spark = result.sparkSession
    for path in _STAGED[before:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _STAGED[before:-1]
    return result


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, so that few rows are Python objects at a time."""
    for b in batches:
        for start in range(0, b.num_rows, rows):
            yield b.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's values as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def space_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), A-Z lowered."""
    return text.lower().split()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lowered."""
    return text.translate(_ALNUM).split()


def letters_only(text: bytes) -> bytes:
    """The text with A-Z lowered and everything but letters and non-ASCII characters as spaces."""
    return text.translate(_LETTERS)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def rows_to_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack tuples into record batches of at most ``size`` rows."""
    chunk: list[tuple] = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield _batch(chunk, schema)
            chunk = []
    if chunk:
        yield _batch(chunk, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

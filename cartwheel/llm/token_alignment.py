"""Alignment of two tokenizers over a corpus, and how often their tokens meet.

Both tokenizers cut the same bytes. Offsets where both cut divide a text into
groups, the smallest stretches that are whole tokens on either side. They are
found by divide and conquer: a common end near the middle of an interval splits
it in two, and an interval without one is a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartwheel.llm.corpus import in_slices, read_table, stage, texts_of
from cartwheel.llm.tokens import SPLIT_PATTERN, read_vocabulary, vocabulary_path

# Token pairs whose counts are sent to every task, 17 bytes each; the counts of all others are joined.
SENT_PAIRS = 1 << 20

# Room for a pair of token ids beside a document's place in its slice.
_PAIR_BITS = 44


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Side:
    """One tokenizer's tokens: their bytes, byte lengths, and ids written out with each separator."""

    def __init__(self, tokens: list[bytes], encode) -> None:
        self.bytes, self.encode = tokens, encode
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.written = {s: np.array([f"{i}{s}".encode() for i in range(len(tokens))], "S8") for s in ",|;"}

    def ids(self, texts: list[str], expected: list[bytes]) -> list[list[int] | None]:
        """Token ids of each text, or None where the tokens' bytes aren't those expected."""
        return [ids if b"".join(map(self.bytes.__getitem__, ids)) == whole else None
                for ids, whole in zip(self.encode(texts), expected)]


@lru_cache(maxsize=2)
def _sides(byte_level: bytes, pieces: bytes) -> tuple[_Side, _Side]:
    """Both tokenizers, built once per Python worker.

    Ids of the byte-level vocabulary rise in the order of its merges, so they serve as merge ranks.
    """
    file = json.loads(byte_level)
    special = {t["id"]: t["content"].encode() for t in file.get("added_tokens", [])}
    code = _byte_characters()
    names = {i: bytes(code[c] for c in t) for t, i in file["model"]["vocab"].items() if i not in special}
    first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={name: i for i, name in names.items()})
    second = SentencePieceProcessor(model_proto=pieces)
    return (_Side([name for _, name in sorted((names | special).items())],
                  lambda batch: [first.encode_ordinary(" " + t) for t in batch]),
            _Side([bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(second.id_to_piece, range(second.get_piece_size())))],
                  lambda batch: second.encode(batch, num_threads=1)))


def shared_ends(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of the rising offsets ``a`` also occur in ``b``.

    ``sizes`` cuts ``a`` into intervals that end on a shared offset. All
    intervals of a depth are split together; each looks for a shared offset
    from its middle outwards, in windows that widen until they cover it.
    """
    shared = np.zeros(len(a), bool)
    high = np.cumsum(sizes)
    low = high - sizes
    low, high = low[sizes > 0], high[sizes > 0]
    shared[high - 1] = True
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        halves, reach = [], 0
        while len(low):
            offsets = np.arange(reach + 1)
            offsets = np.unique(np.concatenate([-offsets, offsets]))
            offsets = offsets[np.argsort(abs(offsets), kind="stable")]
            middle = (low + high) // 2 - 1
            tried = np.clip(middle[:, None] + offsets, low[:, None], high[:, None] - 2)
            values = a[tried]
            same = b[np.searchsorted(b, values)] == values
            hit = same.any(axis=1)
            cut = tried[hit, same[hit].argmax(axis=1)] + 1
            shared[cut - 1] = True
            halves += [(low[hit], cut), (cut, high[hit])]
            left = ~hit & (high - low > 2 * reach + 2)
            low, high, reach = low[left], high[left], 4 * reach + 1
        low, high = (np.concatenate(side) for side in zip(*halves)) if halves else (low, high)
    return shared


def _align(a: _Side, b: _Side, texts: list[bytes]) -> Iterator[tuple]:
    """``n_a, n_b, n_groups, n_links, groups, pairs, times`` of each text; ``pairs`` are rising and distinct."""
    words = [t.decode("utf-8", "replace") for t in texts]
    whole = [b" " + t for t in texts]
    found = [(x, y) if t and x is not None and y is not None else ([], [])
             for t, x, y in zip(texts, a.ids(words, whole), b.ids(words, whole))]
    n_a, n_b = (np.array([len(f[side]) for f in found]) for side in (0, 1))
    ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*found))
    ends_a, ends_b = a.length[ids_a].cumsum(), b.length[ids_b].cumsum()
    cut_a = shared_ends(ends_a, ends_b, n_a)
    cut_b = np.zeros(len(ids_b), bool)
    cut_b[np.searchsorted(ends_b, ends_a[cut_a])] = True

    # Two tokens overlap where the later of their first bytes lies in both: one link for each
    # token of A, and one for each token of B that doesn't begin together with one of A.
    inner = np.flatnonzero(~np.concatenate([[True], cut_b[:-1]])) if len(ids_b) else np.zeros(0, np.int64)
    link_a = np.concatenate([np.arange(len(ids_a)), np.searchsorted(ends_a, (ends_b - b.length[ids_b])[inner], "right")])
    link_b = np.concatenate([np.searchsorted(ends_b, ends_a - a.length[ids_a], "right"), inner])
    text_of = np.repeat(np.arange(len(texts)), n_a)[link_a]
    keys, times = np.unique(text_of << _PAIR_BITS | ids_a[link_a] * len(b.bytes) + ids_b[link_b], return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << _PAIR_BITS)
    pairs = keys & ((1 << _PAIR_BITS) - 1)

    # The groups written out: each token of A before those of B in its group.
    group_a, group_b = cut_a.cumsum() - cut_a, cut_b.cumsum() - cut_b
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], np.bincount(group_b).cumsum()])[group_a]
    place_b = np.arange(len(ids_b)) + np.bincount(group_a).cumsum()[group_b] if len(ids_b) else group_b
    written = np.empty(len(ids_a) + len(ids_b), "S8")
    written[place_a] = np.where(cut_a, a.written["|"][ids_a], a.written[","][ids_a])
    written[place_b] = np.where(cut_b, b.written[";"][ids_b], b.written[","][ids_b])
    last = (n_a + n_b).cumsum()
    groups_until = np.concatenate([[0], cut_a.cumsum()])
    until_a = n_a.cumsum()
    for i in range(len(texts)):
        n_groups = int(groups_until[until_a[i]] - groups_until[until_a[i] - n_a[i]])
        text = written[last[i] - n_a[i] - n_b[i]:last[i]].tobytes().translate(None, b"\0")[:-1]
        part = slice(bounds[i], bounds[i + 1])
        yield int(n_a[i]), int(n_b[i]), n_groups, int(n_a[i] + n_b[i]) - n_groups, text, pairs[part], times[part]


def _pack(pairs: np.ndarray, times: np.ndarray) -> bytes:
    gaps = np.diff(pairs, prepend=0)
    return pa.compress(np.concatenate([gaps, times]).astype("<u8").view("u1").reshape(-1, 8).T.tobytes(),
                       "zstd", asbytes=True) if len(pairs) else b""


def _unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(pa.decompress(packed, 16 * size, "zstd", asbytes=True) if size else b"", "u1")
    both = np.ascontiguousarray(both.reshape(8, -1).T).view("<u8").ravel().astype(np.int64)
    return both[:size].cumsum(), both[size:]


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Where the tokens of two tokenizers meet in every document.

    ``byte_level`` is the path of a byte-level BPE tokenizer file (A), ``pieces``
    that of a SentencePiece model (B). Both encode a space and the whole text,
    without special tokens.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups`` for each row, with
    ``groups`` as ``a1,a2|b1;a3|b2,b3``: token ids of A and of B, group by group.
    ``n_links`` counts the pairs of an A and a B token that share a byte.
    ``n_pairs, pairs`` hold the distinct linked ids, packed for :func:`link_frequencies`.

    Null and empty texts have no tokens, nor have texts that a tokenizer doesn't
    give back byte for byte. Repeated rows each have their row; extra columns are ignored.
    """
    files = read_vocabulary(byte_level), read_vocabulary(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(*files)
        for batch in in_slices(batches, 64):
            rows = [(*r[:5], len(r[5]), _pack(*r[5:])) for r in _align(a, b, texts_of(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_pairs",
                                                    "pairs"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups binary, "
                             "n_pairs bigint, pairs binary")
            .withColumn("groups", F.col("groups").cast("string")))


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for packed, size in zip(batch.column("pairs").to_pylist(), batch.column("n_pairs").to_pylist()):
        yield _unpack(packed, size)


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(times, first) if len(first) else times


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's pairs, passed on whenever two million distinct ones are held."""
    held, fresh, size = (np.zeros(0, np.int64),) * 2, [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["pair", "n"])

    for b in in_slices(batches):
        fresh += _unpacked(b)
        size += sum(len(f[0]) for f in fresh[-b.num_rows:])
        if size > 1 << 20:
            held = _summed(*(np.concatenate(c) for c in zip(held, *fresh)))
            fresh, size = [], 0
            if len(held[0]) > 1 << 21:
                yield batch()
                held = (np.zeros(0, np.int64),) * 2
    held = _summed(*(np.concatenate(c) for c in zip(held, *fresh)))
    yield batch()


def link_frequencies(aligned: DataFrame, tokens_b: int, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``n_best, count_sum`` beside the columns of ``aligned``, which must be stored and have a unique ``row``.

    An id pair's count is the number of links in all documents that hold it.
    ``count_sum`` adds the counts of a document's links; ``n_best`` is how many
    of its links hold the most frequent partner of their B token, ties included.
    ``tokens_b`` is the size of the B vocabulary.

    The counts of the most frequent pairs, at most ``sent_pairs``, go to every
    task. Documents' rarer pairs, none of which is frequent, are joined with theirs.
    """
    counts = stage(aligned.select("pairs", "n_pairs").mapInArrow(_partial_counts, "pair bigint, n bigint")
                   .groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    most = counts.groupBy((F.col("pair") % tokens_b).alias("b")).agg(F.max("n").alias("most"))
    rated = (counts.withColumn("b", F.col("pair") % tokens_b).join(most, "b")
             .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    # Pairs by the number of binary digits in their count: at most 64 rows.
    digits = F.length(F.bin("n"))
    sizes = {r.digits: r["count"] for r in counts.groupBy(digits.alias("digits")).count().collect()}
    sent, least = 0, 65
    while least > 1 and sent + sizes.get(least - 1, 0) <= sent_pairs:
        least -= 1
        sent += sizes.get(least, 0)
    table = rated.filter(digits >= least).orderBy("pair").toArrow()
    known, n, best = (table.column(c).to_numpy() for c in ("pair", "n", "best"))

    def looked_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
        return at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches):
            sums = []
            for pairs, times in _unpacked(b):
                at, held = looked_up(pairs)
                at, times = at[held], times[held]
                sums.append((int(times[best[at]].sum()), int((times * n[at]).sum())))
            yield pa.RecordBatch.from_arrays([b.column("row"), *map(pa.array, zip(*sums))],
                                             names=["row", "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches):
            for row, (pairs, times) in zip(b.column("row").to_pylist(), _unpacked(b)):
                held = looked_up(pairs)[1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full((~held).sum(), row)), pa.array(pairs[~held]),
                                                  pa.array(times[~held])], names=["row", "pair", "times"])

    packed = aligned.select("row", "n_pairs", "pairs")
    sums = packed.mapInArrow(add, "row bigint, n_best bigint, count_sum bigint")
    if least > 1:
        rare = (packed.mapInArrow(others, "row bigint, pair bigint, times bigint")
                .join(rated.filter(digits < least), "pair")
                .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                        (F.col("times") * F.col("n")).alias("count_sum")))
        sums = (sums.unionByName(rare).groupBy("row")
                .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document, with a digest of the groups."""
    pieces = vocabulary_path("piece_bpe_32k.model")
    aligned = align_tokenizers(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = stage(aligned.withColumn("groups_sha256", digest).drop("groups")
                   .withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    return (link_frequencies(stored, SentencePieceProcessor(model_file=pieces).get_piece_size())
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))

"""Benchmark decontamination with a positional inverted index over the training texts.

The index stores, per document, the positions of every word that some test item
uses. Test windows are matched rarest word first: its positions, shifted by its
place in the window, give the possible starts, and each further word's positions
are intersected with them. Only the test side is held in memory, in blocks of
bounded size; the index is partitioned by document and never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.corpus import alnum_words, read_table, rows_to_batches, stage, texts_of

# Text bytes of one block of test items (shipped to every task).
BLOCK_BYTES = 16_000_000

_MATCHES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()), ("first", pa.int64()), ("last", pa.int64())])


def _index(vocabulary: dict[bytes, int]):
    """Postings of each document: its test words, how often each occurs, and where."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = vocabulary.get
        for b in batches:
            columns: tuple[list, ...] = ([], [], [], [])
            for text in texts_of(b):
                words = alnum_words(text)
                ids = np.fromiter((get(w, -1) for w in words), np.int32, len(words))
                at = np.flatnonzero(ids >= 0)
                terms, counts = np.unique(ids[at], return_counts=True)
                at = at[np.argsort(ids[at], kind="stable")]
                for column, value in zip(columns, (len(words), terms, counts.astype(np.int32), at.astype(np.int32))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").cast(pa.int64())] + [pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:])],
                schema=schema)

    return run


class TestWindows:
    """The windows of a block of test items, their words ordered from rare to frequent."""

    __test__ = False

    def __init__(self, items: list[tuple], vocabulary: dict[bytes, int], frequency: np.ndarray, width: int,
                 near_terms: int) -> None:
        self.items = [i for i, _ in items]
        self.size = len(vocabulary)
        terms, offsets, owners, lengths = [], [], [], []
        near, needed = [], []
        for n, (_, words) in enumerate(items):
            ids = np.array([vocabulary[w] for w in words], np.int32)
            # One word more than needed, so that a copy may lack one. Words that no document uses cannot help.
            distinct = np.unique(ids)
            rare = distinct[frequency[distinct] > 0]
            rare = rare[np.argsort(frequency[rare], kind="stable")][:near_terms + 1]
            near.append(np.pad(rare, (0, near_terms + 1 - len(rare)), constant_values=len(vocabulary)))
            needed.append(min(near_terms, max(len(distinct) - 1, min(len(distinct), 3))))
            length = min(width, len(ids))
            for window in np.unique(np.lib.stride_tricks.sliding_window_view(ids, length), axis=0):
                order = np.argsort(frequency[window], kind="stable")
                # Short items repeat their rarest word, which changes nothing.
                order = np.pad(order, (0, width - length), constant_values=order[0])
                terms.append(window[order])
                offsets.append(order)
                owners.append(n)
                lengths.append(length)
        self.terms = np.array(terms, np.int32).reshape(-1, width)
        self.offsets = np.array(offsets, np.int64).reshape(-1, width)
        self.owners, self.lengths = np.array(owners, np.int64), np.array(lengths, np.int64)
        self.near = np.array(near, np.int32).reshape(-1, near_terms + 1)
        self.needed = np.array(needed, np.int64)
        self.item_words = [len(words) for _, words in items]
        rarest = self.terms[:, 0]
        self.by_rarest = np.argsort(rarest, kind="stable")
        self.starts = np.searchsorted(rarest[self.by_rarest], np.arange(self.size + 1))

    def matches(self, n_words: int, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of every exact occurrence in a document's postings."""
        windows_of = self.starts[terms + 1] - self.starts[terms]
        # Every position of a rarest word with every window it is the rarest of.
        per_position = np.repeat(windows_of, counts)
        total = int(per_position.sum())
        where = np.repeat(positions, per_position)
        first = np.repeat(np.repeat(self.starts[terms], counts), per_position)
        step = np.arange(total) - np.repeat(np.cumsum(per_position) - per_position, per_position)
        window = self.by_rarest[first + step]
        start = where - self.offsets[window, 0]
        keep = (start >= 0) & (start + self.lengths[window] <= n_words)
        window, start = window[keep], start[keep]
        at = np.full(n_words, -1, np.int32)
        at[positions] = np.repeat(terms, counts)
        for k in range(1, self.terms.shape[1]):
            if not len(window):
                break
            keep = at[start + self.offsets[window, k]] == self.terms[window, k]
            window, start = window[keep], start[keep]
        return window, start

    def nearby(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, span: int) -> Iterator[int]:
        """Items of whose rarest words enough occur within ``span`` words, or the item's length, of one of them."""
        present = np.zeros(self.size + 1, bool)
        present[terms] = True
        ends = np.cumsum(counts)
        for item in np.flatnonzero(present[self.near].sum(axis=1) >= self.needed):
            used, needed, reach = self.near[item], self.needed[item], max(span, self.item_words[item])
            lists = [positions[ends[k] - counts[k]:ends[k]] for k in np.searchsorted(terms, used[present[used]])]
            # Any ``needed`` of the words include one of these.
            anchor = np.concatenate(lists[:len(lists) - needed + 1])
            close = np.zeros(len(anchor), np.int64)
            for other in lists:
                lo = np.searchsorted(other, anchor - reach)
                close += (lo < len(other)) & (other[np.minimum(lo, len(other) - 1)] <= anchor + reach)
            if (close >= needed).any():
                yield int(item)


def _match(windows: TestWindows, span: int):
    """Rows (document, item, first, last word) of merged exact hits; proximity hits have no places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            lists = [b.column(c) for c in ("terms", "counts", "positions")]
            for i, (doc_id, n_words) in enumerate(zip(b.column("doc_id").to_pylist(), b.column("n_words").to_pylist())):
                terms, counts, positions = (c[i].values.to_numpy(zero_copy_only=False) for c in lists)
                if not len(terms):
                    continue
                found, start = windows.matches(n_words, terms, counts, positions)
                if len(found):
                    owner, end = windows.owners[found], start + windows.lengths[found]
                    order = np.lexsort((start, owner))
                    owner, start, end = owner[order], start[order], end[order]
                    new = np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])]
                    firsts = np.flatnonzero(new)
                    for o, s, e in zip(owner[firsts], start[firsts], end[np.r_[firsts[1:], len(end)] - 1]):
                        yield doc_id, windows.items[o], int(s), int(e)
                for item in windows.nearby(terms, counts, positions, span):
                    yield doc_id, windows.items[item], None, None

    return lambda batches: rows_to_batches(rows(batches), _MATCHES)


def _block_matches(docs: DataFrame, items: list[tuple], width: int, near_terms: int, span: int
                   ) -> tuple[DataFrame, DataFrame]:
    vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in items for w in words}))}
    index = stage(docs.mapInArrow(_index(vocabulary), "doc_id bigint, n_words bigint, terms array<int>, "
                                                      "counts array<int>, positions array<int>"), "postings")
    frequency = np.zeros(len(vocabulary), np.int64)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for b in batches:
            total += np.bincount(b.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    # At most one row for each word of the test block.
    for term, n in (index.select("terms").mapInArrow(tally, "term bigint, n bigint")
                    .groupBy("term").agg(F.sum("n")).collect()):
        frequency[term] = n
    windows = TestWindows(items, vocabulary, frequency, width, near_terms)
    return index, index.mapInArrow(_match(windows, span), "doc_id bigint, item_id string, first bigint, last bigint")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = 10, near_terms: int = 5,
                      span: int = 30) -> DataFrame:
    """``doc_id, n_words, n_hit, items, near_items`` of every document.

    ``n_hit`` counts the document's words inside an exact occurrence of a test
    window: ``width`` consecutive words of an item, or the whole item if it has
    fewer. ``items`` are the ids, as sorted strings, of the items with such an
    occurrence. ``near_items`` are those that may be quoted with changes: of their
    ``near_terms`` + 1 rarest words among those that the documents use, all but
    one occur at most ``span`` words, or the item's length if that is more, from
    one of them. Items with fewer different words need all but one of these,
    and at least three or all.

    Words are runs of letters, digits and non-ASCII characters, A-Z lowered.
    Null, empty and wordless texts have no words and match nothing; items
    without words or id are left out. Repeated items count once, repeated
    doc_ids give one row with the most words and all their matches.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter(
        "item_id is not null and text is not null").dropDuplicates()
    size = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    parts = []
    for k in range(blocks):
        block = [(r.item_id, alnum_words(r.text.encode())) for r in
                 tests.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()]
        parts.append(_block_matches(docs, [(i, w) for i, w in block if w], width, near_terms, span))
    sizes = parts[0][0].groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    hits = (reduce(DataFrame.unionByName, [m for _, m in parts]).groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.when(F.col("first").isNotNull(), F.struct("first", "last"))))
                 .alias("spans"),
                 F.array_sort(F.collect_set(F.when(F.col("first").isNotNull(), F.col("item_id")))).alias("items"),
                 F.array_sort(F.collect_set(F.when(F.col("first").isNull(), F.col("item_id")))).alias("near_items")))
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'upto', 0L),
        (a, s) -> named_struct('n', a.n + greatest(0L, s.last - greatest(s.first, a.upto)),
                               'upto', greatest(a.upto, s.last)), a -> a.n)""")
    none = F.array().cast("array<string>")
    return (sizes.join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents checked against the benchmark items: words hit and a digest of the items found."""
    found = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near"))

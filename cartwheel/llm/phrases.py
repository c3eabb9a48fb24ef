"""Phrase collocations, counted in tries of word ids.

Every task counts phrases in a shallow trie: containers by first word, and one
level deeper where a container has burst. Common words have branches of their
own and rare ones share some. The trie lies flat, as sorted numbers beside
their counts, and new phrases are sorted in many at a time. When it fills its
room, whole subtrees leave as sorted runs. Runs are merged by the phrases'
first two words, so a phrase's counts meet in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import in_slices, read_table, stage, texts_of

# Phrases that a task's trie holds, words that it knows, and phrases in a container before it bursts.
ROOM = 2_000_000
KNOWN_WORDS = 500_000
BURST = 2000

# Phrases that are counted before the trie's room is looked at again.
STEP_WORDS = 65_536

# Bytes of text whose phrases are merged together.
MERGED_BYTES = 8 << 20

# A-Z lowered, and a full stop for everything that ends a piece.
_PIECES = bytes(0x2E if b in b".,;:!?\n\v\f\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

# A phrase is one number made of its words' ids, the first highest. Ids start at one and are given in
# order of appearance, so common words come first: ids below _COMMON have branches of their own, and of
# the others 4096 neighbours share one.
_ID_BITS = 20
_ID = (1 << _ID_BITS) - 1
_COMMON = 1024
_SHARED = 4095
_RUN = "lang string, part bigint, phrases binary, size bigint, lengths binary, counts binary"


def words_of(text: bytes) -> list[bytes]:
    """The words, A-Z lowered, with a full stop wherever a punctuation mark or a line end parts them."""
    return text.translate(_PIECES).replace(b".", b" . ").split()


class _Ids(dict):
    """Numbers the words of one language as they come; a full stop is 0."""

    def __init__(self, lang: int, known: list[tuple[bytes, int, int]]) -> None:
        super().__init__({b".": 0})
        self.lang, self.known = lang, known

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.known)
        self.known.append((word, zlib.crc32(word), self.lang))
        return number


def _branch(word: np.ndarray) -> np.ndarray:
    return np.where(word < _COMMON, word, word | _SHARED)


def _added_up(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted phrases once, with the sum of its counts."""
    starts = np.flatnonzero(np.diff(phrases, prepend=-1))
    return phrases[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class PhraseTrie:
    """Counts of all phrases of up to ``longest`` words, three at most.

    Single words are counted at the root, longer phrases in the containers.
    """

    def __init__(self, longest: int, parts: int) -> None:
        self.longest, self.parts = longest, parts
        self.clear()

    def clear(self) -> None:
        self.known: list[tuple[bytes, int, int]] = [(b"", 0, 0)]
        self.ids: dict[str, _Ids] = {}
        self.words = np.zeros(1, np.int64)
        self.phrases, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.new_words: list[np.ndarray] = []
        self.new_phrases: list[np.ndarray] = []
        self.left = ROOM

    def add(self, lang: str, words: list[bytes], starts: int | None = None) -> None:
        """Count the phrases that start at one of the first ``starts`` words."""
        if lang not in self.ids:
            self.ids[lang] = _Ids(len(self.ids), self.known)
        ids = np.zeros(len(words) + 2, np.int64)
        ids[:-2] = np.fromiter(map(self.ids[lang].__getitem__, words), np.int64, len(words))
        n = len(words[:starts])
        first, second, third = ids[:n], ids[1:n + 1], ids[2:n + 2]
        self.new_words.append(first)
        pair = (first > 0) & (second > 0)
        phrases = first << 2 * _ID_BITS | second << _ID_BITS
        self.new_phrases.append(phrases[pair])
        if self.longest > 2:
            self.new_phrases.append((phrases | third)[pair & (third > 0)])
        self.left -= (self.longest - 1) * n

    def _sort_in(self) -> None:
        """Bring the new words and phrases into the trie."""
        words = np.bincount(np.concatenate([*self.new_words, np.zeros(0, np.int64)]), minlength=len(self.known))
        words[:len(self.words)] += self.words
        new = np.sort(np.concatenate([*self.new_phrases, np.zeros(0, np.int64)]))
        self.words, self.new_words, self.new_phrases = words, [], []
        new, counts = _added_up(new, np.ones(len(new), np.int32))
        if len(self.phrases):
            new, counts = np.concatenate([self.phrases, new]), np.concatenate([self.counts, counts])
            order = np.argsort(new, kind="stable")
            new, counts = _added_up(new[order], counts[order])
        self.phrases, self.counts = new, counts
        self.left = ROOM - len(new)

    def full(self) -> bool:
        """Whether subtrees must leave; entries are counted only when new ones may have filled the room."""
        if self.left <= 0:
            self._sort_in()
        return self.left <= ROOM // 4 or len(self.known) > KNOWN_WORDS

    def _containers(self) -> np.ndarray:
        """The container of every phrase: its first word's branch, and its second word's where that has burst."""
        branch = _branch(self.phrases >> 2 * _ID_BITS)
        starts = np.flatnonzero(np.diff(branch, prepend=-1))
        sizes = np.diff(starts, append=len(branch))
        burst = np.repeat(sizes > BURST, sizes)
        return branch << _ID_BITS | np.where(burst, _branch(self.phrases >> _ID_BITS & _ID), 0)

    def spill(self, everything: bool = False) -> Iterator[tuple]:
        """Take out the largest subtrees, half of all phrases at least, as sorted runs."""
        everything = everything or len(self.known) > KNOWN_WORDS
        self._sort_in()
        if everything:
            self.words[0] = 0
            words = np.flatnonzero(self.words)
            yield from self._runs(np.concatenate([words << 2 * _ID_BITS, self.phrases]),
                                  np.concatenate([self.words[words], self.counts]))
            self.clear()
            return
        _, container, sizes = np.unique(self._containers(), return_inverse=True, return_counts=True)
        largest = np.argsort(-sizes)
        leaves = np.zeros(len(sizes), bool)
        leaves[largest[:np.searchsorted(sizes[largest].cumsum(), len(self.phrases) / 2) + 1]] = True
        leaves = leaves[container]
        yield from self._runs(self.phrases[leaves], self.counts[leaves])
        self.phrases, self.counts = self.phrases[~leaves], self.counts[~leaves]
        self.left = ROOM - len(self.phrases)

    def _runs(self, phrases: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        """Rows of ``_RUN``: the phrases of each language and part in order."""
        words, hashes, langs = zip(*self.known)
        names = pa.array([None, *words[1:]], pa.binary())
        ranks = np.zeros(len(words), np.int64)
        ranks[pc.sort_indices(names, null_placement="at_start").to_numpy()] = np.arange(len(words))
        hashes = np.array(hashes, np.int64)
        ids = [phrases >> _ID_BITS * i & _ID for i in (2, 1, 0)]
        group = np.array(langs)[ids[0]] * self.parts + (31 * hashes[ids[0]] + hashes[ids[1]]) % self.parts
        order = np.argsort(ranks[ids[0]] << 2 * _ID_BITS | ranks[ids[1]] << _ID_BITS | ranks[ids[2]])
        order = order[np.argsort(group[order], kind="stable")]
        group, counts, ids = group[order], counts[order].astype("<i4"), [c[order] for c in ids]
        by_number = list(self.ids)
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(group)]):
            lang, part = divmod(int(group[start]), self.parts)
            run = pc.binary_join_element_wise(*(names.take(pa.array(c[start:end])) for c in ids), b" ",
                                              null_handling="skip")
            offsets = np.frombuffer(run.buffers()[1], "<i4", len(run) + 1)
            text = memoryview(run.buffers()[2])[:offsets[-1]]
            yield (by_number[lang], part, pa.compress(text, "zstd", asbytes=True), len(text),
                   np.diff(offsets).tobytes(), counts[start:end].tobytes())


def _count(longest: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(longest, parts)

        def spilled(everything: bool = False) -> Iterator[pa.RecordBatch]:
            rows = list(trie.spill(everything))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["lang", "part", "phrases", "size", "lengths", "counts"])

        for b in in_slices(batches, 64):
            for lang, text in zip(b.column("lang").to_pylist(), texts_of(b)):
                words = words_of(text)
                for start in range(0, len(words), STEP_WORDS):
                    trie.add(lang, words[start:start + STEP_WORDS + longest - 1], STEP_WORDS)
                    if trie.full():
                        yield from spilled()
        yield from spilled(True)

    return run


def _phrases(text: bytes, size: int, lengths: bytes) -> pa.Array:
    offsets = np.concatenate([[0], np.frombuffer(lengths, "<i4").cumsum()]).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.decompress(text, size, "zstd")])


def _merge(least: int):
    def merge(runs: pa.Table) -> pa.Table:
        """Phrases of one part with their counts, and the number of words as the count of no phrase."""
        phrases, counts = [], []
        for text, size, lengths, n in zip(*(runs.column(c).to_pylist() for c in ("phrases", "size", "lengths", "counts"))):
            phrases.append(_phrases(text, size, lengths))
            counts.append(pa.array(np.frombuffer(n, "<i4").astype(np.int64)))
        table = pa.table({"phrase": pa.chunked_array(phrases), "n": pa.chunked_array(counts)})
        words = pc.sum(table.filter(pc.invert(pc.match_substring(table.column("phrase"), b" "))).column("n")).as_py()
        table = table.group_by("phrase").aggregate([("n", "sum")]).filter(pc.field("n_sum") >= least)
        found = [*table.column("phrase").to_pylist(), None]
        return pa.table({"lang": pa.array([runs.column("lang")[0].as_py()] * len(found), pa.string()),
                         "phrase": pa.array(found, pa.binary()),
                         "n": pa.array([*table.column("n_sum").to_pylist(), words or 0], pa.int64())})

    return merge


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, phrase, n``: every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    A null phrase carries the number of all words of some of the language's parts.
    """
    docs = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // MERGED_BYTES))
    return (docs.mapInArrow(_count(longest, parts), _RUN).groupBy("lang", "part")
            .applyInArrow(_merge(least), "lang string, phrase binary, n bigint")
            .withColumn("phrase", F.col("phrase").cast("string")))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000,
                 within: int = 50) -> DataFrame:
    """The phrases of each language whose words keep together most.

    A phrase of two to ``longest`` words that occurs a >= ``least`` times is cut
    in two where that lowers floor(1,000,000 * a * a / (l * r)) most, with l and
    r the counts of both parts (ties: the earlier cut). This is its ``score``.
    Phrases do not cross ``.,;:!?`` or line ends; overlapping occurrences all count.

    A phrase that lies within a longer one is left out if the longer one has at
    least ``within`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score`` of the first ``top`` by
    score, then a, then phrase; n is the number of the language's words.

    Null and empty texts have no words, null languages count as ``und``,
    repeated rows count as often as they occur, and extra columns are ignored.
    """
    counted = stage(phrase_counts(documents, longest, least), "phrase-counts")
    phrases = counted.filter("phrase is not null")
    words = F.split("phrase", " ")
    candidates = phrases.filter(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"),
                                                                   words.alias("words"))

    def joined(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("before"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("after"))
    # Every part of a phrase occurs at least as often as the phrase, so both parts are there.
    for part, name in (("before", "l"), ("after", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000), exact["l"] * exact["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    def inner(size):
        return F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: joined(start, size))

    longer = candidates.filter(F.size("words") > 2).select("lang", F.col("a").alias("longer"), F.explode(F.flatten(
        F.transform(F.sequence(F.lit(2), F.size("words") - 1), inner))).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a"))))
    totals = counted.filter("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language that keep together most."""
    return collocations(read_table(spark, folder, "documents"))

"""Exact similarity join on word shingles, by partitioning the universe of shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets that similar differ in a bounded number of shingles, so if
every shingle is hashed to one of slightly more segments than that bound, some
segment must hold the same subset of both sets. Each document is indexed under
its segment subsets; documents that share one are candidates and are verified
on their whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import mix64, read_table, space_words, stage, texts_of
from cartwheel.operators.graph import linked_components

# How likely one further shingle of a subset is shared by unrelated documents
# (quoted passages, boilerplate); weighs common subsets against more signatures.
SHARED_SHINGLE = 0.1

# Shingles of one verification block: about 16 MB of hashes and their texts.
BLOCK_SHINGLES = 1_000_000


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    tokens = space_words(text)
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mix64(out + h[k:k + count])
    return np.unique(out)


def size_bands(percent: int, largest: int) -> list[tuple[int, int]]:
    """Set-size bands (low, high): a linked partner lies in the same or the next band."""
    bands, low = [], 1
    while low <= largest:
        high = 100 * low // percent
        bands.append((low, high))
        low = high + 1
    return bands


def _unrelated(size: int, segments: int, spare: int, deleted: int) -> float:
    """Expected share of unrelated sets under one signature of a subset.

    Subset sizes are binomial: ``size`` shingles fall into ``segments``. The
    ``spare`` smallest subsets are not indexed, and ``deleted`` shingles are
    missing from the subset that must agree.
    """
    if segments == 1:
        return (size + 1) ** deleted * SHARED_SHINGLE ** (size - deleted)
    odds = 1 / (segments - 1)
    share, p, left = 0.0, (1 - 1 / segments) ** size, spare / segments
    for k in range(size + 1):
        kept = max(0.0, p - left)
        left = max(0.0, left - p)
        share += kept * (k + 1) ** deleted * SHARED_SHINGLE ** max(0, k - deleted)
        p *= (size - k) / (k + 1) * odds
    return share / (1 - spare / segments)


def allocate(band: tuple[int, int], percent: int, documents: int) -> tuple[int, int, int]:
    """Segments for a band: (exact, one-deletion, spare).

    Sets of the band that link differ in at most ``h`` shingles. An exact
    segment covers one difference, a one-deletion segment two; together they
    cover ``h`` differences and one more, so one of them must match. ``spare``
    further exact segments allow each set to leave out its smallest subsets,
    which say the least. Of all these layouts the cheapest is taken: its
    signatures plus the unrelated documents expected under them.
    """
    low, high = band
    h = 2 * high * (100 - percent) // (100 + percent)
    if h == 0:
        return 0, 0, 0
    size, peers = (low + high) // 2, documents / 20
    pairs = (h + 2) // 2
    layouts = [(size + pairs + peers * pairs * _unrelated(size, pairs, 0, 1), 0, pairs, 0)]
    for spare in sorted({round((h + 1) * share) for share in (0, 0.05, 0.1, 0.2, 0.3, 0.5)}):
        units = h + 1 + spare
        layouts.append(((h + 1) * (1 + peers * _unrelated(size, units, spare, 0)), units, 0, spare))
    return min(layouts)[1:]


def subset_signatures(shingles: np.ndarray, scheme: int, exact: int, deleted: int, spare: int) -> np.ndarray:
    """Hashed index keys of one set under one band's segments.

    Two sets within the band's bound share a key. At least ``spare + 1`` of
    their exact segments agree, and each set leaves out its ``spare`` smallest
    subsets: the largest subset they agree on is left out by neither, as that
    would take all the others along.
    """
    units = exact + 2 * deleted
    if units == 0:
        return np.empty(0, np.int64)
    unit = (((shingles >> np.uint64(32)) * np.uint64(units)) >> np.uint64(32)).astype(np.int64)
    segment = np.where(unit < exact, unit, exact + (unit - exact) // 2)
    total = exact + deleted
    value = mix64(shingles + np.uint64(0x632BE59BD9B4E019))
    low = np.bincount(segment, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), total).astype(np.uint64)
    high = np.bincount(segment, (value >> np.uint64(32)).astype(np.float64), total).astype(np.uint64)
    salted = low + (high << np.uint64(32)) + mix64(np.arange(total, dtype=np.uint64) + np.uint64((scheme + 1) << 40))
    keys = mix64(salted)
    if spare:
        keys = keys[np.lexsort((keys, np.bincount(segment, minlength=total)))[spare:]]
    if deleted:
        keys = np.concatenate([keys, mix64(salted[segment] - value)])
    return keys.view(np.int64)


def _profile(words: int, percent: int, documents: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("check", pa.int64()), ("signatures", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: list[tuple[int, int]] = []
        plans: list[tuple[int, int, int]] = []
        seen: set[int] = set()
        for b in batches:
            sizes, nodes, checks, signatures = [], [], [], []
            for text in texts_of(b):
                s = shingle_hashes(text, words)
                sizes.append(len(s))
                if not len(s):
                    nodes.append(0)
                    checks.append(0)
                    signatures.append(None)
                    continue
                raw = s.tobytes()
                node = xxhash.xxh3_64_intdigest(raw) - (1 << 63)
                nodes.append(node)
                checks.append(xxhash.xxh64_intdigest(raw) - (1 << 63))
                if node in seen:  # a copy: the task has indexed this set already
                    signatures.append(None)
                    continue
                seen.add(node)
                if not bands or bands[-1][1] < 2 * len(s):
                    bands = size_bands(percent, 4 * len(s))
                    plans = [allocate(band, percent, documents) for band in bands]
                band = next(i for i, (_, high) in enumerate(bands) if high >= len(s))
                signatures.append(np.concatenate([subset_signatures(s, i, *plans[i]) for i in (band, band + 1)]))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").cast(pa.int64())]
                + [pa.array(c, f.type) for c, f in zip((sizes, nodes, checks, signatures), list(schema)[1:])],
                schema=schema)

    return run


def linked_within(sets: list[np.ndarray], weights: np.ndarray, sides: np.ndarray | None, percent: int, hub: int | None = None,
                  hubs: list[set[int]] | None = None) -> Iterator[tuple]:
    """(index, linked weight, smallest index reachable) of every set with a link.

    ``sides`` tells which of two blocks a set belongs to, and only pairs across
    them are compared; without it all pairs are. Sets that meet around
    several hubs are linked around the smallest of them alone.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, ids, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(df)])
    postings = owner[np.argsort(ids, kind="stable")]
    first = np.concatenate([[0], np.cumsum(sizes)])
    links: list[np.ndarray] = []
    for i in range(n):
        mine = ids[first[i]:first[i + 1]]
        mine = mine[df[mine] > 1]
        lens = df[mine]
        at = np.repeat(starts[mine] - (np.cumsum(lens) - lens), lens) + np.arange(lens.sum())
        common = np.bincount(postings[at], minlength=n)
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        linked[i] = False
        if sides is not None:
            linked &= sides != sides[i]
        near = np.flatnonzero(linked)
        if hubs:
            near = near[[min(hubs[i] & hubs[j]) == hub for j in near]]
        links.append(near)
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            root[i], front = i, [i]
            while front:
                near = links[front.pop()]
                near = near[root[near] < 0]
                root[near] = i
                front.extend(near.tolist())
    for i in range(n):
        if len(links[i]):
            yield i, int(weights[links[i]].sum()), int(root[i])


def _verify(words: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        rows = dict(zip(group.column("rep").to_pylist(),
                        zip(group.column("copies").to_pylist(), group.column("side").to_pylist(),
                            group.column("text").cast(pa.binary()).to_pylist(), group.column("hubs").to_pylist())))
        reps = sorted(rows)
        across = group.column("b1")[0] != group.column("b2")[0]
        shared = [set(rows[r][3] or ()) for r in reps]
        found = list(linked_within([shingle_hashes(rows[r][2] or b"", words) for r in reps],
                                   np.array([rows[r][0] for r in reps]),
                                   np.array([rows[r][1] for r in reps]) if across else None,
                                   percent, group.column("grp")[0].as_py(), shared if all(shared) else None))
        return pa.table({"rep": pa.array([reps[i] for i, _, _ in found], pa.int64()),
                         "links": pa.array([w for _, w, _ in found], pa.int64()),
                         "peer": pa.array([reps[r] for _, _, r in found], pa.int64())})

    return run


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every document.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of distinct ``words``-word shingles. ``component_id`` is the smallest
    doc_id reachable over links, ``n_links`` the number of documents linked
    directly. The result is exact: no partner is capped or estimated.

    Words are split at ASCII white space and compared with A-Z lowered. Null,
    empty and blank texts have no shingles and link with nothing. Rows that
    repeat a doc_id count once. An empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profiles = stage(docs.mapInArrow(
        _profile(words, percent, docs.count()),
        "doc_id bigint, n_shingles bigint, node bigint, check bigint, signatures array<bigint>"), "shingle-profiles")

    # Documents that share a signature, each linked to the signature's smallest set.
    indexed = profiles.select("node", F.explode("signatures").alias("signature"))
    candidates = (indexed.withColumn("hub", F.min("node").over(Window.partitionBy("signature")))
                  .filter("node <> hub").select("node", "hub"))
    candidates = candidates.dropDuplicates().checkpoint()
    groups = linked_components(candidates, "node", "hub").withColumnRenamed("component", "grp")

    # One representative for each distinct set; copies only count.
    entries = profiles.select("doc_id", "n_shingles", "node", "check").dropDuplicates(["doc_id"])
    classes = (entries.filter("n_shingles > 0").groupBy("node", "check")
               .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_shingles").alias("n")))
    members = classes.join(groups, "node").select("node", "rep", "copies", "n", "grp").checkpoint()

    # A group that fits one block is compared as a whole. In a larger one, often
    # chained by chance, only sets that share a hub can link: they meet around it.
    large = members.groupBy("grp").agg(F.sum("n").alias("total")).filter(F.col("total") > BLOCK_SHINGLES).select("grp")
    around = (candidates.unionByName(candidates.select(F.col("hub").alias("node"), "hub")).groupBy("node")
              .agg(F.collect_set("hub").alias("hubs")))
    whole = (members.join(large, "grp", "left_anti").withColumn("hubs", F.lit(None).cast("array<bigint>")))
    parts = (members.join(large, "grp", "left_semi").join(around, "node").withColumn("grp", F.explode("hubs")))
    units = (whole.select("rep", "copies", "n", "grp", "hubs").unionByName(parts.select("rep", "copies", "n", "grp", "hubs"))
             .withColumn("by_hub", F.col("hubs").isNotNull()))

    # What exceeds a block even so is compared block by block.
    blocks = units.groupBy("grp", "by_hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"),
                                                F.count("*").alias("sets")).filter("sets > 1").drop("sets")
    split = (units.join(blocks, ["grp", "by_hub"])
             .withColumn("side", F.pmod(F.xxhash64("rep"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("rep", "copies", "side", "grp", "by_hub", "hubs", F.least("side", "other").alias("b1"),
                     F.greatest("side", "other").alias("b2")))
    verified = (docs.join(split, docs.doc_id == split.rep).drop("doc_id")
                .groupBy("grp", "by_hub", "b1", "b2").applyInArrow(_verify(words, percent),
                                                         "rep bigint, links bigint, peer bigint").checkpoint())
    components = linked_components(verified, "rep", "peer").withColumnRenamed("node", "rep")
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    labelled = classes.join(components, "rep", "left").join(links, "rep", "left")
    return (entries.join(labelled.drop("n"), ["node", "check"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)

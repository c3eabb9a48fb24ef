"""Token totals by source, language and tokenizer, kept current by signed changes.

Each batch compares a snapshot of the documents with the counts committed so
far. New, changed and vanished documents become signed rows (plus for what a
document counts now, minus for what it counted before) and only changed texts
are tokenised. Totals are sums of these rows, so they never need recounting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import tokens
from cartwheel.llm.corpus import texts_of
from cartwheel.sources.store import SnapshotStore

CHANGES = "token_changes"
TOTALS = "token_totals"
_CHANGE = "doc_id bigint, source string, lang string, tokenizer string, digest string, n_docs bigint, n_tokens bigint, batch string"
_TOTAL = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, batch string"


def _committed(store: SnapshotStore, table: str, schema: str) -> DataFrame:
    if not store.exists(table):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*store.segments(table))


def _tag(batch: str, tokenizer: str) -> str:
    """Marks the commits of a batch, also those without rows."""
    return hashlib.sha256(repr((batch, tokenizer)).encode()).hexdigest()


def _count(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.encoding_of(ranks)
        for b in batches:
            counts = [len(encoding.encode_ordinary(t.decode("utf-8", "replace"))) for t in texts_of(b)]
            yield pa.RecordBatch.from_arrays(
                [b.column(c) for c in ("doc_id", "source", "lang", "digest")] + [pa.array(counts, pa.int64())],
                names=["doc_id", "source", "lang", "digest", "n_tokens"])

    return run


def _add_totals(store: SnapshotStore, batch: str, tokenizer: str) -> None:
    """Store what a batch's changes add to the totals, unless that is done."""
    tag = _tag(batch, tokenizer)
    if not store.has_tag(TOTALS, tag):
        store.append(TOTALS, _committed(store, CHANGES, _CHANGE)
                     .filter((F.col("batch") == batch) & (F.col("tokenizer") == tokenizer))
                     .groupBy("source", "lang", "tokenizer")
                     .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                     .withColumn("batch", F.lit(batch)), tag=tag)


def _complete_last_batch(store: SnapshotStore) -> None:
    """Finish the last batch if it was stopped between its two commits; earlier ones were finished this way."""
    if store.exists(CHANGES):
        last = (store.spark.read.schema(_CHANGE).parquet(store.segments(CHANGES)[-1]).select("batch", "tokenizer")
                .first())
        if last is not None:
            _add_totals(store, *last)


def commit_snapshot(store: SnapshotStore, documents: DataFrame, batch: str, vocabulary: str, tokenizer: str) -> None:
    """Bring the totals of one tokenizer version up to date with ``documents``.

    ``batch`` names the snapshot. A batch that is committed already for this
    tokenizer changes nothing, and one stopped between its two commits is completed by the next call,
    whatever its batch, so any call can be repeated. Each commit is one atomic publish.

    Null and empty texts count as documents with no tokens; null sources and
    languages are groups of their own. Rows repeating a doc_id count once, the
    smallest (source, lang, text) of them. An empty snapshot removes everything.
    """
    _complete_last_batch(store)
    tag = _tag(batch, tokenizer)
    if not store.has_tag(CHANGES, tag):
        held = (_committed(store, CHANGES, _CHANGE).filter(F.col("tokenizer") == tokenizer)
                .groupBy("doc_id", "source", "lang", "digest")
                .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs > 0"))
        docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string"),
                                F.col("lang").cast("string"), "text",
                                F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
        state = F.struct("source", "lang", "digest")
        now = docs.groupBy("doc_id").agg(F.min(state).alias("now"))
        before = held.select("doc_id", state.alias("then"), "n_tokens")
        compared = now.join(before, "doc_id", "full").filter(~F.col("now").eqNullSafe(F.col("then"))).checkpoint()
        gone = (compared.filter("then is not null")
                .select("doc_id", "then.*", F.lit(-1).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens")))
        fresh = compared.filter("now is not null").select("doc_id", F.col("now.digest").alias("digest"))
        added = (docs.join(fresh, ["doc_id", "digest"], "left_semi")
                 .mapInArrow(_count(tokens.read_vocabulary(vocabulary)),
                             "doc_id bigint, source string, lang string, digest string, n_tokens bigint")
                 .groupBy("doc_id").agg(F.min(F.struct("source", "lang", "digest", "n_tokens")).alias("s"))
                 .select("doc_id", "s.*", F.lit(1).alias("n_docs")))
        signed = gone.unionByName(added).select(
            "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "digest",
            F.col("n_docs").cast("bigint").alias("n_docs"), "n_tokens", F.lit(batch).alias("batch"))
        store.append(CHANGES, signed, tag=tag)
    _add_totals(store, batch, tokenizer)


def token_totals(store: SnapshotStore) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` after all committed batches."""
    return (_committed(store, TOTALS, _TOTAL).groupBy("source", "lang", "tokenizer")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs > 0"))

"""From raw documents to training-ready token shards, one stored stage after the other.

Each stage reads the documents that its predecessor kept, as Parquet, so a run
can be taken up again at any stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontaminate, jaccard_join, mixing, tokens, toxicity, training_order
from cartwheel.llm.corpus import read_table, stage, stage_result
from cartwheel.session import new_work_dir


def _id() -> Column:
    """A document's id; where it is missing one made from the text, from 2 ** 62 on."""
    stand_in = F.xxhash64("text").bitwiseAND(2 ** 62 - 1).bitwiseOR(2 ** 62)
    return F.coalesce(F.col("doc_id").cast("bigint"), stand_in)


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(_id().alias("doc_id"), "text")


def _listed(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    listed = ids.select(F.col("doc_id").alias("listed_id"))
    return docs.join(listed, _id() == listed["listed_id"], how)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _listed(docs, rejected, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Rows that share an id go together; rows without one are judged by their text.
    """
    labels = read_table(spark, sf_dir, "labels")
    return _without(docs, stage_result(lambda: toxicity.toxicity_scores(_identified(docs), labels)
                                       .filter("predicted = 1").select("doc_id"), "toxic-documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Of rows that repeat an id the first in column order stays. Rows without an
    id come after all others, and of those with the same text one stays.
    """
    ids = _identified(docs)
    copies = stage_result(lambda: jaccard_join.similar_documents(ids).filter("component_id <> doc_id").select("doc_id"),
                          "near-copies")
    repeated = stage(ids.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id"),
                     "repeated-ids")
    firsts = (_listed(docs, repeated, "left_semi").groupBy(_id())
              .agg(F.min(F.struct(*docs.columns)).alias("first")).select("first.*"))
    return _without(docs, copies.unionByName(repeated)).unionByName(_without(firsts, copies))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item.

    Rows that share an id go together; rows without one are judged by their text.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _without(docs, stage_result(lambda: decontaminate.benchmark_matches(_identified(docs), benchmark)
                                       .filter("n_hit > 0").select("doc_id"), "contaminated-documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; repeated or missing ids make no difference."""
    # Names that no column of the documents has.
    key, taken, copy = (name + "_" * max(map(len, docs.columns)) for name in ("key", "copies", "copy"))
    # Stored, since numbers given anew on a second reading could differ.
    rows = stage(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    numbered = rows.select("doc_id", "text", "source", F.col(key).alias("key"))
    copies = stage_result(lambda: mixing.mixture(numbered, key="key").filter("copies > 0")
                          .select(F.col("key").alias(key), F.col("copies").alias(taken)), "copies")
    return (rows.join(copies, key)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(taken)))).select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; returns their manifest."""
    return training_order.write_training_order(docs, new_work_dir(spark, "training-order"), tokens.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("training order", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_function in STAGES:
        docs = stage(stage_function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Line deduplication over a corpus by deletion neighbourhoods.

Two lines within one word of each other (a word changed, added or left out)
become equal when the right word is deleted from one or both. Every line that
can have such a partner is keyed by the hashes of all its one-word deletions,
and equal keys bring the partners together. The earliest line stays. Lines of
few words are compared in the same way by their characters.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import read_table, stage


def _with_units(lines: DataFrame, least: int) -> DataFrame:
    """``lines`` with their words, or with their characters if they have fewer than ``least`` words.

    A character carries a space, so that it never equals a word.
    """
    # One step at a time, so that Spark tidies and splits each line once.
    split = (lines.withColumn("tidy", F.trim(F.regexp_replace("text", r"\s+", " ")))
             .withColumn("words", F.split("tidy", " ")))
    characters = F.transform(F.split("tidy", ""), lambda c: F.concat(c, F.lit(" ")))
    return split.withColumn("words", F.when(F.size("words") >= least, F.col("words")).otherwise(characters)).drop("tidy")


def _half_keys(words: Column, n: Column) -> Column:
    """Hashes of the halves of which a line within one word shares at least one.

    For a pair whose longer line has m words, an edit in its second half leaves
    the first m // 2 words alone, one in its first half the last m - m // 2.
    """
    def keys(m: Column) -> list[Column]:
        head = F.floor(m / 2).cast("int")
        return [F.xxhash64(m, F.lit("head"), F.slice(words, 1, head)),
                F.xxhash64(m, F.lit("tail"), F.slice(words, (n - (m - head) + 1).cast("int"), (m - head).cast("int")))]

    return F.array(*keys(n), *keys(n + 1))


def _common(a: Column, b: Column) -> Column:
    """Length of the common beginning of two arrays of words."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether the edit distance of two arrays of words is at most one."""
    longer = F.greatest(F.size(a), F.size(b))
    return ((F.abs(F.size(a) - F.size(b)) <= 1)
            & ((_common(a, b) + _common(F.reverse(a), F.reverse(b)) >= longer - 1)))


def repeated_lines(documents: DataFrame, least: int = 8) -> DataFrame:
    """``doc_id, line, kept_doc_id, kept_line``: lines to drop and the earlier line each repeats.

    A line repeats an earlier one (smaller doc_id, then smaller line number,
    from 0) if both are equal, or if one edit turns one into the other: of a word
    where both have at least ``least`` words, of a character where both have
    fewer. One edit must leave most of a line alone, so lines of fewer than
    ``least`` characters repeat only equal ones. The earlier line may itself be
    dropped for a still earlier one. Lines end at a newline; blank lines and
    null texts never repeat anything. Rows repeating a doc_id count once.
    """
    lines = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                              F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .filter(F.col("text").rlike(r"\S")))
    place = F.struct("doc_id", "line")
    keyed = stage(_with_units(lines, least)
                  .select(place.alias("place"), F.xxhash64("text").alias("h"), F.crc32("text").alias("check"), "words")
                  .withColumn("n", F.size("words"))
                  .select("place", "h", "check", F.when(F.col("n") >= least, _half_keys(F.col("words"), F.col("n")))
                          .alias("halves")), "line-keys")
    firsts = keyed.groupBy("h", "check").agg(F.min("place").alias("kept"), F.first("halves").alias("halves"))
    equal = (keyed.join(firsts.select("h", "check", "kept"), ["h", "check"]).filter("place <> kept")
             .select("place", "kept"))

    # Distinct lines that share a half with another one.
    halves = firsts.select("kept", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    suspects = halves.join(shared, "half", "left_semi").select("kept.*").dropDuplicates()
    texts = stage(_with_units(lines.join(suspects, ["doc_id", "line"], "left_semi").dropDuplicates(["doc_id", "line"]), least)
                  .select(place.alias("place"), "words"), "suspect-lines")

    # The hash of a line without word i: words before it at their own place, words after it one place earlier.
    by_line = Window.partitionBy("place").orderBy("i")
    parts = (texts.select("place", F.posexplode("words").alias("i", "word"))
             .select("place", "i", F.xxhash64("word", "i").alias("own"), F.xxhash64("word", F.col("i") - 1).alias("moved")))
    none = F.lit(0).cast("bigint")
    before = F.coalesce(F.bit_xor("own").over(by_line.rowsBetween(Window.unboundedPreceding, -1)), none)
    moved_upto = F.bit_xor("moved").over(by_line.rowsBetween(Window.unboundedPreceding, 0))
    whole = Window.partitionBy("place")
    variants = (parts.withColumn("key", before.bitwiseXOR(moved_upto).bitwiseXOR(F.bit_xor("moved").over(whole)))
                .select("place", "i", "key")
                .unionByName(parts.groupBy("place").agg(F.bit_xor("own").alias("key")).withColumn("i", F.lit(-1))))
    # Same word deleted: one was changed. Deleted on one side only: it was added or left out.
    same_word, same_rest = Window.partitionBy("key", "i"), Window.partitionBy("key")
    partner = F.least(F.min("place").over(same_word),
                      F.when(F.col("i") >= 0, F.min(F.when(F.col("i") < 0, F.col("place"))).over(same_rest))
                      .otherwise(F.min(F.when(F.col("i") >= 0, F.col("place"))).over(same_rest)))
    pairs = (variants.withColumn("kept", partner).filter(F.col("kept") < F.col("place"))
             .select("place", "kept").dropDuplicates())
    close = (pairs.join(texts.withColumnRenamed("words", "a"), "place")
             .join(texts.select(F.col("place").alias("kept"), F.col("words").alias("b")), "kept")
             .filter(within_one_word(F.col("a"), F.col("b"))).groupBy("place").agg(F.min("kept").alias("kept")))
    # A copy of a line that repeats a still earlier one repeats that one too.
    copies = (equal.join(close.select(F.col("place").alias("kept"), F.col("kept").alias("earlier")), "kept", "left")
              .select("place", F.coalesce("earlier", "kept").alias("kept")))
    return (copies.unionByName(close)
            .select("place.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")))


def without_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` without the lines listed in ``repeated``."""
    dropped = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_dropped", i)), "\n")
    return (documents.join(dropped, "doc_id", "left")
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
            .select(documents.columns))


def lines_to_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that repeats an earlier line, exactly or within one word."""
    return repeated_lines(read_table(spark, folder, "documents"))

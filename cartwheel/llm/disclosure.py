"""Personal data and the terms that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern. The
words around them are then judged by how much they reveal: a term that the
corpus hardly uses except beside one protected value discloses it even when the
value itself is masked. Such terms are removed or generalised as well, wherever in the
corpus they stand.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import read_table, stage

# In the order in which kinds are listed. Quantifiers are possessive and matches
# start where a run of characters starts, so every text is read in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

# Characters on each side of a protected value that count as its context.
CONTEXT = 80

# Words that make up more than one in so many (so there are fewer of them) are
# left out before words are matched with disclosing terms.
FREQUENT_WORDS = 20_000

# Needs a character on both sides; a blank is put where a text or a value ends.
_WORD = r"(?<=[^\p{L}])\p{L}{3,}+(?=[^\p{L}])"


def _positions(text: Column, pattern: Column) -> Column:
    """Every match with the gap before it and the one after it."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.when(F.size(found) > 0, F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"),
                                                  F.slice(gaps, 2, F.size(found)).alias("next")))


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    luhn = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, d: a + d) % 10 == 0
    octets = F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)$"))
    return (F.when(kind == "ip", octets)
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def protected_values(documents: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, value, left, right`` of all personal data found by pattern.

    Positions count characters from 0, ``end`` is exclusive; ``left`` and
    ``right`` are the characters around the value and one more on the far side, a
    blank where the text or another value ends.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [F.struct(F.lit(k).alias("kind"), _positions(text, F.lit(p)).alias("found")) for k, p in PATTERNS.items()]
    rows = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.monotonically_increasing_id().alias("row"), F.explode(F.array(*kinds)).alias("k"))
            .select("doc_id", "row", "k.kind", F.posexplode("k.found").alias("n", "m"))
            .select("doc_id", "row", "kind", "n", F.length("m.gap").alias("skipped"), F.col("m.value").alias("value"),
                    F.expr(f"right(concat(' ', m.gap), {CONTEXT + 1})").alias("left"),
                    F.expr(f"left(concat(m.next, ' '), {CONTEXT + 1})").alias("right")))
    end = F.sum(F.col("skipped") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("n"))
    return (rows.withColumn("end", end).filter(_valid(F.col("kind"), F.col("value")))
            .select("doc_id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "left", "right"))


def _context_terms(values: DataFrame) -> DataFrame:
    """``entity, context, term``: the words beside every protected value."""
    context = F.xxhash64(F.substring("left", 2, CONTEXT), F.substring("right", 1, CONTEXT))
    words = F.concat(*[F.regexp_extract_all(side, F.lit(_WORD), F.lit(0)) for side in
                       (F.concat("left", F.lit(" ")), F.concat(F.lit(" "), "right"))])
    return (values.select(F.xxhash64("kind", F.lower("value")).alias("entity"), context.alias("context"),
                          F.explode(words).alias("term")).withColumn("term", F.lower("term")))


def _occurrences(documents: DataFrame, terms: DataFrame, used: DataFrame, total: int) -> DataFrame:
    """``doc_id, start, end, action`` of every place where a text uses one of ``terms`` (``term, action``).

    ``used`` has the number of uses ``n`` of every word, ``total`` in all. The spellings that a
    document uses are found first; only documents with some are searched for places.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    frequent = (used.filter(F.col("n") * FREQUENT_WORDS > total).join(terms, "term", "left_anti")
                .select("term"))
    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    spelt = (docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(padded, F.lit(_WORD), F.lit(0))))
                         .alias("word")).withColumn("term", F.lower("word"))
             .join(F.broadcast(frequent), "term", "left_anti").join(terms, "term")
             .groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("word", "action"))).alias("actions")))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys("actions"), "|"), F.lit(r")(?!\p{L})"))
    places = (docs.join(spelt, "doc_id").withColumn("row", F.monotonically_increasing_id())
              .select("doc_id", "row", "actions", F.posexplode(_positions(F.col("text"), pattern)).alias("n", "m"))
              .select("doc_id", "row", "n", F.length("m.gap").alias("skipped"), F.length("m.value").alias("length"),
                      F.element_at("actions", F.col("m.value")).alias("action")))
    end = F.sum(F.col("skipped") + F.col("length")).over(Window.partitionBy("row").orderBy("n"))
    return (places.withColumn("end", end)
            .select("doc_id", (F.col("end") - F.col("length")).alias("start"), "end", "action"))


def disclosing_terms(documents: DataFrame, values: DataFrame, contexts: int = 2, disclosure: float = 0.9) -> DataFrame:
    """``doc_id, start, end, action`` of all uses of words that reveal a value.

    With N words in the corpus, a value whose contexts hold C of them and a term
    that occurs n times, c of these in the value's contexts, the pointwise
    mutual information log(N c / (C n)) over the value's information log(N / C)
    is the part of it that the term discloses. Terms found in at least
    ``contexts`` different contexts of a value and disclosing ``disclosure`` of
    it are generalised; those used nowhere else are removed. This goes for every
    use in any document, since one that stays readable gives the value away.
    """
    near = stage(_context_terms(values), "context-terms")
    pairs = (near.groupBy("entity", "term").agg(F.count("*").alias("c"), F.countDistinct("context").alias("seen")))
    entities = near.groupBy("entity").agg(F.count("*").alias("size"))
    suspects = pairs.filter(F.col("seen") >= contexts).join(entities, "entity")
    used = (documents.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("term"))
            .groupBy(F.lower("term").alias("term")).agg(F.count("*").alias("n")).checkpoint())
    total = used.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    information = F.log(F.lit(float(total)) / F.col("size"))
    revealing = (suspects.join(used, "term")
                 .withColumn("share", (information - F.log(F.greatest("n", "c") / F.col("c"))) / information)
                 .filter((F.col("size") < total) & (F.col("share") >= disclosure))
                 .groupBy("term").agg(F.max(F.when(F.col("n") <= F.col("c"), "remove").otherwise("generalise"))
                                      .alias("action")))
    return _occurrences(documents, stage(revealing, "disclosing-terms"), used, total)


def personal_data(documents: DataFrame, contexts: int = 2, disclosure: float = 0.9) -> DataFrame:
    """``doc_id, findings``: personal data and disclosing terms of every document.

    ``findings`` are structs (kind number, start, end, kind, action) in the order
    email, ip, card, phone, term, then start; empty where there are none, which
    includes null and empty texts. Patterns take the leftmost matches of each
    kind, without overlaps; numbers failing their check are not reported.
    Rows repeating a doc_id are reported together, equal findings once.
    """
    values = stage(protected_values(documents), "protected-values")
    spans = (values.select("doc_id", "kind", "start", "end", F.lit("mask").alias("action"))
             .unionByName(disclosing_terms(documents, values, contexts, disclosure)
                          .select("doc_id", F.lit("term").alias("kind"), "start", "end", "action")))
    number = F.array_position(F.lit(KINDS), F.col("kind"))
    found = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(
        F.struct(number.alias("number"), "start", "end", "kind", "action"))).alias("findings"))
    ids = documents.select(F.col("doc_id").cast("bigint").alias("doc_id")).dropDuplicates()
    return ids.join(found, "doc_id", "left").withColumn("findings", F.coalesce("findings", F.array()))


def sanitised(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """``documents`` with all findings masked in ``text``: ``[EMAIL]``, ``[TERM]``, or nothing for removed terms.

    Of overlapping findings the one that starts first is masked, the longer one
    on a tie.
    """
    ordered = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), (-f["end"]).alias("end"), f["kind"].alias("kind"), f["action"].alias("action"))))
    masked = F.aggregate(
        ordered, F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, f: F.when(f["start"] < a["at"], a).otherwise(F.struct(
            (-f["end"]).cast("bigint").alias("at"),
            F.concat(a["out"], F.array(
                F.substring(F.col("text"), (a["at"] + 1).cast("int"), (f["start"] - a["at"]).cast("int")),
                F.when(f["action"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(f["kind"]), F.lit("]")))
            )).alias("out"))),
        lambda a: F.concat(F.array_join(a["out"], ""),
                           F.substring(F.col("text"), (a["at"] + 1).cast("int"), F.length("text"))))
    return (documents.join(findings.select("doc_id", "findings"), "doc_id", "left")
            .withColumn("text", F.when(F.size("findings") > 0, masked).otherwise(F.col("text")))
            .select(documents.columns))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and disclosing terms in every document."""
    found = personal_data(read_table(spark, folder, "documents"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["kind"] != "term")
    counts = [number_of(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"), counts[4])

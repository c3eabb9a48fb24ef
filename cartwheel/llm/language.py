"""Hierarchical language identification.

Linear support vector machines on character n-grams first vote on the language
family of a text, then on the language within that family, one machine for each
pair. Closely related languages are thus separated by machines that never saw
the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.corpus import has_letter, letters_only, read_table, stage, texts_of

# Families of common language codes; a language missing here is its own family.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}

BUCKETS = 2048

Machines = dict[tuple[str, str], tuple[np.ndarray, float]]


def ngram_profile(text: bytes) -> np.ndarray:
    """Hashed counts of the text's one- to three-byte sequences, as a unit vector of square roots."""
    words = b" ".join(letters_only(text.decode("utf-8", "replace").lower().encode()).split())
    a = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    two = a[:-1] * np.uint32(31) + a[1:] * np.uint32(1009)
    three = two[:-1] * np.uint32(73) + a[2:] * np.uint32(40503)
    counts = np.bincount(np.concatenate([a, two % BUCKETS, three % BUCKETS]), minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum()))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.RecordBatch.from_arrays([b.column("lang"), pa.array([ngram_profile(t) for t in texts_of(b)],
                                                                     pa.list_(pa.float64()))],
                                         names=["lang", "profile"])


def train_pairs(sample: DataFrame, column: str, classes: list[str]) -> Machines:
    """One linear SVM for every pair of classes."""
    machines = {}
    for first, second in combinations(sorted(classes), 2):
        rows = (sample.filter(F.col(column).isin(first, second))
                .select("features", (F.col(column) == second).cast("double").alias("label")))
        fitted = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        machines[first, second] = fitted.coefficients.toArray(), fitted.intercept
    return machines


def vote(profile: np.ndarray, classes: list[str], machines: Machines) -> tuple[str, float]:
    """The class that wins most of its duels (ties: larger margins, then name) and its weakest certainty."""
    wins = {c: [0, 0.0, 1.0] for c in classes}
    for (first, second), (w, b) in machines.items():
        margin = float(profile @ w + b)
        for name, m in ((first, -margin), (second, margin)):
            wins[name][0] += m > 0
            wins[name][1] += m
            wins[name][2] = min(wins[name][2], 1 / (1 + np.exp(-np.clip(4 * m, -30, 30))))
    best = max(sorted(classes), key=lambda c: wins[c][:2])
    return best, wins[best][2]


def identify_languages(documents: DataFrame, learn: Column | None = None, per_language: int = 1000,
                       families: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text.

    The machines learn from rows with a ``lang`` that meet ``learn`` (a condition
    on the columns), about ``per_language`` of each language picked by a hash of
    the id. ``score``, from 0 to 1, is the certainty of the closest duel won.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language can be learnt. Extra columns are ignored.
    """
    families = FAMILIES if families is None else families
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang")
    known = docs.filter(F.col("lang").isNotNull() & (F.lit(True) if learn is None else learn))
    sizes = {r.lang: r.n for r in known.filter("text is not null").groupBy("lang").agg(F.count("*").alias("n"))
             .collect()}
    languages = sorted(sizes)
    groups: dict[str, list[str]] = {}
    for name in languages:
        groups.setdefault(families.get(name, name), []).append(name)
    family_machines: Machines = {}
    machines: dict[str, Machines] = {g: {} for g in groups}
    if len(languages) > 1:
        share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])])
        chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
        group_of = F.create_map(*[F.lit(x) for g, names in groups.items() for n in names for x in (n, g)])
        sample = stage(known.filter(F.col("text").isNotNull() & (chance < share[F.col("lang")])).select("lang", "text")
                       .mapInArrow(_profiles, "lang string, profile array<double>"), "language-profiles")
        sample = (sample.select("lang", group_of[F.col("lang")].alias("family"),
                                array_to_vector("profile").alias("features")).coalesce(8).cache())
        family_machines = train_pairs(sample, "family", list(groups))
        machines = {g: train_pairs(sample.filter(F.col("family") == g), "lang", names) for g, names in groups.items()}
        sample.unpersist()

    def predict(text: bytes) -> tuple[str, float]:
        if not languages or not has_letter(text):
            return "und", 0.0
        profile = ngram_profile(text)
        family, sure = vote(profile, list(groups), family_machines)
        language, surer = vote(profile, groups[family], machines[family])
        return language, min(sure, surer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [predict(t) for t in texts_of(b)]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of those that state one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(read_table(spark, folder, "documents"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Toxicity scores by weak supervision.

Terms that labelled toxic documents use are dealt into lexicons. Each lexicon
and a few writing patterns vote on every document. A generative label model
learns from the votes on all documents, labelled or not, how often each voter
fires on toxic and on clean ones and which voters repeat each other; its
posterior labels train a linear classifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.corpus import letters_only, read_table, stage, texts_of
from cartwheel.llm.jaccard_join import shingle_hashes

LEXICONS = 12

# Writing patterns that vote beside the lexicons; each is a share of the text's characters or words.
PATTERNS = (re.compile(rb"!{2,}|\?{2,}"), re.compile(rb"\b[A-Z]{4,}\b"), re.compile(rb"[#$%&*]{2,}"))

PREFIXES = (4, 5, 6)

# Correlation on clean documents from which two voters count as related.
RELATED = 0.1


def terms_of(text: bytes) -> set[str]:
    """Distinct lower-case words and the stems (leading characters) of longer ones."""
    words = set(letters_only(text).decode("utf-8", "replace").lower().split())
    return words.union(*({w[:k] for w in words if len(w) > k} for k in PREFIXES))


def _sketch(text: bytes) -> int:
    hashes = shingle_hashes(text, 3)
    return int(hashes[0] >> 1) if len(hashes) else 0


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms, and its smallest shingle, which most near copies share."""
    for b in batches:
        texts = texts_of(b)
        yield pa.RecordBatch.from_arrays(
            [b.column("toxic"), pa.array([_sketch(t) for t in texts], pa.int64()),
             pa.array([list(terms_of(t)) for t in texts], pa.list_(pa.string()))], names=["toxic", "sketch", "terms"])


def toxic_terms(labelled: DataFrame, minimum: int, precision: float) -> list[str]:
    """Terms of at least ``minimum`` toxic texts that make up ``precision`` of the texts with the term and one more.

    Near copies of a text count once, or the words of one much-copied text would
    seem toxic. A stem gives way to a longer term that explains nearly all of it.
    """
    found = (labelled.select("toxic", "text")
             .mapInArrow(_sample_terms, "toxic int, sketch bigint, terms array<string>")
             .dropDuplicates(["toxic", "sketch"])
             .select("toxic", F.explode("terms").alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .filter((F.col("toxic") >= minimum) & (F.col("toxic") >= precision * (F.col("n") + 1))))
    counts = {r.term: r.toxic for r in found.orderBy(F.desc("toxic"), "term").collect()}
    longer: dict[str, int] = {}
    for term, n in counts.items():
        for k in PREFIXES:
            if len(term) > k:
                longer[term[:k]] = max(n, longer.get(term[:k], 0))
    return [t for t, n in counts.items() if longer.get(t, 0) < 0.9 * n]


@dataclass
class Voters:
    """Every term's number and the lexicon it belongs to."""

    terms: dict[str, int]
    lexicon: np.ndarray

    @classmethod
    def deal(cls, terms: list[str]) -> Voters:
        """Deal the terms into lexicons; terms with a common stem share one."""
        stems = {s: n for n, s in enumerate(dict.fromkeys(t[:PREFIXES[0]] for t in terms))}
        return cls({t: n for n, t in enumerate(terms)},
                   np.array([stems[t[:PREFIXES[0]]] % LEXICONS for t in terms], np.int64))

    def votes(self, text: bytes) -> tuple[int, list[int]]:
        """The voters that fire, as bits, and the numbers of the terms found."""
        words = set(letters_only(text).decode("utf-8", "replace").lower().split())
        get = self.terms.get
        found = {get(w) for w in words}
        for k in PREFIXES:
            found.update(get(w[:k]) for w in words if len(w) > k)
        found.discard(None)
        bits = 0
        for t in found:
            bits |= 1 << int(self.lexicon[t])
        for k, pattern in enumerate(PATTERNS):
            if len(pattern.findall(text)) * 20 > len(words):
                bits |= 1 << (LEXICONS + k)
        return bits, sorted(found)


@dataclass
class LabelModel:
    """P(voter fires | label) for each voter, the share of toxic texts and the voters' weights."""

    prior: float
    fires: np.ndarray  # voters x (clean, toxic)
    weight: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, prior: float,
            rounds: int = 100) -> LabelModel:
        """Expectation maximisation over the distinct vote patterns and how often each occurs.

        ``known`` is the label of a pattern's documents, or NaN where they have
        none; a few labelled documents settle voters that rarely fire together,
        such as those of different languages. Once the rates have settled with
        independent voters, the correlation left between voters on clean
        documents lowers their weights, so voters that err together do not count
        twice; a second run settles the rates under these weights.
        """
        n = patterns.shape[1]
        start = np.tile([0.01, 0.3], (n, 1))
        start[LEXICONS:] = 0.05
        model = cls(prior, start.copy(), np.ones(n))
        for _ in range(2):
            for _ in range(rounds):
                toxic = np.where(np.isnan(known), model.posterior(patterns), known)
                for label, p in enumerate((1 - toxic, toxic)):
                    mass = counts * p
                    model.fires[:, label] = (mass @ patterns + start[:, label]) / (mass.sum() + 1)
            centred = patterns - model.fires[:, 0]
            rest = (centred * (counts * (1 - toxic))[:, None]).T @ centred
            spread = np.sqrt(np.maximum(np.diag(rest), 1e-9))
            related = rest / np.outer(spread, spread)
            np.fill_diagonal(related, 1)
            model.weight = 1 / np.where(related > RELATED, related, 0).sum(axis=0)
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """P(toxic | votes). A voter that does not fire abstains: most lexicons hold no term of a text's language."""
        f = np.clip(self.fires, 1e-4, 1 - 1e-4)
        logit = np.log(self.prior / (1 - self.prior)) + patterns @ (np.log(f[:, 1] / f[:, 0]) * self.weight)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _bits(votes: np.ndarray) -> np.ndarray:
    """A column for each voter, and one for documents in which no lexicon finds a term."""
    fired = (votes[:, None] >> np.arange(LEXICONS + len(PATTERNS))) & 1
    return np.column_stack([fired, ~fired[:, :LEXICONS].any(axis=1)]).astype(float)


def fit_linear(rows: list[np.ndarray], target: np.ndarray, size: int, steps: int = 500, ridge: float = 1e-5
               ) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sets of active features with soft labels.

    Accelerated gradient steps, each coordinate with the largest step that its
    curvature bound allows.
    """
    if not rows:
        return np.zeros(size), -10.0
    active = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    busy = np.array([len(r) + 1 for r in rows])
    curve = np.bincount(active, busy[owner], size) / 4 / len(rows) + ridge
    w = ahead = np.zeros(size)
    b = b_ahead = -2.0
    for step in range(steps):
        logit = b_ahead + np.bincount(owner, ahead[active], len(rows))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target
        new_w = ahead - (np.bincount(active, error[owner], size) / len(rows) + ridge * ahead) / curve
        new_b = b_ahead - error.mean() / (busy.mean() / 4)
        ahead, b_ahead = new_w + step / (step + 3) * (new_w - w), new_b + step / (step + 3) * (new_b - b)
        w, b = new_w, new_b
    return w, float(b)


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
                    sample: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` of every document, from its whole text.

    ``labels`` (``doc_id, toxic``) teach which terms toxic texts use; ``learn``,
    a condition on ``doc_id``, restricts the rows that may teach anything. At
    most ``sample`` labelled documents are used, picked by a hash of their id,
    and as many to fit the classifier; the label model sees the votes on every
    document. ``predicted`` is 1 from ``threshold`` on.

    Null and empty texts have no terms and score as such. Labels that are null,
    contradict each other or name no document teach nothing. Without a toxic
    label every score is near 0. Repeated rows are scored alike.
    """
    allowed = F.lit(True) if learn is None else learn
    known = (labels.filter(allowed & F.col("toxic").isNotNull()).groupBy("doc_id")
             .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").cast("int").alias("_most"))
             .filter("toxic = _most and toxic in (0, 1)").drop("_most")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).checkpoint())
    prior = known.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # ``sample`` bounds the rows that are broadcast here.
    voters = Voters.deal(toxic_terms(docs.join(F.broadcast(known), "doc_id"), minimum=5, precision=0.8))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits, found = zip(*map(voters.votes, texts_of(b))) if b.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(bits, pa.int64()),
                                              pa.array(found, pa.list_(pa.int32()))],
                                             names=["doc_id", "votes", "found"])

    voted = stage(docs.mapInArrow(vote, "doc_id bigint, votes bigint, found array<int>"), "toxicity-votes")
    # At most 2 ** (number of voters) patterns a label, however many documents.
    patterns = (voted.join(F.broadcast(known), "doc_id", "left").groupBy("votes", "toxic")
                .agg(F.count("*").alias("n")).toPandas())
    model = LabelModel.fit(_bits(patterns["votes"].to_numpy(np.int64)), patterns["n"].to_numpy(float),
                           patterns["toxic"].to_numpy(float),
                           float(np.clip(prior, 0.001, 0.5)))

    fit_rows = (voted.filter(allowed).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                .select("votes", "found").toPandas())
    size = len(voters.terms) + len(PATTERNS)

    def features(votes: pd.Series, found: pd.Series) -> list[np.ndarray]:
        return [np.array([*f, *(len(voters.terms) + k for k in range(len(PATTERNS)) if v >> (LEXICONS + k) & 1)],
                         np.int64) for v, f in zip(votes, found)]

    weights, bias = fit_linear(features(fit_rows.votes, fit_rows.found),
                               model.posterior(_bits(fit_rows["votes"].to_numpy(np.int64))), size)

    @F.pandas_udf("double")
    def score(votes: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-np.clip(bias + weights[f].sum(), -30, 30)))
                          for f in features(votes, found)], dtype=float)

    return (voted.select("doc_id", score("votes", "found").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out(modulus: int, remainder: int) -> Column:
    """Documents kept out of learning: the CRC-32 of the id as text leaves ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    scores = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                             learn=~held_out(4, 2))
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")

"""Token alignment against a byte-by-byte comparison; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import token_alignment as ta
from cartwheel.llm.tokens import read_vocabulary, vocabulary_path

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [None, "", " ", "one", "don't stop <|endoftext|> now <s> </s>", "naïve 東京 Łódź ½ \U0001f600 x", "two  spaces\n\nand\ttabs",
         "a▁b", "ﬁne ligature", "0" * 700, "same text twice", "same text twice", "<0x41> <unk>", "é café",
         " ".join(random.Random(3).choices(["straightforward", "re", "un-believable", "42nd", "ß", "Zürich"], k=9000))]


def expected(texts):
    a, b = ta._sides(*(read_vocabulary(vocabulary_path(p)) for p in (BYTES, PIECES)))
    reader = Tokenizer.from_file(vocabulary_path(BYTES))
    reader.encode_special_tokens = True
    encode = (lambda t: reader.encode(" " + t, add_special_tokens=False).ids), (lambda t: b.encode([t])[0])
    rows, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        ids = [ids_of(text) if text else [] for ids_of in encode]
        if any(b"".join(s.bytes[i] for i in x) != whole for s, x in zip((a, b), ids)):
            ids = [[], []]
        owner = [np.repeat(np.arange(len(x)), [len(s.bytes[i]) for i in x]) for s, x in zip((a, b), ids)]
        links = [(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(*map(np.ndarray.tolist, owner))))]
        ends = [np.cumsum([len(s.bytes[i]) for i in x]).tolist() for s, x in zip((a, b), ids)]
        groups, low = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            high = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(map(str, x[i:j])) for x, i, j in zip(ids, low, high)))
            low = high
        rows.append((len(ids[0]), len(ids[1]), len(groups), len(links), ";".join(groups), links))
        counts.update(links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*r[:5], sum(counts[x] == most[x[1]] for x in r[5]), sum(counts[x] for x in r[5])) for r in rows]


@pytest.mark.parametrize("sent_pairs", [1 << 20, 40, 0])
def test_equals_comparison_by_bytes(spark, sent_pairs):
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    aligned = (ta.align_tokenizers(docs.repartition(3), vocabulary_path(BYTES), vocabulary_path(PIECES))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    got = ta.link_frequencies(aligned, 32000, sent_pairs).select(
        "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    want = expected(TEXTS)
    assert sum(r[0] > 0 for r in want) > 8 and sorted(map(tuple, got)) == sorted(want)
    none = ta.link_frequencies(aligned.limit(0), 32000, sent_pairs)
    assert none.count() == 0


def test_shared_ends_of_any_intervals():
    rng = np.random.default_rng(2)
    for share in (0.01, 0.2, 0.9):
        every = np.arange(1, 4001)
        a, b = (every[(rng.random(4000) < share) | (every % 1000 == 0)] for _ in range(2))
        sizes = np.diff(np.searchsorted(a, [0, 1000, 1000, 4000], "right"))
        assert (ta.shared_ends(a, b, sizes) == np.isin(a, b)).all()


def test_byte_level_ids_equal_those_of_the_file_s_own_reader():
    side = ta._sides(*(read_vocabulary(vocabulary_path(p)) for p in (BYTES, PIECES)))[0]
    reader = Tokenizer.from_file(vocabulary_path(BYTES))
    reader.encode_special_tokens = True
    rng = random.Random(6)
    texts = [b"".join(rng.choices(side.bytes, k=rng.randrange(1, 12))).decode("utf-8", "ignore") for _ in range(20_000)]
    texts += [f"x{chr(c)}x 1{chr(c)}1 .{chr(c)}. {chr(c)}" for c in range(1, 0xD800)]
    own = [e.ids for e in reader.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
    assert side.encode(texts) == own

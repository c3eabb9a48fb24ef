"""Phrase collocations against a plain count; all texts are made up."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import phrases


def expected(rows, longest, least, top):
    out = []
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, longest + 1)
                                        for i in range(len(words) - m + 1))
    for lang, f in found.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        covered = {q[i:i + m] for q, n in candidates.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
                   if 100 * n >= 50 * f[q[i:i + m]]}
        best = []
        for p, a in candidates.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            if p not in covered:
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3])
def test_equals_a_plain_count(spark, longest):
    rng = random.Random(8)
    words = [*"abcdefgh", "New", "York", "É", "x y", "ß", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, weights, k=200)).replace("w5", "new york\tcity, ")
             .replace("w7", "a a a a.")) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("fr", " ,;"), ("es", "one"), ("en", "B! \n a\rb " * 5000), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("x"))
    got = phrases.collocations(docs.repartition(3), longest, 4, 150).collect()
    assert len(got) > 200 and sorted(map(tuple, got)) == expected(rows, longest, 4, 150)


@pytest.mark.parametrize("room, known, burst", [(10**6, 10**6, 4096), (500, 10**6, 20), (900, 60, 5)])
def test_runs_add_up_whatever_leaves_the_trie(monkeypatch, room, known, burst):
    for name, value in (("ROOM", room), ("KNOWN_WORDS", known), ("BURST", burst), ("_COMMON", 16), ("_SHARED", 15)):
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(9)
    trie, want, got = phrases.PhraseTrie(3, 4), Counter(), Counter()
    runs = []
    for _ in range(400):
        words = [b"%d" % int(rng.paretovariate(0.7) % 90) for _ in range(rng.randrange(9))]
        want.update(b" ".join(words[i:i + m]) for m in (1, 2, 3) for i in range(len(words) - m + 1))
        words += [b".", b"x"]
        want[b"x"] += 1
        trie.add("en", words)
        if trie.full():
            runs += trie.spill()
    runs += trie.spill(True)
    parts = defaultdict(set)
    for _, part, *packed, counts in runs:
        found = phrases._phrases(*packed).to_pylist()
        assert found == sorted(found)
        for phrase, n in zip(found, phrases.np.frombuffer(counts, "<i4").tolist()):
            got[phrase] += n
            parts[phrase].add(part)
    assert got == want and all(len(p) == 1 for p in parts.values())


def test_words_are_counted_many_at_a_time():
    trie, words, lines = phrases.PhraseTrie(3, 4), [b"%d" % (i % 50) for i in range(10_000)], []

    def trace(frame, event, arg):
        lines.append(event)
        return trace

    trie.add("en", words)
    before = sys.gettrace()
    sys.settrace(trace)
    try:
        trie.add("en", words)
    finally:
        sys.settrace(before)
    assert 0 < len(lines) < 100


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

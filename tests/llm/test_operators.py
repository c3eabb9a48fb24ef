"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, personal data included.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import (decontaminate, disclosure, jaccard_join, language, line_dedup, mixing, nearest, token_totals,
                           tokens, toxicity, training_order)
from cartwheel.sources.store import SnapshotStore
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=RNG.randint(2, 9))) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], None)
            for i, t in enumerate(texts)]
    # A column whose name clashes with an operator's own.
    return spark.createDataFrame(rows, SCHEMA).withColumn("n", F.lit("extra")).withColumn("slot", F.lit(-1))


ODD = [None, "", " \n\t ", "one", "Ünï çødé", "word " * 30_000, "same text here again " * 4, "same text here again " * 4]


def test_training_order_round_trip(spark, scratch):
    texts = ODD + [prose(300, i) for i in range(40)]
    docs = table(spark, texts).repartition(3)
    vocabulary = tokens.vocabulary_path()
    manifest = training_order.write_training_order(docs, scratch + "/shards", vocabulary, 64, 100).collect()
    total = len(manifest)
    assert sorted(r.slot for r in manifest) == list(range(total))
    read = {r.slot: r.ids for r in
            training_order.read_sequences(spark, scratch + "/shards", 0, total, 64, 100).collect()}
    encoding = tokens.encoding_of(tokens.read_vocabulary(vocabulary))
    length = {r.slot: r.n_tokens for r in manifest}
    # In the order in which the sequences were packed, without the padding.
    written = [i for s in training_order.permute(np.arange(total), total, 1).tolist() for i in read[s][:length[s]]]
    found, document = [], []
    for token in written:
        if token == encoding.n_vocab:
            found.append(document)
            document = []
        else:
            document.append(token)
    assert not document and sorted(found) == sorted(encoding.encode_ordinary(t or "") for t in texts)
    assert all(i == encoding.n_vocab for s, n in length.items() for i in read[s][n:])
    part = training_order.read_sequences(spark, scratch + "/shards", 95, 10, 64, 100).collect()
    assert {r.slot: r.ids for r in part} == {s: read[s] for s in range(95, 105)}
    empty = training_order.write_training_order(docs.limit(0), scratch + "/none", vocabulary)
    assert empty.count() == 0


@pytest.mark.parametrize("total", [1, 2, 7, 1000, 4097])
def test_permutation_is_one_to_one(total):
    slots = training_order.permute(np.arange(total), total, key=9)
    assert sorted(slots.tolist()) == list(range(total))
    assert total < 1000 or (slots != training_order.permute(np.arange(total), total, key=10)).any()


@pytest.mark.parametrize("words, percent, block", [(4, 85, 10**6), (5, 80, 10**6), (5, 80, 300)])
def test_jaccard_join_equals_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = list(ODD)
    for seed in range(25):
        base = prose(random.Random(seed).choice([5, 8, 14, 40, 200]), seed).split()
        for copy in range(6):
            edited = list(base)
            for _ in range(copy // 2):
                edited[RNG.randrange(len(edited))] = RNG.choice(WORDS)
            texts.append(" ".join(edited))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = sorted(jaccard_join.similar_documents(table(spark, texts), words, percent).collect())
    assert [(r.n_shingles, r.component_id, r.n_links) for r in got] == [
        (len(s), c, n) for s, c, n in zip(sets, label, links)]
    assert jaccard_join.similar_documents(table(spark, texts).limit(0)).count() == 0


def test_decontamination_finds_exact_and_near_passages(spark):
    item, short = prose(25, 901), "tiny benchmark item"
    w = item.split()
    texts = ODD + [prose(50, 1) + ". " + item.upper() + "! " + prose(9, 2), " ".join(w[3:13]), " ".join(w[3:12]),
                   "a Tiny, benchmark; ITEM " * 2, " ".join(w[::-1])]
    bench = spark.createDataFrame([(7, item), (10, short), (10, short), (11, None), (12, "?!")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_matches(table(spark, texts), bench).collect()}
    assert len(got) == len(texts)
    hits = {i: (r.n_hit, r.items) for i, r in got.items() if r.n_hit}
    assert hits == {8: (25, ["7"]), 9: (10, ["7"]), 11: (6, ["10"])}
    assert got[12].near_items == ["7"] and got[0].n_words == 0 and got[5].n_words == 30_000
    none = decontaminate.benchmark_matches(table(spark, texts), bench.limit(0)).collect()
    assert len(none) == len(texts) and not any(r.n_hit for r in none)


def test_decontamination_finds_edited_copies(spark):
    # Every item has a word of its own that no text uses; the second is longer than the usual span.
    items = [random.Random(i).sample(WORDS, n) for i, n in ((31, 20), (32, 59))]
    texts = [" ".join([*w[:k], "replacement", *w[k + 1:]]) for w in items for k in range(0, len(w), 6)]
    owners = [str(i) for i, w in enumerate(items) for _ in range(0, len(w), 6)]
    texts += [" ".join(["unusedword", *w[1:]]).replace("unusedword", "other") for w in items] + [prose(500, 33)]
    bench = spark.createDataFrame([(i, " ".join(["unusedword", *w[1:]])) for i, w in enumerate(items)],
                                  "item_id long, text string")
    got = {r.doc_id: r.near_items for r in decontaminate.benchmark_matches(table(spark, texts), bench).collect()}
    assert [got[i] for i in range(len(texts))] == [[o] for o in [*owners, "0", "1"]] + [[]]


def test_mixture_meets_its_targets(spark):
    # No single text may outweigh its source, or no subset comes near the target.
    texts = [t for t in ODD if len(t or "") < 1000] + [prose(5 + i % 60, i) for i in range(400)]
    source = [None if i % 7 == 0 else f"s{i % 4}" for i in range(len(texts))]
    docs = table(spark, texts, source=source)
    rows = mixing.mixture(docs).collect()
    size = sum(len((t or "").split()) for t in texts)
    targets = {source[r.doc_id]: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * size)
    for s, (target, whole) in targets.items():
        taken = sum(r.size * r.copies for r in rows if source[r.doc_id] == s)
        assert target <= 2 * whole + 1e-6 and abs(taken - target) <= 2
    assert all(0 <= r.copies <= 2 for r in rows)
    again = {(r.doc_id, r.copies) for r in mixing.mixture(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_length_fit_is_the_best_subset_sum():
    sizes, counts = np.array([3, 7, 11]), np.array([4, 3, 2])
    sums = {3 * a + 7 * b + 11 * c for a in range(5) for b in range(4) for c in range(3)}
    for budget in range(56):
        take = mixing.fit_lengths(sizes, counts, budget)
        assert (take <= counts).all() and budget - 11 <= (take * sizes).sum() <= budget
        assert budget not in sums or budget < 20 or budget - (take * sizes).sum() <= 5


@pytest.mark.parametrize("factor", [1, 1000])
def test_length_fit_with_one_long_document(factor):
    sizes, counts = np.array([100, 20_000]) * factor, np.array([100, 1])
    assert mixing.fit_lengths(sizes, counts, 22_000 * factor).tolist() == [20, 1]


def test_toxicity_on_held_out_documents(spark):
    texts, labels = list(ODD), []
    for i in range(600):
        bad = i % 5 == 0
        words = prose(60, i).split()
        if bad:
            words[10:10] = random.Random(i).sample(["zorkhead", "blargface", "snurfling", "grobnik"], 2)
        labels.append((len(texts), int(bad)))
        texts.append(" ".join(words))
    known = spark.createDataFrame([*labels, (9, None), (99999, 1)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(table(spark, texts), known, learn=~toxicity.held_out(4, 2))
    got = {r.doc_id: r for r in rows.withColumn("held_out", toxicity.held_out(4, 2)).collect()}
    held = [(t, got[d].predicted) for d, t in labels if got[d].held_out]
    assert sum(t == p for t, p in held) >= 0.98 * len(held) > 100
    assert len(got) == len(texts) and got[0].predicted == got[1].predicted == 0
    untaught = toxicity.toxicity_scores(table(spark, texts), known.limit(0)).agg(F.max("score")).first()[0]
    assert untaught < 0.3


def test_personal_data_and_sanitised_text(spark):
    mail, card = "jo.doe+x@mail.example.org", "4111 1111 1111 1111"
    texts = ODD + [f"{prose(30, i)} Quendolina writes {mail} from {prose(30, i + 50)}" for i in range(4)]
    texts += [f"é {card}, 4111111111111112; 10.0.0.256 and 10.0.0.25 +49 (30) 1234-5678 a@b.cd_x@y.zz", "9" * 50_000]
    docs = table(spark, texts)
    found = disclosure.personal_data(docs)
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in found.collect()}
    at = texts[12].index
    assert got[12] == [("email", at("a@b"), at("_x@y")), ("email", at("_x@y"), len(texts[12])),
                       ("ip", at("10.0.0.25 "), at("10.0.0.25 ") + 9), ("card", 2, 21), ("phone", at("+49"), at(" a@b"))]
    assert got[0] == got[1] == got[13] == [] and len(got) == len(texts)
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs, found).collect()}
    assert all(mail not in clean[i] and "[EMAIL]" in clean[i] and "Quendolina" not in clean[i] for i in range(8, 12))
    assert clean[5] == texts[5] and clean[0] is None


def test_disclosing_terms_are_found_wherever_they_stand(spark):
    # Made-up names and addresses.
    beside = [f"Quendolina: jo@mail.example {prose(30, i)} QUENDOLINA {prose(40, i + 9)} quendolina" for i in range(3)]
    texts = [*beside, f"{prose(40, 20)} asked Quendolina, not Quendolinas.", prose(9000, 21), None, ""]
    docs = table(spark, texts)
    found = disclosure.personal_data(docs, disclosure=0.6)
    got = {r.doc_id: [texts[r.doc_id][f.start:f.end] for f in r.findings if f.kind == "term"] for r in found.collect()}
    for i in range(3):
        assert [t for t in got[i] if t.lower() == "quendolina"] == ["Quendolina", "QUENDOLINA", "quendolina"]
    assert got[3] == ["Quendolina"] and got[5] == got[6] == []
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs, found).collect()}
    assert clean[3] == texts[3].replace("Quendolina,", "[TERM],")


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 12))
    vectors[700:900] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] + [1.0] * 11), (5003, [None] + [1.0] * 11)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]

    def recall(factor: float) -> float:
        found: dict[int, list] = {}
        for r in sorted(nearest.nearest_neighbours(df, F.col("vec_id") % 50 == 0, factor=factor).collect()):
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        same = []
        for q, got in found.items():
            cosine = unit @ unit[q]
            cosine[q] = -2
            want = np.lexsort((np.arange(1500), -cosine.round(12)))[:5]
            assert [r for r, _, _ in got] == [1, 2, 3, 4, 5]
            same += [v == w for (_, v, _), w in zip(got, want)]
        assert len(found) == 30
        return float(np.mean(same))

    assert recall(1.0) == 1.0 and recall(0.8) >= 0.9


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    mine = spark.createDataFrame([(10**6 + i, t, None, "a", 0) for i, t in enumerate([None, "", "12 !?"])], SCHEMA)
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    got = {r.doc_id: r for r in language.identify_languages(docs.unionByName(mine), learn=~held).collect()}
    truth = docs.filter(held & F.col("lang").isNotNull()).collect()
    assert np.mean([got[r.doc_id].lang_pred == r.lang for r in truth]) >= 0.97
    assert all(got[10**6 + i].lang_pred == "und" for i in range(3))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_line_dedup_keeps_the_earliest(spark):
    base = prose(12, 77).split()
    line = " ".join(base)
    changed, shorter = " ".join(base[:4] + ["other"] + base[5:]), " ".join(base[:-1])
    two = " ".join(["x", "y"] + base[2:])
    texts = [None, "", f"{line}\n\nshort line", f"{changed}\nshort line\nshort lines", f"{two}\n{shorter}\n{line}"]
    docs = table(spark, texts)
    repeated = line_dedup.repeated_lines(docs)
    got = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in repeated.collect()}
    assert got == {(3, 0): (2, 0), (3, 1): (2, 2), (3, 2): (2, 2), (4, 1): (2, 0), (4, 2): (2, 0)}
    kept = {r.doc_id: r.text for r in line_dedup.without_lines(docs, repeated).collect()}
    assert kept == {0: None, 1: "", 2: texts[2], 3: "", 4: two}


def one_edit(a: list[str], b: list[str]) -> bool:
    """Whether deleting, adding or changing one unit makes two sequences equal."""
    if len(a) > len(b):
        a, b = b, a
    differs = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[differs + (len(a) == len(b)):] == b[differs + 1:]


def test_line_dedup_equals_all_pairs(spark):
    rng = random.Random(3)
    seeds = ["ab ba aab", "abababab", "a b a b a b a b", "b a b a b a b a b", "aaaa", "aaab", "x" * 5000, "éüéüéüéü"]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(3):
            line = list(rng.choice(seeds))
            if rng.random() < 0.8:
                line[rng.randrange(len(line))] = rng.choice(["", "a", "b ", "ab"])
            lines.append("".join(line))
        texts.append("\n".join(lines))
    lines = [((d, k), line) for d, t in enumerate(texts) for k, line in enumerate(t.split("\n")) if line.strip()]

    def repeats(a: str, b: str) -> bool:
        if a == b:
            return True
        long = [len(x.split()) >= 8 for x in (a, b)]
        units = [x.split() if all(long) else list(" ".join(x.split())) for x in (a, b)]
        return long[0] == long[1] and min(map(len, units)) >= 8 and (units[0] == units[1] or one_edit(*units))

    expected = {place for n, (place, line) in enumerate(lines) if any(repeats(line, other) for _, other in lines[:n])}
    text_of = dict(lines)
    found = line_dedup.repeated_lines(table(spark, texts)).collect()
    assert {(r.doc_id, r.line) for r in found} == expected and len(found) == len(expected)
    assert all((r.kept_doc_id, r.kept_line) < (r.doc_id, r.line) for r in found)
    assert len({text_of[p] for p in expected}) > 20


def test_line_dedup_of_an_empty_table(spark):
    assert line_dedup.repeated_lines(table(spark, [])).count() == 0


def test_token_totals_equal_a_recount(spark, scratch):
    store, path = SnapshotStore(spark, scratch), tokens.vocabulary_path()
    encoding = tokens.encoding_of(tokens.read_vocabulary(path))
    first = ODD + [prose(20, i) for i in range(20)]
    second = [*first[:10], "changed", *first[11:25]]
    for batch, texts in (("1", first), ("2", second), ("2", first), ("3", second)):
        token_totals.commit_snapshot(store, table(spark, texts), batch, path, "v1")
    row, = token_totals.token_totals(store).collect()
    assert (row.n_docs, row.n_tokens) == (25, sum(len(encoding.encode_ordinary(t or "")) for t in second))
    token_totals.commit_snapshot(store, table(spark, second).limit(0), "4", path, "v1")
    assert token_totals.token_totals(store).count() == 0


def test_token_totals_of_two_tokenizers_and_an_unchanged_batch(spark, scratch):
    store, path = SnapshotStore(spark, scratch), tokens.vocabulary_path()
    first, second = table(spark, ["one", "two"]), table(spark, ["one", "two", "three"])
    for batch, docs in (("1", first), ("2", first), ("3", second), ("2", first)):
        for tokenizer in ("v1", "v2"):
            token_totals.commit_snapshot(store, docs, batch, path, tokenizer)
    assert {r.tokenizer: r.n_docs for r in token_totals.token_totals(store).collect()} == {"v1": 3, "v2": 3}


def test_token_totals_after_a_stop_between_two_commits(spark, scratch, monkeypatch):
    store, path = SnapshotStore(spark, scratch), tokens.vocabulary_path()
    documents = table(spark, ["one", "two", "three", "four"])
    with monkeypatch.context() as patch:
        patch.setattr(token_totals, "_add_totals", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            token_totals.commit_snapshot(store, documents.filter("doc_id < 3"), "1", path, "v")
    token_totals.commit_snapshot(store, documents, "2", path, "v")
    assert [r.n_docs for r in token_totals.token_totals(store).collect()] == [4]


def test_texts_without_a_letter_have_no_language(spark):
    texts = [prose(60, i) for i in range(8)] + ["\u00bd \u00b2 \u2460 12 !", "\u0661"]
    docs = table(spark, texts, lang=["en", "de"] * 5)
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).collect()}
    assert got[8] == got[9] == "und" != got[0]


def test_pipeline_keeps_clean_documents_once(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, function in corpus_pipeline.STAGES[:4]:
        before, docs = docs, corpus_pipeline.stage(function(spark, docs, folder), "test-stage")
        assert docs.columns == columns and 0 < docs.count() <= 2 * before.count(), name
    assert corpus_pipeline.STAGES[4][1](spark, docs, folder).count() > 0


def test_pipeline_stages_with_repeated_and_missing_ids(spark):
    docs = table(spark, [prose(40, i) for i in range(6)]).drop("n", "slot")
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 3, 1).when(F.col("doc_id") < 5, None).otherwise(7))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 7]
    # The mix takes 1.5 times the words, so each of the six rows comes once or twice.
    mixed = [r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    clashing = docs.withColumnsRenamed({"n_chars": "copies", "lang": "key"})
    assert corpus_pipeline.mix_sources(spark, clashing, "").columns == clashing.columns
    assert len(mixed) == 9 and {mixed.count(t) for t in mixed} == {1, 2} and len(set(mixed)) == 6


def test_pipeline_judges_documents_without_an_id_by_their_text(spark, tmp_path):
    quoted, copied, clean = prose(40, 1), prose(60, 2), prose(60, 3)
    docs = table(spark, [f"{prose(9, 4)} {quoted}", copied, clean, copied, copied]).withColumn(
        "doc_id", F.when(F.col("doc_id") == 1, F.col("doc_id")))
    spark.createDataFrame([("q", quoted)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([copied, clean, copied, copied])
    kept = corpus_pipeline.keep_one_of_each_group(spark, kept, str(tmp_path))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, copied), (None, clean)} and kept.count() == 2
    assert kept.columns == docs.columns


def test_digest_of_no_findings(spark):
    row = disclosure.personal_data_report(spark, data_dir("sf0.001")).filter("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()

"""Ranked search, periodic runs and toxicity, against plain Python. All texts are made up for the test."""

import collections
import math
import random
import re

import pytest

from armwise.llm import periodic_runs, quality_rules, ranked_search, toxicity

SCHEMA = "doc_id long, text string, score string, rank int, length int"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_matches(docs, queries, k):
    held = [(i, collections.Counter(terms(t))) for i, t, *_ in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    holding = collections.Counter(t for _, c in held for t in c)
    wanted = collections.defaultdict(set)
    for i, text in queries:
        wanted[i].update(terms(text))
    out = []
    for query, own in wanted.items():
        scores = []
        for i, c in held:
            slow = 100 - 90 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * slow)) for t in own if c[t]), i is None, i or 0, i))
        best = [x for x in sorted(scores) if x[0] < 0][:k]
        out += [(query, rank, x[3], -x[0]) for rank, x in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("chunk", [1 << 16, 7])
def test_search_finds_the_best_documents_of_every_query(spark, monkeypatch, chunk):
    monkeypatch.setattr(ranked_search, "CHUNK", chunk)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)
    source = random.Random(3)
    words = [a + b for a in ("Ka", "lo-", "mü", "r3") for b in ("x", "Yz", "ß", "9", "!", "tu")] + ["the"] * 9
    docs = [(i, " ".join(source.choice(words) for _ in range(source.choice([1, 4, 30, 200])))) for i in range(150)]
    docs += [(200 + i, docs[i % 3][1]) for i in range(20)]
    docs += [(None, docs[0][1]), (None, "ka"), (5, "ka lo"), (300, None), (301, ""), (302, "?! --"), (303, "ka " * 5000)]
    queries = [(i, " ".join(source.choice(words) for _ in range(source.choice([1, 5, 20])))) for i in range(12)]
    many = [(f"w{i}") for i in range(150)]
    docs += [(400 + i, " ".join(source.sample(many, 40))) for i in range(30)]
    queries += [(20, " ".join(many)), (None, "ka the"), (None, "lo"), (3, "müx"), (21, None), (22, "nowhere"), (23, "--")]
    table = spark.createDataFrame([(*d, "clash", 1, 2) for d in docs], SCHEMA).repartition(3)
    items = spark.createDataFrame([(*q, 7) for q in queries], "item_id int, text string, id int")
    got = [tuple(r) for r in ranked_search.search(table, items, k=5).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(expected_matches(docs, queries, 5), key=key)
    assert ranked_search.search(table.limit(0), items).count() == ranked_search.search(table, items.limit(0)).count() == 0


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic_texts():
    source = random.Random(9)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", " ".join("ab" * 4), " ".join("ab" * 3)]
    for period in [*range(1, 40), 63, 64, 65, 127, 128, 129, 300]:
        root = [source.choice("abcdefg") for _ in range(period)]
        length = int(period * source.choice([3.9, 4, 4.3, 9])) + 1
        noise = [source.choice("abc") for _ in range(source.randrange(30))]
        texts.append("\t ".join(noise + [root[i % period] for i in range(length)] + noise[::-1]) + "\n")
    for _ in range(60):  # few different words, so runs abound and touch
        texts.append(" ".join(source.choice("ab") for _ in range(source.choice([20, 90, 400]))))
    small, large = "a", "ab"
    for _ in range(12):
        small, large = large, large + small
    nested = ["x y", "x y", "x y", "x y z"] * 5
    return [*texts, " ".join(large), " ".join(nested), " ".join(["word"] * 9000), " ".join(["one", "two", "three"] * 2000)]


@pytest.mark.parametrize("levels", [12, 2])
def test_every_run_is_found_and_collapsed(spark, monkeypatch, levels):
    monkeypatch.setattr(periodic_runs, "LEVELS", levels)
    texts = periodic_texts()
    rows = [(i if i % 7 else None, t, str(i), 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = periodic_runs.repeated_stretches(docs.withColumn("doc_id", docs["score"].cast("long")))
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs, i
        dropped = {at for s, n, p in runs for at in range(s + p, s + n)}
        assert got[i]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in dropped)
    assert periodic_runs.run_report(docs).count() == len(texts)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_the_strongest_run_is_chosen_exactly(spark):
    docs = spark.createDataFrame([(1, " ".join(["a"] * 6 + ["b", "c"] * 8 + ["d"] * 8), "", 0, 0), (2, "a b", "", 0, 0)],
                                 SCHEMA)
    first, second = sorted(periodic_runs.run_report(docs).collect())
    assert tuple(first)[1:6] == (3, 6, 16, 2, 8000)
    assert tuple(second)[1:6] == (0, None, None, None, None)


def toxic_corpus():
    source = random.Random(1)
    plain = [a + b for a in ("ka", "lo", "mi", "re", "su") for b in ("ra", "to", "ne", "pa", "nu", "ti")]
    rude = ["grobian", "snotling", "wretchel"]
    docs, labels = [], []
    for i in range(900):
        words = [source.choice(plain) for _ in range(source.choice([20, 60, 150]))]
        toxic = i % 5 == 0
        if toxic:
            for at in source.sample(range(len(words)), 5):
                words[at] = source.choice(rude) + source.choice(["", "s", "ish"])
        docs.append((i, " ".join(words), "clash", 1, 2))
        labels.append((i, int(toxic)))
    return docs, labels


def test_toxicity_carries_over_to_unseen_texts(spark):
    docs, labels = toxic_corpus()
    table = spark.createDataFrame([*docs, (None, None, "", 0, 0), (2000, "", "", 0, 0), (2001, "x " * 30000, "", 0, 0)], SCHEMA)
    known = spark.createDataFrame([*labels[:600], (None, 1), (0, 0), (7, None), (2000, 3)], "doc_id long, toxic int")
    model = toxicity.train(table, known)
    assert model.trees is not None and model.calibration is not None
    got = [(r["doc_id"], r["score"]) for r in model.score(table).collect()]
    assert len(got) == len(docs) + 3 and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    wrong = [i for i, toxic in labels[600:] if (scores[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 3
    assert scores[2000] == scores[None] < 0.5


def test_toxicity_without_both_kinds_of_labels(spark):
    table = spark.createDataFrame([(1, "one", "", 0, 0), (2, None, "", 0, 0)], SCHEMA)
    for labels, score in (([], 0.5), ([(1, 0), (2, 0)], 0.0)):
        model = toxicity.train(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r["score"] for r in model.score(table).collect()] == [score, score]
    assert toxicity.train(table.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).score(table.limit(0)).count() == 0


def test_quality_rules_work_with_a_single_good_label(spark):
    source = random.Random(2)
    docs = spark.createDataFrame([(i, " ".join(source.choice(["one", "two", "three", "four", "five"]) + str(source.randrange(9))
                                                for _ in range(80)), "", 0, 0) for i in range(12)], SCHEMA)
    docs = docs.selectExpr("doc_id", "text", "'en' AS lang")
    labels = spark.createDataFrame([(3, 1), (4, 0)], "doc_id long, quality int")
    rows = quality_rules.judge(docs, labels).collect()
    assert len(rows) == 12 and all(0 < r["perplexity"] < math.inf for r in rows)

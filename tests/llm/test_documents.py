"""Operators on documents, against plain Python over small tables with odd rows. All texts are made up for the test."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from armwise.llm import (
    decontamination, line_dedup, lm_scoring, near_duplicates, quality_classifier, quality_rules, sharding, token_packing,
)
from armwise.llm.kneser_ney import word_symbols
from armwise.llm.text_arrays import text_blocks

WORDS = [a + b for a in ("ka", "lo", "mi", "Re", "sü") for b in ("", "ra", "to", "ne", "x1", "pa.", "nu,")]
SCHEMA = "doc_id long, text string, lang string, row int, score string, length int"


def sentence(source: random.Random, n: int) -> str:
    return " ".join(source.choice(WORDS) for _ in range(n))


def odd_documents() -> list[tuple]:
    source = random.Random(5)
    shared = sentence(source, 14)
    base = sentence(source, 120).split()
    texts = [sentence(source, source.choice([3, 30, 80, 200])) for _ in range(30)]
    texts += [f"{sentence(source, 20)}\n  {re.sub('[a-z]', lambda m: m[0].upper(), shared) if i % 2 else shared}\t\n{sentence(source, 9)}" for i in range(7)]
    for i in range(8):  # near copies, from similar to hardly so
        copy = list(base)
        for at in source.sample(range(len(copy)), i):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\n ", "one", "one", "one two", "a   b\n  c", base[0], " ".join(base), "   x", "x\n",
              sentence(source, 9000), "same words " * 40]
    return [(i, t, source.choice(["en", "de", None]), 1, "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def by_id(table):
    return {r["doc_id"]: r for r in table.collect()}


def test_model_probabilities_sum_to_one_and_known_text_scores_higher(spark, docs, rows, empty):
    model = lm_scoring.fit_words(docs)
    got = by_id(lm_scoring.score_texts(docs, model))
    count = collections.Counter(w for r in rows for w in words(fold(r[1])))
    assert model.tokens == sum(count.values()) + len(rows)
    assert all(got[r[0]]["n_tokens"] == got[r[0]]["n_known"] == len(words(r[1])) + 1 for r in rows)
    codes = np.array([*_codes([*count, "never-seen-before"]), 0], np.uint64)
    for context in _codes(["lora", "never-seen-before"]):
        total = (10 ** model.ngrams.log10((np.uint64(context) << np.uint64(32)) | codes)).sum()
        assert total == pytest.approx(1, abs=1e-6)
    assert lm_scoring.score_texts(docs, lm_scoring.fit_words(empty)).where("score is null or n_known > 0").count() == 0
    assert lm_scoring.score_texts(empty, model).count() == 0


def _codes(texts):
    return [int(c) for _, block in text_blocks(pa.array(texts)) for c in word_symbols(block)[0]]


def test_rule_counts_equal_plain_ones(docs, rows, empty):
    got = by_id(quality_rules.judge(docs))
    for i, text, *_ in rows:
        own = words(text)
        times = collections.Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k in range(len(own) - 2) if times[tuple(own[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated)), text
        assert not (r["kept"] and r["base_failed"])
    assert quality_rules.judge(empty).count() == 0


def test_perplexity_bands_reject_noise_however_common(spark):
    # Made-up noise: signs after every word, or capitals with exclamation marks.
    source = random.Random(5)
    noise = (lambda t: t.replace(" ", "&&& "), lambda t: t.upper().replace(" ", "!! "))
    rows = [(i, noise[i // 3 % 2](sentence(source, 90)) if i % 3 == 0 else sentence(source, 90), "en", int(i % 3 > 0))
            for i in range(600)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows[:300]], "doc_id long, quality int")
    got = by_id(quality_rules.judge(docs, labels))
    passed = [r for r in rows if not got[r[0]]["base_failed"]]
    assert {r[3] for r in passed[len(passed) // 2:]} == {0, 1}
    assert all(got[r[0]]["kept"] == bool(r[3]) for r in passed)


def test_bands_part_good_rows_from_bad_ones():
    step, good, bad = np.array([900, 600, 650, 700, 300]), np.array([0, 5, 0, 7, 0]), np.array([4, 0, 1, 0, 2])
    assert quality_rules.best_band(step, good, bad) == (0.45, 0.8)


def test_classifier_carries_over_to_unseen_documents(spark, empty):
    source = random.Random(3)
    rows = [(i, sentence(source, 60) if i % 2 else " | ".join(sentence(source, 60).split()), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id < 200").union(
        spark.createDataFrame([(None, 1), (3, None), (5, 7)], "doc_id long, quality int"))
    weights = quality_classifier.train(table, labels)
    got = by_id(quality_classifier.score(table, weights))
    assert sum((got[i]["score"] >= 0.5) == bool(q) for i, _, q in rows if i >= 200) >= 98
    assert quality_classifier.keep(table, weights).columns == table.columns
    none = quality_classifier.train(table, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score(table, none).collect()} == {0.5}
    assert quality_classifier.score(empty, weights).count() == 0


def test_packing_keeps_every_token_once(docs, rows, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    packed = token_packing.pack(token_packing.token_pieces(docs, ranks), ["doc_id", "piece"]).cache()
    pieces = collections.defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        pieces[r["doc_id"]].append(r)
    for i, text, *_ in rows:
        ids = b"".join(x.to_bytes(4, "little") for x in [*plain.encode(text or "", add_special_tokens=False).ids, 0])
        assert b"".join(bytes(r["ids"]) for r in pieces[i]) == ids
        assert all(r["length"] == 2048 for r in pieces[i][1:])
    whole = token_packing.sequences(packed).collect()
    assert all(len(r["ids"]) == 4 * r["length"] <= 4 * 2048 for r in whole)
    assert len(whole) <= -(-sum(r["length"] for r in whole) // 2048) + 1
    assert token_packing.pack_table(empty, ranks).count() == 0


def test_plans_reach_the_fewest_sequences_where_best_fit_does_not():
    def fewest(items, room):
        if not items:
            return 0
        best = len(items)
        first, rest = items[0], items[1:]
        for mask in range(1 << len(rest)):
            chosen = [x for k, x in enumerate(rest) if mask >> k & 1]
            if first + sum(chosen) <= room:
                best = min(best, 1 + fewest([x for k, x in enumerate(rest) if not mask >> k & 1], room))
        return best

    source = random.Random(1)
    for _ in range(25):
        items = [source.randint(2, 9) for _ in range(7)]
        plan = token_packing.plan_sequences(collections.Counter(items), 12)
        assert sorted(x for filling, times in plan for x in filling * times) == sorted(items)
        assert all(sum(filling) <= 12 for filling, _ in plan)
        assert sum(times for _, times in plan) == fewest(sorted(items, reverse=True), 12)


def test_plans_hold_thousands_of_tiny_pieces():
    counts = {1: 9_000, 2: 700, 3: 1, 1_500: 2, 2_048: 1}
    plan = token_packing.plan_sequences(counts)
    placed = collections.Counter()
    for filling, times in plan:
        assert sum(filling) <= 2_048
        placed.update({length: times * n for length, n in collections.Counter(filling).items()})
    assert placed == counts
    assert sum(times for _, times in plan) == -(-sum(length * n for length, n in counts.items()) // 2_048)


def test_shards_are_even_and_their_places_gapless(docs, rows, empty, tmp_path):
    got = sharding.assign(docs.where("length(text) < 3000 or text is null"), f"{tmp_path}/map", shards=4).collect()
    sizes = collections.Counter()
    places = collections.defaultdict(list)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 8, zlib.crc32(texts[r["doc_id"]]))
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["place"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    version, shard = sharding.load_map(docs.sparkSession, f"{tmp_path}/map")
    assert version == 2 and all(shard[r["virtual_slot"]] == r["shard"] for r in got)
    assert sharding.assign(empty, f"{tmp_path}/none").count() == 0


def test_shared_lines_stay_in_one_document(docs, rows, empty):
    def key(line):
        return fold(line.strip(" \t\n\x0b\f\r"))

    holders = collections.defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got = by_id(line_dedup.remove_shared_lines(docs))
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r["n_dropped"] for r in got.values()) == 6
    assert line_dedup.remove_shared_lines(empty).count() == 0


def test_similar_documents_share_a_component(docs, rows, empty):
    sets, parent = {}, {}
    for i, text, *_ in rows:
        own = words(fold(text))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
        parent[i] = i

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = by_id(near_duplicates.similar_groups(docs))
    assert {i: (got[i]["n_shingles"], got[i]["component_id"]) for i in sets} == {i: (len(sets[i]), root(i)) for i in sets}
    assert near_duplicates.similar_groups(empty).count() == 0


def test_every_similar_pair_shares_a_signature():
    source = np.random.default_rng(2)
    for size in (5, 9, 20, 37, 90, 160, 400):
        for _ in range(30):
            first = np.unique(source.integers(0, 1 << 63, size, dtype=np.uint64))
            swaps = int(len(first) / 9)  # the most that leaves 80 in 100
            second = np.unique(np.concatenate([first[swaps:], source.integers(0, 1 << 63, swaps, dtype=np.uint64)]))
            common = first[source.random(len(first)) < source.choice([0, 0.5, 1])]
            row = np.repeat([0, 1], [len(first), len(second)])
            owner, signature = near_duplicates.sign(row, np.concatenate([first, second]), 2, common)
            shared = len(np.intersect1d(first, second)) / len(np.union1d(first, second))
            assert shared < 0.8 or set(signature[owner == 0]) & set(signature[owner == 1]) or swaps == 0


def test_benchmark_passages_are_found(spark, docs, rows, empty):
    texts = {r[0]: words(r[1]) for r in rows}
    items = [(1, " ".join(texts[5][2:30])), (2, " ".join(texts[37])), (3, "one two"), (4, None), (5, "--"), (10, "nowhere to be found")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    table = {}
    for item, text in items:
        own = split.findall(fold(text))
        n = min(13, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            table.setdefault(tuple(own[k:k + n]), set()).add(str(item))
    got = by_id(decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text, *_ in rows:
        own, hit, found = split.findall(fold(text)), set(), set()
        for n in {len(k) for k in table}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in table:
                    found |= table[tuple(own[k:k + n])]
                    hit |= set(range(k, k + n))
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(own), len(hit), sorted(found)), text
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert decontamination.contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert decontamination.contamination(docs, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0

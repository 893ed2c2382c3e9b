"""Every stage of the corpus pipeline on small tables with odd rows. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from armwise.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("", "ra", "to", "ne", "vi", "pas", "num")]


def prose(source: random.Random, n: int) -> str:
    return " ".join(source.choice(WORDS) for _ in range(n))


def junk(source: random.Random, n: int) -> str:
    return " ".join(f"{source.choice('xqz')}{source.randint(0, 9)}$$" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def texts(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def root(spark):
    """Folder of tables: prose is labelled good and junk bad, and the benchmark holds one passage."""
    source, folder = random.Random(8), scratch_path(spark, "pipeline-test")
    rows = [(i, junk(source, 80) if i % 3 == 0 else prose(source, 80)) for i in range(150)]
    docs = table(spark, [*rows, (None, prose(source, 60)), (None, None), (7, prose(source, 60)), (200, "")])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(random.Random(9), 30)), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_quality_stage_removes_junk_only(spark, root):
    source = random.Random(10)
    good, bad = [(i, prose(source, 70)) for i in (1, 1, None)], [(i, junk(source, 70)) for i in (1, None, 4)]
    assert texts(corpus_pipeline.keep_good_quality(spark, table(spark, good + bad), root)) == sorted(good, key=str)


def test_line_stage_keeps_every_document(spark, root):
    source = random.Random(11)
    shared = prose(source, 15)
    rows = [(i, f"{prose(source, 5)}\n{shared}") for i in range(6)]
    got = corpus_pipeline.drop_shared_lines(spark, table(spark, rows), root)
    assert texts(got) == [(i, t if i == 5 else t.split("\n")[0]) for i, t in rows]
    assert all(r["n_chars"] == len(r["text"]) for r in got.collect())


def test_duplicate_stage_keeps_one_row_of_each_group(spark, root):
    source = random.Random(12)
    first, second, third, fourth = (prose(source, 90) for _ in range(4))
    kept = [(2, first), (None, second), (5, third), (3, fourth), (None, None), (None, None), (8, ""), (8, "")]
    copies = [(9, first + " more"), (None, first), (None, second), (None, second + " more"), (5, third), (5, third), (5, first)]
    assert texts(corpus_pipeline.keep_one_of_similar(spark, table(spark, kept + copies), root)) in (
        sorted(kept, key=str), sorted([(None, second + " more"), *(k for k in kept if k[1] != second)], key=str))


def test_contamination_stage_judges_rows_not_ids(spark, root):
    source = random.Random(13)
    passage = prose(random.Random(9), 30)
    clean = [(1, prose(source, 50)), (None, prose(source, 50)), (2, None), (None, "")]
    assert texts(corpus_pipeline.drop_contaminated(
        spark, table(spark, [*clean, (1, f"{passage} ends"), (None, f"so {passage}")]), root)) == sorted(clean, key=str)


def test_all_stages_pack_what_is_left(spark, root):
    pieces = corpus_pipeline.run(spark, root).collect()
    good = {i for i in range(150) if i % 3}
    assert good | {None} <= {r["doc_id"] for r in pieces} <= good | {None, 200}
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_an_empty_table_stays_empty(spark, root):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [(1, "x")]).where("false"), root).count() == 0, name

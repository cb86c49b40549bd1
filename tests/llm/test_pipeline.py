import random

import pytest

import corpus_pipeline

draw = random.Random(12)
SHARED = "a line that several of these documents have in common"
ITEM = " ".join(f"question{i}" for i in range(30))


def prose(size=80):
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    long = prose(200)
    rows = {0: long, 1: long, 2: long + " end", 3: f"{prose()}\n{SHARED}", 4: f"{prose()}\n{SHARED}", 5: f"{prose()}\n{SHARED}",
            6: f"{prose()} {ITEM} {prose()}", 7: "too short", 8: None, 9: prose(5000), 10: "same words " * 50}
    spark.createDataFrame([(i, t, "en", f"host{i % 2}", 0, "x") for i, t in rows.items()] + [(9, rows[9], "en", "host1", 0, "x")],
                          "doc_id long, text string, lang string, source string, n_chars long, line string"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_stages_take_out_what_they_should(spark, tables, tmp_path):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = [0, 1, 2, 3, 4, 5, 6, 9, 9]
    assert left == [clean, clean, [0, 3, 4, 5, 6, 9], [0, 3, 4, 5, 9]]
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert [SHARED in texts[i][0] for i in (3, 4, 5)] == [False, False, True]
    assert texts[9] == (rows[9], len(rows[9])) and texts[3] == (rows[3].split("\n")[0], len(rows[3].split("\n")[0]))


def test_run_packs_the_rest(spark, tables, tokenizer_dir):
    out = corpus_pipeline.run(spark, tables[0]).groupBy("doc_id").sum("length").collect()
    assert sorted(r.doc_id for r in out) == [0, 3, 4, 5, 9]


def test_no_documents(spark, tables, tokenizer_dir):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0

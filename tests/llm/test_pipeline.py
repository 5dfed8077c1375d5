"""The corpus pipeline: each stage drops what it should and keeps clean documents."""

from __future__ import annotations

import random
import string
import tempfile

import corpus_pipeline

from llm_texts import edited, prose


def test_stages(spark):
    item = prose(70, 40)
    texts = {i: prose(i, 100) for i in range(20, 60)}
    texts |= {1: texts[20].replace(" ", "\n"), 2: edited(texts[21], [50]), 3: prose(80, 50) + " " + item, 4: None, 5: "123 456", 6: ""}
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, text, "xx", "s", len(text or "")) for i, text in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert docs.columns == columns
        left.append(set(texts) - {row.doc_id for row in docs.select("doc_id").collect()})
    # The first of two equal or similar documents stays.
    assert left == [{4, 5, 6}, {4, 5, 6, 20}, {4, 5, 6, 20, 21}, {3, 4, 5, 6, 20, 21}]
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.collect()} == set(texts) - left[-1]


def test_odd_tables(spark):
    item = prose(70, 40)
    # Documents without an id: clean ones, one without letters, one with a benchmark item, and two equal ones.
    texts = [prose(1, 60), prose(2, 60), "123", None, prose(3, 50) + " " + item, prose(4, 60), prose(4, 60).replace(" ", "\n")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = tempfile.mkdtemp(prefix="corpus-odd-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, empty = spark.createDataFrame([(None, text, None, "s", 1) for text in texts], schema), spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = stage(spark, docs, folder), stage(spark, empty, folder)
    left = [row.text for row in docs.collect()]
    assert len(left) == 3 and {text.replace("\n", " ") for text in left} == {texts[0], texts[1], texts[5]}
    assert corpus_pipeline.STAGES[-1][1](spark, empty, folder).count() == empty.count() == 0


def test_repeated_rows_leave_one(spark):
    twice, schema = prose(1, 40), "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, twice, "a"), (1, twice, "a"), (1, prose(2, 40), "a"), (2, twice, None), (3, prose(3, 40), "a")], schema)
    left = corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()
    assert sorted((row.doc_id, row.text) for row in left) == sorted([(1, twice), (1, prose(2, 40)), (3, prose(3, 40))])


def test_random_strings_go_and_prose_stays(spark):
    # Made-up strings of random letters and digits, as broken downloads leave them.
    rng = random.Random(5)
    noise = {i: "".join(rng.choices(string.ascii_letters + string.digits, k=900)) for i in range(1000, 1010)}
    clean = {i: prose(i, 60) for i in range(400)}
    docs = spark.createDataFrame([(i, text, "xx" if i < 1000 else None) for i, text in (clean | noise).items()],
                                 "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(clean)

"""The corpus pipeline on made-up documents with nulls, copies and a leaked benchmark item."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    item, copied = text(), text()
    texts = {1: copied, 2: copied, 3: text(), 4: f"{text()}\n{item}", 5: None, 6: "12 !", 7: text(), None: text()}
    rows = [(i, t, "xx" if i != 7 else None, None, len(t) if t else None) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The second copy loses its only line, and stays as the one empty document.
    assert set(got) == {None, 1, 2, 3, 7}
    assert got[2]["text"] == "" and got[2]["n_tokens"] == 0 and got[1]["text"] == copied and got[1]["n_tokens"] > 0


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_one_row_of_each_group_stays(spark):
    repeated, unnamed, single = "one two three four five", "six seven eight nine ten", "red green blue black white"
    rows = [(7, repeated)] * 3 + [(9, repeated)] + [(None, unnamed)] * 3 + [(4, unnamed), (None, single)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((r["text"], r["doc_id"]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect())
    assert got == [(repeated, 7), (single, None), (unnamed, None)]

import random

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]


def words(rnd, n):
    return " ".join(rnd.choices(WORDS, k=n))


def test_duplicate_stages_keep_any_columns(spark):
    rnd = random.Random(1)
    shared, copy = words(rnd, 60), words(rnd, 120)
    texts = [f"{words(rnd, 40)} {shared} {words(rnd, 40)}", f"{shared} {words(rnd, 30)}", copy, f"{copy} end", words(rnd, 20), None, ""]
    rows = [(i, t, 1, "mine", 2, "own", "x") for i, t in enumerate(texts)] + [(None, words(rnd, 9), 1, "mine", 2, "own", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept_text string, block int, row string, document string")

    single = corpus_pipeline.drop_near_copies(spark, docs, None)
    assert single.columns == docs.columns
    ids = {r.doc_id for r in single.collect()}
    assert len(ids & {2, 3}) == 1 and {0, 1, 4, None} <= ids

    cut = corpus_pipeline.drop_repeated_passages(spark, docs.where("doc_id < 2 or doc_id = 4"), None)
    assert cut.columns == docs.columns
    left = {r.doc_id: r for r in cut.collect()}
    assert left[4].text == texts[4] and shared not in left[0].text and shared not in left[1].text
    assert len(left[0].text.split()) == 80 and len(left[1].text.split()) == 30
    assert all(tuple(r[2:]) == (1, "mine", 2, "own", "x") for r in left.values())

from corpus_pipeline import different_documents


def test_only_near_duplicates_go_whatever_their_ids(spark):
    """The texts are made up: different ones without an id or under one id, and copies."""
    text = {c: " ".join(f"{c}{i}" for i in range(60)) for c in "abcdefg"}
    rows = [
        (7, text["a"], 1), (3, text["a"] + " more", 2), (None, text["a"], 3),
        (None, text["b"], 4), (None, text["c"], 5), (None, text["c"], 6),
        (9, text["d"], 7), (9, text["e"], 8), (9, text["e"], 9),
        (1, text["f"], 10), (2, text["g"], 11),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    kept = different_documents(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert got == sorted(
        [(3, text["a"] + " more"), (0, text["b"]), (0, text["c"]), (9, text["d"]), (9, text["e"]), (1, text["f"]), (2, text["g"])]
    )

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, row_key long"


def test_stages_on_a_small_table(spark, tmp_path):
    text = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    docs = [(i, text(i, 60 + i)) for i in range(40)]
    docs += [(100, text(1, 61).upper()), (101, text(2, 62) + " end"), (102, None), (103, ""), (104, "you grubblers"), (105, "you grubbler"), (3, text(3, 63)), (None, text(99, 70))]
    frame = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "clash", 1) for i, t in docs], SCHEMA)
    # Invented labels: one made-up word is toxic.
    labels = [(i, 1, int(i in (104, 105))) for i, _ in docs if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in STAGES:
        stage(spark, frame, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        result = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert result.columns == frame.columns
            assert {r.document for r in result.select("document").collect()} == {"clash"}
        kept[name], frame = sorted((r.doc_id or 0) for r in result.select("doc_id").collect()), result
    assert set(kept["toxicity"]) >= {0, *range(40), 100, 101, 102, 103}
    exact = kept["exact duplicates"]
    assert 100 in exact and 1 not in exact and exact.count(3) == 1 and {102, 103} & set(exact) == {103}
    assert 2 in kept["near duplicates"] and 101 not in kept["near duplicates"] and len(kept["near duplicates"]) == len(exact) - 1
    assert set(kept["source mix"]) <= set(kept["near duplicates"])
    assert {r.doc_id or 0 for r in frame.collect()} == set(kept["source mix"])

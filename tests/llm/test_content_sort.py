from tessella.llm.content_sort import find_equal_texts

SCHEMA = "doc_id long, text string, content string, salt int"


def test_groups_of_equal_texts(spark):
    rows = [(1, "Same Text"), (5, "same text"), (3, "SAME TEXT"), (4, "É"), (6, "é"), (7, None), (8, ""), (9, "x" * 50_000),
            (10, "X" * 50_000), (11, "x" * 49_999), (12, "twice"), (12, "twice"), (None, "twice"), (None, "no id")]
    got = find_equal_texts(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in got}
    assert groups == {(1, 5, 3), (3, 5, 3), (5, 5, 3), (4, 4, 1), (6, 6, 1), (7, 8, 2), (8, 8, 2), (9, 10, 2), (10, 10, 2),
                      (11, 11, 1), (12, 12, 3), (None, 12, 3), (None, None, 1)}
    kept = sorted((r.doc_id or 0) for r in got if r.kept)
    assert kept == [0, 4, 5, 6, 8, 10, 11, 12]  # one of each group, also of the repeated row


def test_many_copies_of_one_text(spark):
    df = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', cast(id as string)) as text")
    got = find_equal_texts(df)
    assert got.filter("kept").count() == 2001
    assert got.filter("keep_id = 2997 and group_size = 1000").count() == 1000


def test_empty_table(spark):
    assert find_equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0

import random
import time

import ahocorasick

from tessella.llm.toxicity import FEATURES, describe, score_toxicity


def corpus(spark, size=600):
    """Invented texts of nonsense words; a few made-up words mark the toxic ones."""
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abdeilmnorstu", k=draw.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(size):
        words = draw.choices(vocabulary, k=draw.randint(5, 120))
        toxic = int(i % 5 == 0)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["grubbler", "zwockig", "plimfex"]) + draw.choice(["", "s", "en", "!"])
        rows.append((i, " ".join(words), toxic, "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, features string")


def test_held_out_accuracy(spark):
    docs = corpus(spark).cache()
    known = docs.filter("doc_id % 3 <> 1").select("doc_id", "toxic")
    extra = spark.createDataFrame([(900, None, 0, ""), (901, "", 0, ""), (None, "you gr*bbler gru8bler", 0, "")], docs.schema)
    got = score_toxicity(docs.union(extra), known)
    rows = got.collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows) and got.columns == [*docs.columns, "score", "predicted"]
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 1]
    assert sum(r.predicted == r.toxic for r in held) >= 0.97 * len(held)


def test_labels_of_one_kind_or_none(spark):
    docs = corpus(spark, 20)
    assert {r.predicted for r in score_toxicity(docs, docs.select("doc_id", "toxic").limit(0)).collect()} == {0}
    toxic_only = docs.filter("toxic = 1").select("doc_id", "toxic")
    assert {r.score for r in score_toxicity(docs, toxic_only).collect()} == {1.0}


def test_each_token_is_read_once():
    lexicon = ahocorasick.Automaton()
    lexicon.add_word("grub", 4)
    lexicon.make_automaton()
    # A made-up word, plain and disguised, also behind a long token.
    found = dict(zip(FEATURES, describe("a1" * 60 + " gru8 gr*ub " + "x-" * 50 + "grub GRUB", lexicon)))
    assert (found["disguised_hits"], found["hits"]) == (1, 3)
    started = time.process_time()
    describe("a1" * 500_000, lexicon)
    describe("grub a1 " * 125_000, lexicon)
    assert time.process_time() - started < 20

"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word beginnings is learned from labelled texts. Each text is then
described by a few rates: lexicon hits, hits near a second-person word,
capitals, punctuation and disguised spelling. Boosted trees turn these into a
margin and isotonic regression turns the margin into a probability. The model
is fitted on a bounded sample; the scoring is one pass over any number of
documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.columns import settle
from tessella.sources.tables import read_table

#: Labelled texts that the model is fitted on, at most.
SAMPLE_TEXTS = 20_000
#: Evidence that a word beginning needs: twice the log-likelihood ratio against an even spread.
LEAST_EVIDENCE = 15.0
STEM_LENGTHS = (4, 5, 6, 8)
THRESHOLD = 0.7

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split())
#: Letters behind the digits and signs that disguise them; signs put between letters are dropped.
DISGUISES = str.maketrans("013457@$!|", "oieastasil", "*_.-")

WORD_LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[0-9@$!|*_.\-][^\W\d_]")
REST_OF_TOKEN = re.compile(r"\S*")
FEATURES = ["hits", "hit_rate", "hits_near_you", "disguised_hits", "disguised_rate", "capitals", "punctuation",
            "exclamations", "digits", "length"]

#: Class of each Latin-1 character: 1 capital, 2 other letter, 3 digit, 4 exclamation mark, 5 other sign, 0 space.
CHARACTER_CLASS = np.array([1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c == "!"
                            else 0 if c.isspace() else 5 for c in map(chr, range(256))], np.uint8)


def count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each word beginning occurs, per batch."""
    for batch in batches:
        seen = Counter()
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(WORD_LETTERS.findall(text.lower()))
            seen.update((w[:n], toxic) for w, n in {(w[:n], n) for w in words for n in STEM_LENGTHS if len(w) >= n})
        stems = sorted({stem for stem, _ in seen})
        if stems:
            yield pd.DataFrame({"stem": stems, "toxic": [seen[s, 1] for s in stems], "other": [seen[s, 0] for s in stems]})


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Word beginnings that mark the toxic texts of ``sample`` (``text``, ``toxic``); the sample bounds their number."""
    share = sample.agg(F.avg("toxic")).first()[0]
    seen = F.col("toxic") + F.col("other")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                    + F.col("other") * F.log(F.greatest("other", F.lit(0.5)) / (seen * (1 - share))))
    stems = sample.mapInPandas(count_stems, "stem string, toxic long, other long") \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")) \
        .filter((F.col("toxic") > 8 * F.col("other")) & (evidence >= LEAST_EVIDENCE))
    return [row.stem for row in stems.orderBy("stem").collect()]


def describe(text: str, lexicon: ahocorasick.Automaton | None) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    classes = np.bincount(CHARACTER_CLASS[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)], minlength=6)
    letters, signs = max(1, classes[1] + classes[2]), max(1, len(text))
    lower, words = text.lower(), text.count(" ") + text.count("\n") + 1

    def begins(string: str) -> set[int]:
        found = ((end - length + 1) for end, length in lexicon.iter(string)) if lexicon else ()
        return {at for at in found if at == 0 or not string[at - 1].isalpha()}

    hits = begins(lower)
    near = sum(not SECOND_PERSON.isdisjoint(WORD_LETTERS.findall(lower[max(0, at - 40):at + 40])) for at in hits)
    disguised, at = [], 0
    while match := DISGUISED.search(lower, at):
        # The token starts after the last space since the token before it, so no character is read twice.
        before = lower[at:match.start()]
        start = match.start() - (len(before.rsplit(None, 1)[-1]) if before and not before[-1].isspace() else 0)
        at = REST_OF_TOKEN.match(lower, match.start()).end()
        disguised.append(start not in hits and 0 in begins(lower[start:at].translate(DISGUISES)))
    hidden = sum(disguised)
    total = len(hits) + hidden
    return [total, 1000 * total / words, near, hidden, len(disguised) / words, classes[1] / letters,
            classes[5] / signs, classes[4] / signs, classes[3] / signs, float(np.log1p(words))]


def text_features(text: Column, stems: list[str]) -> Column:
    """An array of the ``FEATURES`` of each text; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = ahocorasick.Automaton()
        for stem in stems:
            lexicon.add_word(stem, len(stem))
        lexicon.make_automaton()
        for texts in batches:
            yield pd.Series([describe(t, lexicon if stems else None) for t in texts], dtype=object)

    return features(F.coalesce(text, F.lit("")))


def labelled_sample(documents: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``text, toxic`` of up to ``texts`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; rows with other values are left out).
    """
    chosen = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``documents``.

    The model is learned from ``labels``; texts alone decide a score. A null text
    counts as empty, a text of any length is read once, and an empty table gives
    an empty result. If the
    labels lack toxic or other texts there is nothing to tell apart, and every
    text gets their share of toxic ones, 0 without labels.
    """
    sample = settle(labelled_sample(documents, labels))
    seen, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, seen):
        scored = documents.withColumn("score", F.lit(float(bool(toxic))))
    else:
        stems = learn_lexicon(sample)
        described = settle(sample.select("toxic", array_to_vector(text_features(F.col("text"), stems)).alias("features")).coalesce(4))
        trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(described)
        margin = vector_to_array("rawPrediction")[1]
        curve = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score") \
            .fit(trees.transform(described).select("toxic", margin.alias("margin")))
        kept = documents.select(F.struct("*").alias("row"), array_to_vector(text_features(F.col("text"), stems)).alias("features"))
        scored = curve.transform(trees.transform(kept).select("row", margin.alias("margin"))).select("row.*", "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored labels without those held out."""
    return read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, known_labels(spark, data_dir)) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

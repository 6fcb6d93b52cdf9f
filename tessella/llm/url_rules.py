"""URL filtering by a sorted sweep over nested prefix rules.

A rule names a host, with all its subdomains, and the start of a path. With
the labels of the host reversed, such a rule is an interval of sorted keys.
Keys and rules are dealt into ranges by sampled splitters; in each range a
sweep in key order keeps the stack of rules that are open, one window column
for each depth at which rules nest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.columns import UPPER, settle, shuffle_width
from tessella.sources.tables import read_table

#: Rules of the stored page filter: verdict, host and start of the path.
PAGE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Keys that are drawn for each range to choose the splitters.
SAMPLE_PER_RANGE = 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, UPPER.lower()), F.regexp_extract(url, parts, 2)


def sort_key(labels: Column, path: Column) -> Column:
    """Reversed host labels, then the path, as bytes. The zero byte ends the host, so a key names one host exactly."""
    return F.concat(F.array_join(F.reverse(labels), ".").cast("binary"), F.lit(b"\0"), path.cast("binary"))


def range_number(key: Column, splitters: list[bytes]) -> Column:
    """The number of splitters up to ``key``, found by bisection."""
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    known = F.array(*map(F.lit, splitters)) if splitters else F.array(F.lit(b""))

    def step(low: Column, width: Column) -> Column:
        further = (low + width <= len(splitters)) & (F.get(known, low + width - 1) <= key)
        return F.when(further, low + width).otherwise(low)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step) if splitters else F.lit(0)


def sampled_splitters(keys: DataFrame, ranges: int) -> list[bytes]:
    """Keys that cut ``keys`` into about equal ranges; the sample's size depends on ``ranges`` alone."""
    sample = keys.select("key").orderBy(F.xxhash64("key")).limit(ranges * SAMPLE_PER_RANGE)
    drawn = sorted(bytes(row.key) for row in sample.collect())
    return sorted({drawn[i] for i in range(SAMPLE_PER_RANGE, len(drawn), SAMPLE_PER_RANGE)})


def nested_rules(rules: DataFrame) -> DataFrame:
    """Rules as ``key, rule, verdict, labels, depth``; depth counts the rules that a rule lies in, itself included."""
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, UPPER.lower())
    path = F.coalesce("path", F.lit(""))
    keyed = rules.filter("verdict is not null").select(
        sort_key(F.split(host, r"\."), path).alias("key"), F.concat(host, path).alias("rule"), "verdict",
        F.size(F.split(host, r"\.")).alias("labels"), F.octet_length(host).alias("host_bytes")) \
        .groupBy("key").agg(F.min(F.struct("rule", "verdict", "labels", "host_bytes")).alias("r")).select("key", "r.*")
    outer = keyed.select(F.col("key").alias("outer"))
    prefixes = keyed.withColumn("outer", F.explode(F.expr(
        "transform(sequence(host_bytes + 1, length(key)), n -> substring(key, 1, n))")))
    return prefixes.join(outer, "outer").groupBy("key", "rule", "verdict", "labels") \
        .agg(F.count(F.lit(1)).cast("int").alias("depth"))


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host, path`` of ``urls``.

    Returns ``host, path, rule, verdict`` for those with a rule. Rules with the
    same host and path count once, with ``allow`` before ``block``.
    """
    spark = urls.sparkSession
    rules = settle(nested_rules(rules))
    most_labels, most_depth = rules.agg(F.max("labels"), F.max("depth")).first()
    # A rule fits a host by one of its endings, so each ending gets a key; longer endings than any rule's need none.
    labels = F.split("host", r"\.")
    endings = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels or 1)))
    keys = settle(urls.select("host", "path").distinct()
                  .select("host", "path", labels.alias("labels"), F.explode(endings).alias("n"))
                  .select("host", "path", sort_key(F.slice("labels", -F.col("n"), F.col("n")), F.col("path")).alias("key")))
    # Many urls share a key, such as the home pages of one ending, so each key is swept once.
    distinct = settle(keys.select("key").distinct())
    splitters = sampled_splitters(distinct, shuffle_width(spark))
    first, last = range_number(F.col("key"), splitters), range_number(F.concat("key", F.lit(b"\xff")), splitters)
    opened = rules.withColumn("range", F.explode(F.sequence(first, last))) \
        .select("range", "key", F.struct("key", "rule", "verdict").alias("opens"), "depth")
    swept = distinct.withColumn("range", range_number(F.col("key"), splitters)) \
        .unionByName(opened, allowMissingColumns=True)
    order = Window.partitionBy("range").orderBy("key", F.col("opens").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = [F.last(F.when(F.col("depth") == d, F.col("opens")), ignorenulls=True).over(order).alias(f"open_{d}")
             for d in range(1, (most_depth or 0) + 1)]
    if not stack:
        return keys.select("host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(None).cast("string").alias("verdict")).limit(0)
    # A rule further down the stack may have ended: its key must begin the key of the url.
    fits = [F.when(F.startswith("key", f"open_{d}.key"), F.col(f"open_{d}")) for d in range(len(stack), 0, -1)]
    fitted = swept.select("key", "opens", *stack).filter("opens is null") \
        .select("key", F.coalesce(*fits).alias("fit")).filter("fit is not null")
    return keys.join(fitted, "key") \
        .groupBy("host", "path").agg(F.max_by("fit", F.struct(F.length("fit.rule"), F.length("fit.key"))).alias("fit")) \
        .select("host", "path", "fit.rule", "fit.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` by ``rules`` (``verdict, host, path``).

    Returns ``page_id, host, path, rule, verdict``, one row per input row. A
    null url, or one without ``://``, has an empty host and path, and a url
    that no rule fits gets the ``default`` verdict. Distinct urls are judged
    once, so repeated ones cost no more than the join back.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    return split.join(match_urls(split, rules), ["host", "path"], "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page, allowed or blocked by the page rules."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)

"""Secret scanning with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query of the trigrams
that any match must contain. The index lists the documents of every trigram in
use; intersecting these lists gives the candidates of a rule, and only those
are searched with its expression. A rule whose matches have no trigram in
common is searched for in every text.
"""

from __future__ import annotations

from collections.abc import Callable
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.geodesy import let
from tessella.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds that are counted and hashed, in the order of their spans.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Further kinds with a fixed beginning: key files, and tokens of code hosts, clouds, chats and web sessions.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]
#: Strings that a part of an expression may stand for before it counts as open.
MOST_STRINGS = 64
#: Matches whose places are summed up together.
MATCHES_TOGETHER = 256


def strings_of(part: tuple) -> set[str] | None:
    """All strings that a part of a parsed expression matches, or None if they are too many."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c) for _, c in value}
    if kind == "SUBPATTERN":
        runs = literal_runs(value[-1])
        return runs[0] if len(runs) == 1 else None
    if kind == "BRANCH":
        branches = [literal_runs(branch) for branch in value[1]]
        return set().union(*(b[0] for b in branches)) if all(len(b) == 1 for b in branches) else None
    if kind == "MAX_REPEAT" and value[1] == 1:
        once = literal_runs(value[2])
        return once[0] | ({""} if value[0] == 0 else set()) if len(once) == 1 else None
    return None


def literal_runs(parsed: list) -> list[set[str]]:
    """The stretches of an expression that stand for few strings; more than one if something open lies between."""
    runs = [{""}]
    for part in parsed:
        strings = strings_of(part)
        if strings is None:
            runs.append({""})
        elif len(runs[-1]) * len(strings) > MOST_STRINGS:
            runs.append(strings)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in strings}
    return runs


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which any match of ``pattern`` contains at least one set whole.

    Comes from the stretch whose shortest string is longest. An empty list
    means that nothing is mandatory.
    """
    run = max(literal_runs(regex_parser.parse(pattern)), key=lambda strings: min(map(len, strings)))
    clauses = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in run}
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted) if all(clauses) else []


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index ``trigram, doc_id`` of texts, for the given trigrams in lower case."""
    found = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    return documents.select("doc_id", F.lower("text").alias("lower")).select("doc_id", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and the bits of the ``rules`` whose query the document meets.

    Rows of a document are combined where they arise, so what is shuffled are
    a few numbers per document.
    """
    terms = [(trigram, rule, number, 1 << place, (1 << len(clause)) - 1)
             for rule, clauses in queries.items() for number, clause in enumerate(clauses)
             for place, trigram in enumerate(sorted(clause))]
    terms = index.sparkSession.createDataFrame(terms, "trigram string, rule int, clause int, bit long, all_bits long")
    return index.join(F.broadcast(terms), "trigram") \
        .groupBy("doc_id", "rule", "clause", "all_bits").agg(F.bit_or("bit").alias("bits")).filter("bits = all_bits") \
        .groupBy("doc_id").agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules"))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """``start, place, end, kind`` of the rule's leftmost, non-overlapping matches, in characters.

    What lies between the matches gives their positions: the text is split at
    them, and lengths are summed up.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    between = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("match"), tested.alias("tested"))
    lengths = F.transform(parts, lambda p: F.struct(
        F.char_length(p["gap"]).alias("gap"), F.char_length(p["match"]).alias("match"), (F.char_length(p["tested"]) >= rule.least).alias("long")))
    return let(lengths, lambda bound: let(starts_of(bound), lambda starts: F.filter(F.transform(bound, lambda part, i: F.struct(
        starts[i].alias("start"), F.lit(order).alias("place"), (starts[i] + part["match"]).alias("end"), F.lit(rule.kind).alias("kind"),
        part["long"].alias("long"))), lambda span: span["long"])))


def starts_of(lengths: Column) -> Column:
    """Where each match starts, from the lengths of the gaps and matches before it.

    Adding to an array copies it, so the running sums are taken in groups of
    ``MATCHES_TOGETHER`` and the groups' own starts on top of them.
    """
    def running(parts: Column, size: Callable[[Column], Column], first: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(parts, start, lambda done, p: F.struct(
            (done["at"] + size(p)).alias("at"), F.concat(done["starts"], F.array(done["at"] + first(p))).alias("starts")))

    groups = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(MATCHES_TOGETHER)), lambda i: running(
        F.slice(lengths, i, MATCHES_TOGETHER), lambda p: p["gap"] + p["match"], lambda p: p["gap"]))
    return let(groups, lambda bound: let(running(bound, lambda g: g["at"], lambda g: F.lit(0))["starts"], lambda offsets: F.flatten(
        F.transform(bound, lambda group, i: F.transform(group["starts"], lambda start: start + offsets[i])))))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, in order, with commas between."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, base: list[Rule] = BASE_RULES, more: list[Rule] = MORE_RULES) -> DataFrame:
    """Find the secrets in the ``text`` of every row.

    Returns one row per input row: ``doc_id``, ``n_<kind>`` for each base rule,
    ``base_sha256`` of the joined base spans and ``spans`` with those of all
    rules, as ``kind:start:end`` by start. A null text counts as empty. Rows that
    share an id, also a null one, are each searched by their own text. Texts may be
    of any length and hold any number of matches. An empty table gives an empty result.
    """
    rules = [*base, *more]
    queries = {number: query for number, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trigrams = sorted({t for query in queries.values() for clause in query for t in clause})
    chosen = candidates(trigram_index(texts, trigrams), queries).select(F.col("doc_id").alias("candidate"), "rules")
    searched = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,long:boolean>>")
    found = {}
    for number, rule in enumerate(rules):
        worth = (F.coalesce("rules", F.lit(0)).bitwiseAND(F.lit(1 << number)) != 0) if number in queries \
            else F.rlike("text", F.lit(rule.pattern))
        found[rule.kind] = F.when(worth, spans_of(F.col("text"), rule, number)).otherwise(none)
    spans = searched.select("doc_id", *(column.alias(f"in_{kind}") for kind, column in found.items()))
    of_base = joined(F.concat(*(f"in_{rule.kind}" for rule in base)))
    return spans.select("doc_id", *(F.size(f"in_{rule.kind}").cast("long").alias(f"n_{rule.kind}") for rule in base),
                        F.sha2(of_base.cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat(*(f"in_{rule.kind}" for rule in rules))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))

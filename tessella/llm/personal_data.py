"""Personal data by fixed formats and a skip-chain conditional random field.

Formats find complete e-mail addresses, IP addresses, card and phone numbers.
The random field then labels what they leave over, such as a phone number
written without its country code: it looks at the shape of each token with a
digit or an at sign, at the labels of its neighbours, and, over any distance,
at the other places in the document where the same or a similar token stands.
Loopy message passing makes these labels agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: Texts from which the potentials are counted, at most.
SAMPLE_TEXTS = 20_000
#: Certainty from which a labelled token is reported.
CERTAIN = 0.9
#: Messages are passed until none changes by more than this. Where links form circles they might never
#: settle, so there is a last round; changes halve in each, and evidence reaches all repeats in two.
SETTLED, LAST_ROUND = 0.01, 60

CANDIDATE = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
LOCAL_PART = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts, as the run is taken whole.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each takes all it can before its at sign."""
    free = 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        before = text[max(free, text.rfind("@", free, domain.start()) + 1):domain.start()]
        length = len(before) - len(before.rstrip(LOCAL_PART))
        if length:
            free = domain.end()
            yield domain.start() - length, free


def formatted_spans(text: str) -> list[Span]:
    """Complete addresses and numbers, by kind and start."""
    if not CANDIDATE.search(text):
        return []
    spans = [Span(0, *at) for at in emails(text)]
    spans += [Span(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = NO_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span(2, *match.span()))
    spans += [Span(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return spans


class Tokens(NamedTuple):
    """The tokens of a text that hold a digit or an at sign.

    ``near`` and ``same`` list pairs of neighbours and of repeats; ``keys`` numbers what is repeated.
    """
    spans: list[tuple[int, int]]
    shapes: list[str]
    near: list[tuple[int, int]]
    same: list[tuple[int, int]]
    keys: list[int]


def tokens_of(text: str) -> Tokens:
    """Tokens with links to the next token, and to the last one with the same digits or the same letters."""
    found, last_seen, numbers, previous = Tokens([], [], [], [], []), {}, {}, -2
    for place, match in enumerate(TOKEN.finditer(text)):
        token = match[0].rstrip(".,;:!?\"'")
        if not CANDIDATE.search(token):
            continue
        number, digits = len(found.spans), NO_DIGIT.sub("", token)
        shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", token))
        found.spans.append((match.start(), match.start() + len(token)))
        found.shapes.append(shape + "!" if len(digits) >= 13 and not passes_luhn(digits) else shape)
        if previous == place - 1:
            found.near.append((number - 1, number))
        key = digits if len(digits) >= 6 else token.lower()
        if key in last_seen:
            found.same.append((last_seen[key], number))
        found.keys.append(numbers.setdefault(key, len(numbers)))
        last_seen[key], previous = number, place
    return found


def labels_of(tokens: Tokens, spans: list[Span]) -> np.ndarray:
    """The kind of the span that covers each token, plus 1; 0 where there is none."""
    labels = np.zeros(len(tokens.spans), np.int64)
    if spans and len(labels):
        starts, ends = np.array(tokens.spans).T
        for span in spans:
            first, last = np.searchsorted(ends, span.start, "right"), np.searchsorted(starts, span.end, "left")
            labels[first:last] = span.kind + 1
    return labels


class Potentials(NamedTuple):
    """Log potentials of the labels: per token shape, for neighbours, and for repeated tokens."""
    shapes: dict[str, np.ndarray]
    near: np.ndarray
    same: np.ndarray


def count_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often labels meet shapes, and each other, in texts labelled by format."""
    for batch in batches:
        seen = Counter()
        for text in batch["text"]:
            tokens = tokens_of(text)
            labels = labels_of(tokens, formatted_spans(text)).tolist()
            seen.update(("shape", shape, label) for shape, label in zip(tokens.shapes, labels, strict=True))
            for name in ("near", "same"):
                seen.update((name, str(labels[a]), labels[b]) for a, b in getattr(tokens, name))
        if seen:
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["part", "key", "label", "n"])


def learn_potentials(documents: DataFrame, texts: int = SAMPLE_TEXTS) -> Potentials:
    """Fit each kind of potential by itself to its counts in a sample of ``documents``."""
    with_digits = documents.filter(F.rlike("text", F.lit("[0-9@]")))
    chosen = with_digits.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(texts)
    counts = with_digits.join(F.broadcast(chosen.distinct()), "doc_id").select("text") \
        .mapInPandas(count_labels, "part string, key string, label int, n long") \
        .groupBy("part", "key").pivot("label", list(range(len(KINDS) + 1))).sum("n").fillna(0)
    rows = counts.collect()
    shapes = {row.key: np.log(np.array(row[2:]) + 0.05) - np.log(sum(row[2:]) + 0.25) for row in rows if row.part == "shape"}

    def affinity(part: str) -> np.ndarray:
        """How much more often two labels meet than their frequencies suggest."""
        met = np.full((len(KINDS) + 1,) * 2, 0.5)
        for row in rows:
            if row.part == part:
                met[int(row.key)] += row[2:]
        met = met + met.T
        share = met.sum(axis=1) / met.sum()
        return np.log(met / met.sum()) - np.log(np.outer(share, share))

    return Potentials(shapes, affinity("near"), affinity("same"))


def pass_messages(own: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]], rounds: int = LAST_ROUND,
                  settled: float = SETTLED) -> np.ndarray:
    """Label probabilities of nodes with log potentials ``own``.

    ``links`` holds, for each kind of link, the linked pairs and one symmetric
    matrix of affinities. All links pass messages both ways in each round; half
    of each old message is kept, which settles them where the links form circles.
    """
    labels = range(own.shape[1])
    ways = [(a, b, affinity) for pairs, affinity in links for a, b in (pairs.T, pairs.T[::-1])]
    messages = [np.zeros((len(source), own.shape[1])) for source, _, _ in ways]

    def beliefs() -> np.ndarray:
        total = own.copy()
        for (_, target, _), sent in zip(ways, messages, strict=True):
            for label in labels:
                total[:, label] += np.bincount(target, sent[:, label], len(own))
        return total

    for _ in range(rounds):
        known, moved, before = beliefs(), 0.0, list(messages)
        for way, (source, _, affinity) in enumerate(ways):
            told = known[source] - before[way ^ 1]  # without what came back along this link
            sent = np.column_stack([np.logaddexp.reduce(told + affinity[:, label], axis=1) for label in labels])
            messages[way] = 0.5 * before[way] + 0.5 * (sent - sent.max(axis=1, keepdims=True))
            moved = max(moved, np.abs(messages[way] - before[way]).max(initial=0))
        if moved < settled:
            break
    total = beliefs()
    chances = np.exp(total - total.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def inferred_spans(text: str, formatted: list[Span], potentials: Potentials) -> list[Span]:
    """Personal data that no format covers; neighbouring tokens of one kind make one span."""
    tokens = tokens_of(text)
    labels = labels_of(tokens, formatted)
    if labels.all():
        return []
    unknown = np.log(np.array([0.96] + [0.01] * len(KINDS)))
    own = np.array([potentials.shapes.get(shape, unknown) for shape in tokens.shapes])
    own[labels > 0] = -20.0
    own[labels > 0, labels[labels > 0]] = 0.0
    # All repeats of a token are linked to one node that they share, so that evidence reaches the furthest.
    keys, count = np.array(tokens.keys), len(own)
    repeated = np.bincount(keys) > 1
    shared = np.flatnonzero(repeated[keys])
    hub = count + np.cumsum(repeated) - 1
    nodes = np.concatenate([own, np.zeros((int(repeated.sum()), own.shape[1]))])
    chances = pass_messages(nodes, [(np.array(tokens.near, np.int64).reshape(-1, 2), potentials.near),
                                    (np.column_stack([shared, hub[keys[shared]]]), potentials.same)])[:count]
    best = np.where((labels == 0) & (chances.max(axis=1) >= CERTAIN), chances.argmax(axis=1), 0)
    spans, followers = [], {b for _, b in tokens.near}
    for number in np.flatnonzero(best).tolist():
        start, end = tokens.spans[number]
        if number in followers and best[number - 1] == best[number]:
            start = spans.pop().start
        spans.append(Span(int(best[number]) - 1, start, end))
    return spans


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Find the personal data in the ``text`` of every row.

    Returns one row per input row: ``doc_id``, ``n_<kind>`` of complete
    addresses and numbers, ``base_sha256`` of their joined spans, and ``spans``,
    which also has what the random field infers. Spans read
    ``kind:start:end``, by kind and start. A null text counts as empty, texts of
    any length are read whole, and an empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    potentials = learn_potentials(texts)

    def joined(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in KINDS) + ", base string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                formatted = formatted_spans(text)
                more = inferred_spans(text, formatted, potentials) if CANDIDATE.search(text) else []
                rows.append((*(sum(s.kind == k for s in formatted) for k in range(len(KINDS))),
                             joined(formatted), joined(formatted + more)))
            yield pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base", "spans"])

    return texts.select("doc_id", scan("text").alias("found")).select(
        "doc_id", *(f"found.n_{kind}" for kind in KINDS), F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"),
        "found.spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))

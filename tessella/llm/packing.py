"""Packing of tokenised documents into fixed windows by minimum bin slack.

Documents are tokenised once, in the tasks that read them. What is longer
than a window is cut into full windows; the remainders are packed so that each
window ends as close to full as the remaining lengths allow. Only lengths and
checksums move between machines, never tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessella.llm.columns import settle
from tessella.sources.tables import read_table

WINDOW = 4096
END_OF_TEXT = 2
#: Pieces that one task packs: enough that the few windows it leaves unfilled do not count.
SHARD_PIECES = 50_000
#: Entries that each of the two caches of a Python worker may hold.
CACHED_WORDS = 600_000
#: Texts whose words are held as Python strings at a time.
TEXTS_AT_ONCE = 200

#: Separators that Python splits at although the tokenizer does not count them as white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Chunks of these characters are cut into words here; any other goes through the tokenizer whole.
PLAIN = re.compile("[!-~¡-ɏ]+")
LETTER, DIGIT = "a-zA-ZªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^{LETTER}{DIGIT}]+")


class WordTokens:
    """Token ids of texts as little-endian unsigned 32-bit bytes, with caches.

    For a lower-casing vocabulary that splits at white space and marks word
    ends, the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        #: Texts that hold one of these go through the tokenizer whole; it keeps added tokens in one piece.
        self.unsplit = [*SEPARATORS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, chunks: set[str]) -> None:
        """Cache the ids of ``chunks``, which hold no white space."""
        for cache in (self.chunks, self.words):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        # Some capitals of the plain range, such as Ɛ, have small forms outside it.
        plain = {c: WORDS.findall(c.lower()) for c in chunks if PLAIN.fullmatch(c) and PLAIN.fullmatch(c.lower())}
        missing = [w for w in dict.fromkeys(w for words in plain.values() for w in words) if w not in self.words]
        ids = self._whole(" ".join(missing))
        data, start = ids.tobytes(), 0
        for word, end in zip(missing, ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist(), strict=True):
            self.words[word] = data[start:end]
            start = end
        for chunk in chunks:
            self.chunks[chunk] = b"".join(map(self.words.__getitem__, plain[chunk])) if chunk in plain \
                else self._whole(chunk).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        split = [None if any(c in text for c in self.unsplit) else text.split() for text in texts]
        found = set().union(*filter(None, split))
        if missing := found.difference(self.chunks):
            kept = {c: self.chunks[c] for c in found - missing} if len(self.chunks) > CACHED_WORDS else {}
            self._learn(missing)
            self.chunks |= kept
        return [self._whole(text).tobytes() if chunks is None else b"".join(map(self.chunks.__getitem__, chunks))
                for text, chunks in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer per Python worker; its cache serves all tasks that the worker runs."""
    return WordTokens(path)


def cut_into_pieces(documents: DataFrame, tokenizer_path: str, window: int = WINDOW,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise every text, end it with id 2 and cut it every ``window`` ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` per piece. A null
    or empty text is a single piece that holds the end id alone.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_path)
        for batch in batches:
            rows = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch["text"].iloc[first:first + TEXTS_AT_ONCE].tolist()
                for row, ids in enumerate(tokens.encode(texts), first):
                    ids += end
                    total = len(ids) // 4
                    rows += [(row, at, min(window, total - at), zlib.crc32(ids[at * 4:(at + window) * 4]), total)
                             for at in range(0, total, window)]
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(object)[table[:, 0]],
                **{name: table[:, i] for i, name in enumerate(("start", "length", "ids_crc32", "doc_tokens"), 1)}})

    texts = documents.select(F.col(id_column).cast("string").alias("doc_id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long") \
        .withColumn("doc_id", F.col("doc_id").cast(documents.schema[id_column].dataType))


def fullest_subset(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best.

    Bit ``s`` of ``reach`` says that some pieces sum to ``s``. The set after
    each length is kept, so the counts are read off backwards. Long pieces come
    first and are used up first, as short ones close gaps more easily later.
    """
    reach, steps = 1, []
    mask, full = (1 << (capacity + 1)) - 1, 1 << capacity
    for length in np.flatnonzero(counts[:capacity + 1])[::-1].tolist():
        steps.append((length, reach))
        for _ in range(min(int(counts[length]), capacity // length)):
            wider = reach | (reach << length) & mask
            if wider == reach:
                break
            reach = wider
        if reach & full:
            break
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


def fill_windows(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of the given lengths: the window and the offset of each.

    Every window starts with the longest piece left and takes the set of
    others that leaves the least slack.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=window + 1))
    counts = np.bincount(lengths, minlength=window + 1)
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number, longest = 0, window
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return place, offset
        counts[longest] -= 1
        chosen = {longest: 1}
        for length, n in fullest_subset(counts, window - longest).items():
            counts[length] -= n
            chosen[length] = chosen.get(length, 0) + n
        at = 0
        for length, n in chosen.items():
            for _ in range(n):
                ends[length] -= 1
                piece = order[ends[length]]
                place[piece], offset[piece] = number, at
                at += length
        number += 1


def pack(pieces: DataFrame, window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt by hash into shards of about ``shard_pieces`` rows and
    each shard is packed by itself, so no task grows with the corpus.
    """
    pieces = settle(pieces)
    shards = max(1, round(pieces.count() / shard_pieces))
    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def one_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"])
        place, offset = fill_windows(rows["length"].to_numpy(), window)
        return rows.drop(columns="shard").assign(sequence_id=key[0] * 2**32 + place, offset=offset)

    return pieces.withColumn("doc_id", F.col("doc_id").cast("string")) \
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards))) \
        .groupBy("shard").applyInPandas(one_shard, schema) \
        .withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise and pack whole documents; by default with the vocabulary in ``TOKENIZER_DIR``.

    Repeated rows are packed each. An empty table gives an empty result, and
    columns other than the id and the text are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_into_pieces(documents, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))

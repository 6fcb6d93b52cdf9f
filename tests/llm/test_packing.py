import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessella.llm.packing import WordTokens, cut_into_pieces, fill_windows, pack

TEXTS = ["", "  a ", "Hello, hello World's end... 12²½ don't", "it's\x1cb", "İstanbul ΑΣ x́y é <|endoftext|>", "日本語 テスト　a\xa0b",
         "I'LL we've ǅ ß ẞ!?", "word " * 30_000, "a <|endoftext|> b", "A<|startoftext|>b <|ENDOFTEXT|> <|endoftext|"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_words_give_the_ids_of_whole_texts(path):
    tokens, plain = WordTokens(path), Tokenizer.from_file(path)
    for _ in range(2):  # the second time from the cache
        got = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(TEXTS)]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_random_latin_texts_get_the_ids_of_the_tokenizer(path):
    tokens, plain = WordTokens(path), Tokenizer.from_file(path)
    rng = random.Random(7)
    signs = [chr(c) for c in range(0x20, 0x250)] + list(" \n.,()'") * 12
    # Made-up texts; the first two hold capitals whose small forms lie in another block.
    texts = ["(Ɛno)", "aƁb Ⱥ Ɔ ẞ K Å", *("".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(20_000))]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(texts)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_windows_are_filled_as_well_as_they_can_be():
    place, offset = fill_windows(np.array([6, 5, 5, 4, 3, 3, 2, 2]), 10)
    assert np.bincount(place, [6, 5, 5, 4, 3, 3, 2, 2]).tolist() == [10, 10, 10]
    lengths = np.random.default_rng(1).integers(1, 4096, 3000)
    place, offset = fill_windows(lengths)
    used = np.bincount(place, lengths)
    assert used.max() <= 4096 and lengths.sum() / (4096 * len(used)) > 0.98
    for window in range(len(used)):
        own = np.flatnonzero(place == window)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()


def test_pieces_hold_every_token_once(spark, path):
    rows = [(i if i != 1 else None, text, "clash") for i, text in enumerate([None, *TEXTS, "same", "same"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack(cut_into_pieces(df, path), shard_pieces=8).collect()
    tokens = WordTokens(path)
    want = set()
    for doc, text, _ in rows:
        ids = tokens.encode([text or ""])[0] + (2).to_bytes(4, "little")
        want |= {(doc, at, zlib.crc32(ids[at * 4:(at + 4096) * 4]), len(ids) // 4) for at in range(0, len(ids) // 4, 4096)}
    assert {(r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in got} == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert pack(cut_into_pieces(df.limit(0), path)).count() == 0

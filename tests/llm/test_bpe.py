"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from shopflow.llm.bpe import Bpe, decode, encode, read_config
from shopflow.llm.token_cache import TokenCache

ODD = ["", None, " \n\t ", "Don't they'LL 42 3.14", "ΑΣ ΟΔΟΣ", "İstanbul ǅ ﬁ", "été ́x a b c\u0085d",
       "<|startoftext|>Hi<|endoftext|> a<|endoftext|>b <|", "aaaaaaaaaaaaaaa " * 3, "zz" * 3000, "日本語 テキスト 한국어", "🙂🙂🏽‍♀️ x\0y \x1c z",
       "£¥€ naïve Straße ÄÖÜ", "hahahahahaha lalalalala banananananana"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts() -> list[str | None]:
    rng = random.Random(9)
    letters = "abcdefghinorst" * 3 + "éüßñÇ',.!?-0189 \n" * 2 + "ABΣжاक्ष한"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(150)]


def test_equals_the_library_both_ways(frame, library):
    rows = dict(enumerate(texts()))
    config = read_config()
    for row in decode(encode(frame(rows), config), config).collect():
        ids = library.encode(rows[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, rows[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_small_cache_gives_the_same_ids(library):
    import pyarrow as pa

    cache = TokenCache(Bpe(read_config()).encode_words, most=40)
    for _ in range(2):
        for text in texts():
            ids, offsets = cache.encode(pa.array([text, "x"]))
            assert ids[:offsets[1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_more_words_than_the_cache_keeps(library):
    import pyarrow as pa

    cache = TokenCache(Bpe(read_config()).encode_words, most=40)
    for text in (" ".join(f"w{i}" for i in range(30)), " ".join(f"w{i}" for i in range(100))):
        assert cache.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(frame):
    config = read_config()
    assert decode(encode(frame({}), config), config).collect() == []

"""Token files: what is read back equals what the library encodes, in id order."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from shopflow.llm.bpe import read_config
from shopflow.llm.token_files import read_tokens, write_tokens


def test_round_trip(spark, frame, tmp_path):
    config = read_config()
    library = Tokenizer.from_str(config)
    texts = {9: "b a", 3: None, 5: "", 1: "x<|endoftext|>y Zoë", 7: "word, " * 40_000, 8: "<|startoftext|>"}
    texts |= {i: f"number {i} and don't" for i in range(20, 400)}
    write_tokens(frame(texts), str(tmp_path / "t"), config, end_id=1)
    rows, start = read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect(), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_missing_ids_and_empty_table(spark, frame, tmp_path):
    config = read_config()
    write_tokens(frame([(None, "a"), (2, "b"), (2, "c"), (None, None)]), str(tmp_path / "a"), config)
    rows = read_tokens(spark, str(tmp_path / "a")).orderBy("start", "n_tokens").collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 0), (0, 1), (2, 1), (2, 1)]
    write_tokens(frame({}), str(tmp_path / "b"), config)
    assert read_tokens(spark, str(tmp_path / "b")).collect() == []


def test_end_id_just_beyond_two_bytes(spark, frame, tmp_path):
    write_tokens(frame({1: None}), str(tmp_path / "w"), read_config(), end_id=1 << 16)
    assert np.frombuffer(read_tokens(spark, str(tmp_path / "w")).first().tokens, "<u4").tolist() == [1 << 16]

"""Digests of token ids and decoded texts against the tiktoken library, on texts made up for the test."""

from __future__ import annotations

from hashlib import sha256

import tiktoken

from ballpark.llm import tokenizer


def test_digests_equal_tiktoken(spark, tmp_path):
    texts = [None, "", "one two", "é日本 🎉 " * 50, "ab" * 9000, "x" * 5000 + " y", "don't  stop\n\n now " * 900]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = tiktoken.Encoding("plain", pat_str=tokenizer.SPLIT, special_tokens={},
                              mergeable_ranks=tokenizer.read_ranks(tokenizer.rank_lines()))
    rows = tokenizer.token_digests(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()

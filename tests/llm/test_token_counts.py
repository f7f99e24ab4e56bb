"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from caseflow.llm.token_counts import TokenCounter, token_counts, whole_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_library_on_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    library = Tokenizer.from_file(FILE)
    rows = docs.select("doc_id", "text").collect()
    want = sorted((r["doc_id"] or -1, len((r["text"] or "").encode()),
                   len(library.encode(r["text"] or "", add_special_tokens=False))) for r in rows)
    got = token_counts(docs, FILE).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)


def test_equals_library_on_odd_characters():
    draw = random.Random(2)
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read(), whole_tokens(library))
    pieces = ["<|endoftext|>", "<|endof", "'s", "'LL", "  ", "\n\n", "\t", " ", "\x1c", "\x85", " ", "é", "é", "漢字", "٣",
              "²", "Ⅷ", "😀", "​", "_", "--", "don't", " the", "The", "\x00", "1234", "ﷺ", "\U0001e900", "i̇"]
    texts = ["".join(draw.choices(pieces, k=draw.choice([0, 1, 2, 5, 30]))) for _ in range(3000)]
    assert counter.count(texts) == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_other_kinds_of_tokenizer_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="byte-level"):
            TokenCounter(file.read(), [])
    empty = docs.where("doc_id > 1")
    assert token_counts(empty, FILE).collect() == []

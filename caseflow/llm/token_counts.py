"""How many tokens a byte-level BPE vocabulary makes of each text.

The tokenizer library is exact but merges every word anew. Most words of a text
are whole vocabulary entries, so which entries encode to just themselves is
proved once, before the job; texts are then split into the same pre-tokens as
the library splits them, those words count as one token each, and the library
merges only distinct pre-tokens that are left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.words import text_slices
from caseflow.session import ship_package
from caseflow.sources.tables import read_table

# The split that byte-level vocabularies of this kind are trained with.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 500_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that are one pre-token and encode, alone, to exactly one token."""
    split = regex.compile(PRE_TOKENS)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = [tokenizer.decode([k], skip_special_tokens=False) for k in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t and t not in special and split.fullmatch(t)]
    return [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens as the library does; refuses tokenizers it cannot vouch for."""

    def __init__(self, definition: str, whole: list[str]):
        parts = json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        added = parts["added_tokens"]
        if (parts["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or not before.get("use_regex", True) or parts["model"]["type"] != "BPE"
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = regex.compile(PRE_TOKENS)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in sorted(
            added, key=lambda t: -len(t["content"])))) if added else None
        self.whole = dict.fromkeys(whole, 1)
        self.counts = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string inside a text is one token."""
        words, totals = [], []
        for text in texts:
            found = self.special.findall(text) if self.special else ()
            pieces = self.special.split(text) if found else (text,)
            words.append([w for piece in pieces for w in self.split.findall(piece)])
            totals.append(len(found))
        if len(self.counts) > CACHED_WORDS:
            self.counts = dict(self.whole)
        new = list(set().union(*words).difference(self.counts))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.counts.update(zip(new, [len(e) for e in encoded]))
        return [total + sum(map(self.counts.__getitem__, held)) for total, held in zip(totals, words)]


@lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition, list(whole))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, from its whole text.

    No begin, end or other special tokens are added, and nothing is cut or
    padded. A null text counts as an empty one. The file is read here and its
    content sent to the tasks, so executors need no copy of it.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((definition, tuple(whole_tokens(Tokenizer.from_str(definition)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*sent.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for first, end, _, _ in text_slices(texts):
                part = texts.slice(first, end - first)
                tokens = pa.array(counter.count(part.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pc.binary_length(part).cast(pa.int64()), tokens,
                     pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the whole ``documents`` table by the vocabulary in ``$TOKENIZER_DIR``."""
    return token_counts(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""Token counts of whole texts without making token ids for each text.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges
bytes inside each one, so a text has as many tokens as its pre-tokens have
together. Each task turns its texts into pre-tokens, encodes each distinct one
once, joins those counts to the pre-tokens of each document and sums.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters outside these ranges may be newer to one library's Unicode tables than to the other's.
OTHER_SCRIPTS = regex.compile(r"[^\u0000-\u052F\u2000-\u206F\u20A0-\u20BF\u3040-\u30FF\u4E00-\u9FFF\uAC00-\uD7A3]")
PIECES_AT_ONCE = 400_000
KNOWN_PIECES = 400_000


class PieceCounter:
    """Counts tokens by pre-token; remembers a bounded number of pre-tokens from one batch to the next."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text, a bounded number at a time for very long texts."""
        if not text.isascii() and OTHER_SCRIPTS.search(text):
            yield [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        elif len(text) <= PIECES_AT_ONCE:
            yield PRE_TOKENS.findall(text)
        else:
            found = (m.group() for m in PRE_TOKENS.finditer(text))
            while some := list(islice(found, PIECES_AT_ONCE)):
                yield some

    def _tokens(self, pieces: list[str]) -> np.ndarray:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = pieces
        for piece, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = len(encoded)
        return np.array([self.known[p] for p in pieces], dtype=np.int64)

    def _sum(self, pieces: list[str], owners: list[int], lengths: list[int], totals: np.ndarray) -> None:
        column = pa.array(pieces, pa.string()).dictionary_encode()
        counts = self._tokens(column.dictionary.to_pylist())[column.indices.to_numpy()]
        ends = np.cumsum(lengths)
        sums = np.concatenate([[0], np.cumsum(counts)])
        np.add.at(totals, owners, sums[ends] - sums[ends - lengths])

    def count(self, texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), dtype=np.int64)
        pieces: list[str] = []
        owners: list[int] = []
        lengths: list[int] = []
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):  # such a string is one token and splits its surroundings
                totals[i] = len(self.tokenizer.encode(text, add_special_tokens=False))
                continue
            for some in self._pieces(text):
                pieces += some
                owners.append(i)
                lengths.append(len(some))
                if len(pieces) >= PIECES_AT_ONCE:
                    self._sum(pieces, owners, lengths, totals)
                    pieces, owners, lengths = [], [], []
        if pieces:
            self._sum(pieces, owners, lengths, totals)
        return totals


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PieceCounter:
    return PieceCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read once
    where the job starts and sent to the tasks. Counts equal the tokenizer's own
    without begin, end or other added tokens. A null or empty text has none.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(settings.value)
        for batch in batches:
            tokens = counter.count(batch.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    texts = docs.selectExpr("doc_id", "text", "coalesce(octet_length(text), 0L) AS n_bytes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")

"""Exact token counts at every prefix of a text, by dynamic programming.

A sequence of BPE tokens is the encoding of its text exactly if every two neighbours are the
encoding of theirs. So the last token of a prefix is the one token that ends there and may
follow the last token of the prefix before it, and the prefix has one token more. Counts are
stored as steps, one signed byte for each UTF-8 byte of the text. Their running sum answers
how many tokens a truncated text has, and how much of a text fits a budget, without encoding
anything again. Prefixes end between characters.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.common import map_batches, read_documents, utf8_values
from bazaar.llm.vocabulary import WordTable, byte_characters, load_tokenizer, special_strings, tokenizer_path

TOKEN_LIMIT = 512
# How byte-level BPE splits a text before it merges.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACES = regex.compile(r"\s\s")
CACHED_PIECES = 300_000


class PrefixCounts:
    def __init__(self, path: str):
        model = json.loads(load_tokenizer(path).to_str())["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.vocabulary = set(model["vocab"])
        self.reach: dict[str, int] = {}  # by a token's last three characters, the longest such token
        for token in self.vocabulary:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.special = special_strings(path)
        self.characters = dict(enumerate(byte_characters()))
        self.follows: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.table = WordTable(lambda words: [self._steps(word) for word in words])

    def _merged(self, symbols: str) -> list[str]:
        """BPE of one or two tokens: short input, so the plain procedure will do."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str, token: str) -> bool:
        known = self.follows.get((before, token))
        if known is None:
            known = self.follows[before, token] = self._merged(before + token) == ([before, token] if before else [token])
        return known

    def _piece(self, piece: str) -> bytes:
        """Steps of the token count within a piece."""
        if (known := self.pieces.get(piece)) is not None:
            return known
        symbols = piece.encode().decode("latin-1").translate(self.characters)
        counts, last, follows = [0], [""], self.follows
        for end in range(1, len(symbols) + 1):
            for start in range(max(0, end - self.reach.get(symbols[max(0, end - 3):end], 2)), end):
                token = symbols[start:end]
                if token in self.vocabulary:
                    fits = follows.get((last[start], token))
                    if fits or fits is None and self._may_follow(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        if piece in ("'re", "'ve", "'ll"):
            counts[2] = 2  # cut short, it is an apostrophe and a letter
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        self.pieces[piece] = out = bytes([(after - before) & 255 for before, after in zip(counts, counts[1:])])
        return out

    def _steps(self, text: str) -> bytes:
        """Steps of a text without special strings."""
        pieces = PIECES.findall(text)
        if not _SPACES.search(text):
            return b"".join(map(self._piece, pieces))
        out, before, carried = [], "", 0  # carried: a correction that the next byte takes back
        for piece in pieces:
            own = self._piece(piece)
            if before.isspace() and piece[0].isspace():
                # A prefix that ends after this character has the whole run of white space as one piece.
                at = len(piece[0].encode())
                shift = tokens_in_prefix(self._piece(before + piece[0])) - tokens_in_prefix(self._piece(before)) - tokens_in_prefix(own, at)
                fixed = np.frombuffer(own + b"\0", dtype=np.int8).copy()
                fixed[at - 1] += shift
                fixed[at] -= shift
                own, owed = fixed[:-1], int(fixed[-1])
            else:
                own, owed = np.frombuffer(own, dtype=np.int8).copy(), 0
            own[0] += carried
            out.append(own)
            before, carried = piece, owed
        return np.concatenate(out).tobytes()

    def _special_steps(self, text: str) -> bytes:
        """As `_steps`, for a text in which special strings stand for one token each."""
        out, at = b"", 0
        for found in self.special.finditer(text):
            own = np.frombuffer(self._steps(text[at:found.end()]), dtype=np.int8).copy()
            own[-1] += tokens_in_prefix(self._steps(text[at:found.start()])) + 1 - own.sum(dtype=np.int64)
            out, at = out + own.tobytes(), found.end()
        return out + self._steps(text[at:])

    def steps(self, texts: list[str]) -> list[bytes]:
        """Per text, how the token count changes with each byte."""
        own = {i for i, text in enumerate(texts) if self.special and self.special.search(text)}
        out = self.table.results(["" if i in own else text for i, text in enumerate(texts)])
        return [self._special_steps(texts[i]) if i in own else steps for i, steps in enumerate(out)]


@cache
def prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def tokens_in_prefix(steps: bytes, n_bytes: int = -1) -> int:
    """Tokens of the first `n_bytes` bytes of a text, or of all of it."""
    return int(np.frombuffer(steps, dtype=np.int8, count=n_bytes).sum(dtype=np.int64)) if steps and n_bytes else 0


def bytes_within(steps: bytes, data: bytes, budget: int) -> int:
    """Length of the longest prefix of whole characters with at most `budget` tokens."""
    counts = np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)
    following = np.frombuffer(data[1:] + b" ", dtype=np.uint8)
    fits = np.flatnonzero((counts <= budget) & (following & 0xC0 != 0x80))
    return int(fits[-1]) + 1 if len(fits) else 0


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, keep_steps: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and bytes_within_limit of every text; with `keep_steps` the table `steps` too.

    `tokenizer` is the path of a byte-level BPE file. Counts are those of the tokenizers library
    without added special tokens. A null text counts as empty and has no tokens. Each input row
    gives one row, repeated ones too, and other columns are ignored.
    """
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        data = utf8_values(batch)
        steps = []
        for i in range(0, len(data), 256):
            steps += prefix_counts(tokenizer).steps([text.decode() for text in data[i:i + 256]])
        totals = [tokens_in_prefix(own) for own in steps]
        fitting = [len(text) if n <= limit else bytes_within(own, text, limit) for text, own, n in zip(data, steps, totals)]
        return {"doc_id": batch.column("doc_id"), "n_bytes": list(map(len, data)), "n_tokens": totals,
                "over_limit": [n > limit for n in totals], "bytes_within_limit": fitting, "steps": steps if keep_steps else None}

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, bytes_within_limit long"
    return map_batches(docs.select("doc_id", "text"), schema + ", steps binary" * keep_steps, convert)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole `documents` table under the 50k byte-level vocabulary."""
    return token_counts(read_documents(spark, root), tokenizer_path("byte_bpe_50k.json"))

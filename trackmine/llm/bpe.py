"""Byte-level BPE: encode texts to token ids by a rank file, and decode ids to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging; white space is spelled out, as libraries differ on it.
_WS = r"\t-\r \x85\xa0  -     　"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+"
NONE = np.int64(1) << 62
CACHE_CHARS = 8_000_000


class Ranks:
    """Vocabulary of a rank file, with the rank of every pair of tokens that may merge."""

    def __init__(self, content: bytes):
        rows = (line.split() for line in content.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        get = self.ids.get
        pairs = {}
        for token, rank in self.ids.items():
            for k in range(1, len(token)):
                a, b = get(token[:k]), get(token[k:])
                if a is not None and b is not None:
                    pairs[(a << 32) | b] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids, or NONE; an id below 0 is no token."""
        key = (a << 32) | np.maximum(b, 0)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], NONE)


@lru_cache(maxsize=2)
def load_ranks(content: bytes) -> Ranks:
    return Ranks(content)


def merge_pieces(pieces: list[bytes], width: int, ranks: Ranks) -> list[bytes]:
    """Packed ids of pieces of at most ``width`` bytes, a power of two.

    Every piece is a row with a segment tree over its byte positions. A leaf holds the rank of
    the pair that starts there, together with its position, so the root is the leftmost pair of
    the lowest rank. A step merges the root's pair in all rows at once and updates the leaves of
    the merged token, its left neighbour and the token that is gone.
    """
    n = len(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, n)
    inside = np.arange(width) < sizes[:, None]
    token = np.full((n, width + 1), -1, np.int64)
    token[:, :width][inside] = ranks.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
    before = np.tile(np.arange(-1, width), (n, 1))
    tree = np.full((n, 2 * width), NONE)
    first = ranks.pair(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(n, width)
    tree[:, width:] = np.where(first < NONE, (first << 32) | np.arange(width), NONE)
    size = width
    while size > 1:
        level = tree[:, size : 2 * size]
        size //= 2
        tree[:, size : 2 * size] = np.minimum(level[:, ::2], level[:, 1::2])
    rows = np.arange(n)
    while True:
        rows = rows[tree[rows, 1] < NONE]
        if not len(rows):
            break
        root = tree[rows, 1]
        at, rank = root & 0xFFFFFFFF, root >> 32
        gone = after[rows, at]
        right, left = after[rows, gone], before[rows, at]
        token[rows, at], token[rows, gone] = rank, -1
        after[rows, at] = right
        before[rows, right] = at
        new = ranks.pair(rank, token[rows, right])
        has_left = left >= 0
        old = np.where(has_left, ranks.pair(np.where(has_left, token[rows, left], -1), rank), NONE)
        left = np.where(has_left, left, at)
        old = np.where(has_left, old, new)
        tree[rows, width + gone] = NONE
        tree[rows, width + left] = np.where(old < NONE, (old << 32) | left, NONE)
        tree[rows, width + at] = np.where(new < NONE, (new << 32) | at, NONE)
        nodes = [width + at, width + gone, width + left]
        for _ in range(width.bit_length() - 1):
            nodes = [x >> 1 for x in nodes]
            for x in nodes:
                tree[rows, x] = np.minimum(tree[rows, 2 * x], tree[rows, 2 * x + 1])
    token = token[:, :width]
    live = token >= 0
    packed = token[live].astype("<u4").tobytes()
    ends = np.cumsum(live.sum(1)) * 4
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Encoder:
    """Encodes texts one after another, keeping the ids of pieces seen before, within a bound."""

    def __init__(self, content: bytes):
        self.ranks = load_ranks(content)
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def learn(self, pieces: set[str]) -> None:
        if self.chars > CACHE_CHARS:
            self.known.clear()
            self.chars = 0
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces - self.known.keys():
            raw = piece.encode("utf-8", "surrogatepass")
            rank = self.ranks.ids.get(raw)
            self.chars += len(piece) + 40
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            else:
                by_width.setdefault(max(4, 1 << (len(raw) - 1).bit_length()), []).append((piece, raw))
        for width, found in by_width.items():
            step = max(1, 200_000 // width)
            for i in range(0, len(found), step):
                part = found[i : i + step]
                self.known.update(zip((p for p, _ in part), merge_pieces([r for _, r in part], width, self.ranks)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [regex.findall(PATTERN, text) for text in texts]
        self.learn(set().union(*split))
        known = self.known
        return [b"".join([known[p] for p in pieces]) for pieces in split]


@lru_cache(maxsize=1)
def shared_encoder(content: bytes) -> Encoder:
    """One encoder per Python worker, so that later tasks find the pieces of earlier ones."""
    return Encoder(content)


def _groups(texts: list[str], chars: int = 500_000) -> Iterator[list[str]]:
    """Neighbouring texts of about so many characters together, or one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Adds ``token_ids``: ids as little-endian unsigned 32-bit integers, ready for a shard file.

    ``ranks`` is the content of a rank file. Each match of the split pattern is encoded by
    itself; there are no special tokens, so texts that spell one are plain text. A null or empty
    text has no ids. Memory per task is bound by one text and a cache of pieces. A column
    named ``token_ids`` is replaced; all others, and repeated rows, stay as they are.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(ranks)
        for batch in batches:
            yield pd.Series([x for group in _groups(batch.fillna("").tolist()) for x in encoder.encode(group)], dtype=object)

    return docs.withColumn("token_ids", ids(text))


def decode_ids(encoded: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``: the bytes that packed ids stand for; null or no ids give no bytes."""

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = load_ranks(ranks).tokens
        for batch in batches:
            yield pd.Series([b"".join([tokens[i] for i in np.frombuffer(x or b"", "<u4").tolist()]) for x in batch], dtype=object)

    return encoded.withColumn("decoded", raw(ids))


def token_digests(spark, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to.

    ``ranks_path`` is a rank file on the machine that starts the job; by default the 50k
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).select("doc_id", "token_ids")
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )

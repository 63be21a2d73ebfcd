"""Byte-level BPE encoding and decoding with a given rank table.

Every text is cut by the vocabulary's split pattern. The distinct pieces of a
batch are laid out as padded matrices of similar length, one row a piece. In
each round every row merges its leftmost pair of lowest rank and closes the
gap, so all pieces of a matrix advance together; ranks of pairs come from a
hash table held in arrays. Token ids are stored as little-endian unsigned
32-bit integers, the layout training shards use.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lendscope.llm.batches import small_batches

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 2048  # bytes; longer pieces are merged one at a time with block minima
MATRIX_CELLS = 500_000
GROUP_CHARS = 1_500_000  # texts whose new pieces are merged together
REMEMBERED_PIECES = 150_000  # per Python worker; forgetting costs time, never results
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Token bytes by id (an id is its merge rank) and a hash table from id pairs to merged ids."""

    def __init__(self, lines: bytes):
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines.splitlines() if line))
        self.tokens = {rank: token for rank, token in ranked}
        self.ranks = {token: rank for rank, token in ranked}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._fill_table(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def _fill_table(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing with linear probing; a third of the slots are used at most."""
        bits = max(4, int(3 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.uint64(2**64 - 1))
        self.values = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        self.probes, at = 0, self._slot(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[at] == np.uint64(2**64 - 1)
            slots, first = np.unique(at[free], return_index=True)  # one key a free slot in each round
            placed = np.flatnonzero(free)[first]
            self.keys[slots], self.values[slots] = keys[placed], values[placed]
            left = np.ones(len(keys), dtype=bool)
            left[placed] = False
            keys, values, at = keys[left], values[left], (at[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, NO_PAIR where the pair doesn't merge; ids below 0 are padding."""
        keys = (left.astype(np.int64).astype(np.uint64) << np.uint64(32)) | right.astype(np.int64).astype(np.uint64)
        at = self._slot(keys)
        found = np.where(self.keys[at] == keys, self.values[at], NO_PAIR)
        open_ = np.flatnonzero((found == NO_PAIR) & (self.keys[at] != np.uint64(2**64 - 1)))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self.mask
            there = self.keys[at[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (there != np.uint64(2**64 - 1))]
        return np.where((left < 0) | (right < 0), NO_PAIR, found)

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        ids = np.full((n, width), -1, dtype=np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((n, width), NO_PAIR, dtype=np.int32)  # of the pair that starts here
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        out: list[bytes] = [b""] * n
        rows = np.arange(n)
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost lowest
            here = np.arange(len(rows))
            best = ranks[here, at]
            over = best == NO_PAIR
            if over.any():
                for row, line in zip(rows[over], ids[over]):
                    out[row] = line[line >= 0].astype("<u4").tobytes()
                going = ~over
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
                here = np.arange(len(rows))
                if not len(rows):
                    break
            ids[here, at] = best
            # close the gap behind each merged pair: every row is one id shorter now
            keep = np.arange(ids.shape[1] - 1)
            source = keep + (keep > at[:, None])
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            last = ids.shape[1] - 1
            for start in (at - 1, at):  # the pairs on both sides of the new id
                changes = np.flatnonzero((start >= 0) & (start <= last))
                s = start[changes]
                right = np.where(s < last, ids[changes, np.minimum(s + 1, last)], -1)
                ranks[changes, s] = self.pair_ranks(ids[changes, s], right)
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """One long piece: the same merges, with the lowest rank of each block of positions kept up to date."""
        n = len(piece)
        width = int(n**0.5) + 1
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = np.full(width * width, NO_PAIR, dtype=np.int32)
        ranks[: n - 1] = self.pair_ranks(ids[:-1], ids[1:])
        blocks = ranks.reshape(width, width)
        lowest = blocks.min(axis=1)
        ids, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        alive = np.ones(n, dtype=bool)
        while True:
            block = int(lowest.argmin())
            if lowest[block] == NO_PAIR:
                return np.array(ids, dtype="<u4")[alive].tobytes()
            i = block * width + int(blocks[block].argmin())
            j = after[i]
            ids[i], alive[j], after[i] = int(ranks[i]), False, after[j]
            ranks[j] = NO_PAIR
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0:
                    both = self.tokens[ids[k]] + self.tokens[ids[after[k]]] if after[k] < n else b""
                    ranks[k] = self.ranks.get(both, NO_PAIR)
            for b in {block, j // width, max(before[i], 0) // width}:
                lowest[b] = blocks[b].min()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; pieces of similar length share a matrix."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_width.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            if width > LONG_PIECE:
                for i in members:
                    out[i] = self._merge_long(pieces[i])
                continue
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(members), step):
                some = members[at : at + step]
                for i, ids in zip(some, self._merge_matrix([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        group: list[list[str]] = []
        held = 0
        for text in texts:
            group.append(self.split.findall(text))
            held += len(text)
            if held > GROUP_CHARS:
                out += self._encode_group(group)
                group, held = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = list(set().union(*group).difference(self.known))
        own = dict(zip(new, self.encode_pieces([p.encode() for p in new])))
        self.known |= own
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in group]
        for piece in own:
            if len(piece) > 64:
                del self.known[piece]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


class Tokenizer:
    """Column functions for one rank file, which is read here, on the driver, and sent to the
    workers: it is a vocabulary of a fixed size (under a megabyte), whatever the data."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        small_batches(spark)
        with open(ranks_path, "rb") as f:
            lines = spark.sparkContext.broadcast(f.read())

        # texts leave the Arrow batch one by one, so a worker holds few of them as Python strings
        @arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(_vocabulary(lines.value).encode(t.as_py() or "" for t in texts), pa.binary())

        @arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(lines.value)
            return pa.array((vocabulary.decode(x.as_py()) if x.is_valid else None for x in ids), pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text, packed as little-endian unsigned 32-bit integers; null counts as empty."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for; null stays null."""
        return self._decode(ids)


def default_ranks_path() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def with_tokens(df: DataFrame, text: str = "text", ids: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """``df`` with the packed token ids of ``text`` in column ``ids`` (replaced if present).

    Null and empty texts get no ids. Rows, their repeats and all other columns stay.
    """
    tokenizer = Tokenizer(df.sparkSession, ranks_path or default_ranks_path())
    return df.withColumn(ids, tokenizer.encode(F.col(text)))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = Tokenizer(spark, default_ranks_path())
    coded = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    both = coded.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

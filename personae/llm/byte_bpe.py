"""Byte-level BPE encoding and decoding with a ``.tiktoken`` rank file.

Pairs of neighbouring symbols wait in buckets, one per merge rank.  A two-level
bitmap marks the buckets in use, so finding the lowest set bit gives the next rank
at once.  Buckets hold positions in a linked list of symbols; entries whose pair has
changed since are skipped.

One queue serves all new pre-tokens of a batch, so a rank merges in thousands of
them in one step, at one position in each.  Long pre-tokens get a queue of their
own, whose time grows with the length times its logarithm, however long they are.
"""

from __future__ import annotations

import base64
import functools
import re
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from personae.llm.text import map_rows

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Code points of the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space within a run of white space, or ending a run that ends the text: no pre-token starts there.
INNER_SPACE = re.compile(f"[{WHITE_SPACE}] (?:[{WHITE_SPACE}]|\\Z)")
BLOCK_BITS = 8
NO_RANK = np.iinfo(np.int32).max
# Bytes beyond which a pre-token is merged on its own.
LONG_PIECE = 100
# These bound the memory of a Python worker.
TEXTS_AT_ONCE, CHUNKS_AT_ONCE, REMEMBERED = 2_000, 200_000, 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class RankBuckets:
    """Buckets of entries by rank, with a bitmap of the buckets in use and one of the blocks in use."""

    def __init__(self):
        self.buckets: dict[int, list] = {}
        self.blocks: dict[int, int] = {}
        self.used = 0

    def open(self, rank: int) -> list:
        """The bucket of a rank, marked as in use."""
        bucket = self.buckets.get(rank)
        if bucket is None:
            bucket = self.buckets[rank] = []
            block = rank >> BLOCK_BITS
            self.blocks[block] = self.blocks.get(block, 0) | 1 << (rank & 255)
            self.used |= 1 << block
        return bucket

    def lowest(self) -> int:
        block = (self.used & -self.used).bit_length() - 1
        bits = self.blocks[block]
        return block << BLOCK_BITS | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> list:
        """Remove and return the bucket of the lowest rank."""
        block = rank >> BLOCK_BITS
        self.blocks[block] &= self.blocks[block] - 1
        if not self.blocks[block]:
            self.used &= self.used - 1
        return self.buckets.pop(rank)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always the pair of lowest rank merges, the leftmost first."""
    n = len(piece)
    ends = list(range(1, n + 1))  # of the symbol that starts there, 0 once it is merged away
    before = list(range(-1, n))
    queue = RankBuckets()

    def push(start: int) -> None:
        middle = ends[start]
        rank = ranks.get(piece[start:ends[middle]]) if middle < n else None
        if rank is not None:
            heappush(queue.open(rank), start)

    for i in range(n - 1):
        push(i)
    while queue.used:
        rank = queue.lowest()
        bucket = queue.buckets[rank]
        start = heappop(bucket)
        if not bucket:
            queue.close(rank)
        middle = ends[start]
        if not middle or middle == n or ranks.get(piece[start:ends[middle]]) != rank:
            continue
        ends[start], ends[middle] = ends[middle], 0
        before[ends[start]] = start
        push(start)
        if start:
            push(before[start])
    return [ranks[piece[i:end]] for i, end in enumerate(ends) if end]


class PairRanks:
    """The rank of every pair of tokens whose bytes together are a token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.keys, ranks_of = np.array(sorted(pairs), np.int64).T.copy()
        self.ranks = ranks_of.astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; NO_RANK without one, as with the separator -1, whose keys are negative."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(NO_RANK))


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int], pairs: PairRanks) -> list[bytes]:
    """Ids of many pre-tokens as little-endian unsigned 32-bit integers, all merged through one queue."""
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    sizes = np.array([len(p) for p in pieces], np.int64)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes + 1)
    # Each piece is followed by a separator.
    symbols = np.append(single[np.frombuffer(b" ".join(pieces) + b" ", np.uint8)], np.int32(-1))
    symbols[np.cumsum(sizes + 1) - 1] = -1
    after = np.arange(1, len(symbols) + 1, dtype=np.int32)
    before = after - 2
    after[-1] = len(symbols) - 1
    rank_at = np.append(pairs.find(symbols[:-1], symbols[1:]), np.int32(NO_RANK))
    queue = RankBuckets()

    def push(places: np.ndarray) -> None:
        places = places[rank_at[places] != NO_RANK]
        if not len(places):
            return
        own = rank_at[places]
        order = np.argsort(own, kind="stable")
        places, own = places[order], own[order]
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist()]
        for a, b, rank in zip(cuts, [*cuts[1:], len(own)], own[cuts].tolist()):
            queue.open(rank).append(places[a:b])

    push(np.flatnonzero(rank_at != NO_RANK).astype(np.int32))
    while queue.used:
        rank = queue.lowest()
        bucket = queue.close(rank)
        at = np.sort(np.concatenate(bucket)) if len(bucket) > 1 else bucket[0]
        at = at[rank_at[at] == rank]
        if not len(at):
            continue
        # Only the leftmost pair of a piece merges now: it may make a lower rank possible.
        owners = piece[at]
        again = owners[1:] == owners[:-1]
        if again.any():
            queue.open(rank).append(at[1:][again])
            at = np.concatenate([at[:1], at[1:][~again]])
        gone = after[at]
        follows, leads = after[gone], before[at]
        symbols[at], symbols[gone], rank_at[gone] = rank, -2, NO_RANK
        after[at], before[follows] = follows, at
        inner = leads >= 0
        changed = np.concatenate([at, leads[inner]])
        rank_at[changed] = pairs.find(symbols[changed], symbols[np.concatenate([follows, at[inner]])])
        push(changed)
    left = symbols[:-1] >= 0
    counts = np.bincount(piece[left], minlength=len(pieces)) * 4
    ids, ends = symbols[:-1][left].astype("<u4").tobytes(), np.cumsum(counts).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class ByteEncoder:
    """Ids of whole texts; each distinct chunk of a batch is split and merged once and remembered."""

    def __init__(self, path: str, pattern: str):
        self.ranks = read_ranks(path)
        self.pairs = PairRanks(self.ranks)
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.pieces: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}

    def _merge(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each of some pre-tokens."""
        data = {p: p.encode() for p in pieces}
        ids = {p: self.ranks[d].to_bytes(4, "little") for p, d in data.items() if d in self.ranks}
        short = [p for p, d in data.items() if p not in ids and len(d) <= LONG_PIECE]
        if short:
            ids.update(zip(short, merge_pieces([data[p] for p in short], self.ranks, self.pairs)))
        ids.update((p, np.array(merge_piece(d, self.ranks), "<u4").tobytes()) for p, d in data.items() if p not in ids)
        return ids

    def _learn_after_space(self, chunks: list[str]) -> None:
        # Letters after a space are one pre-token, which needs no search.
        found = [[" " + c] if c.isascii() and c.isalpha() else self.pattern.findall(" " + c) for c in chunks]
        ids = self._merge({p for pieces in found for p in pieces})
        self.after_space.update((c, ids[pieces[0]] if len(pieces) == 1 else b"".join(map(ids.__getitem__, pieces)))
                                for c, pieces in zip(chunks, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.after_space) + len(self.pieces) > REMEMBERED:
            self.pieces, self.after_space = {}, {}
        # Every space but an inner one starts a pre-token, so what follows it can be encoded on its own.
        whole = [INNER_SPACE.search(t) is not None for t in texts]
        new = list({c for t, w in zip(texts, whole) if not w for c in t.split(" ")[1:]}.difference(self.after_space))
        for i in range(0, len(new), CHUNKS_AT_ONCE):
            self._learn_after_space(new[i:i + CHUNKS_AT_ONCE])
        found = [self.pattern.findall(t if w else t.split(" ", 1)[0]) for t, w in zip(texts, whole)]
        self.pieces.update(self._merge({p for pieces in found for p in pieces}.difference(self.pieces)))
        heads = [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in found]
        return [head if w else head + b"".join(map(self.after_space.__getitem__, t.split(" ")[1:]))
                for head, t, w in zip(heads, texts, whole)]


@functools.lru_cache(maxsize=1)
def byte_encoder(path: str, pattern: str) -> ByteEncoder:
    """The encoder of this Python worker, kept from task to task with what it remembers."""
    return ByteEncoder(path, pattern)


@functools.lru_cache(maxsize=1)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(documents: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every document row, special strings as ordinary text.

    A null or empty text has no ids.  Repeated rows are each encoded; a null ``doc_id`` stays null.
    """
    def encode(batch: pa.RecordBatch) -> dict:
        encoder = byte_encoder(ranks_file, pattern)
        encoded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
        bounds = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype(np.int32)
        return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(
            pa.array(bounds), pa.array(np.frombuffer(b"".join(encoded), np.int32)))}
    return map_rows(documents.selectExpr("cast(doc_id as long) doc_id", "text"), encode,
                    "doc_id long, ids array<int>", rows=TEXTS_AT_ONCE)


def decode_ids(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes the ids stand for."""
    def decode(batch: pa.RecordBatch) -> dict:
        known, lists = token_bytes(ranks_file), batch.column("ids")
        ids, bounds = lists.values.to_numpy(), lists.offsets.to_pylist()
        decoded = [b"".join(map(known.__getitem__, ids[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
        return {"doc_id": batch.column("doc_id"), "ids": lists, "decoded": pa.array(decoded, pa.binary())}
    return map_rows(tokens, decode, "doc_id long, ids array<int>, decoded binary")

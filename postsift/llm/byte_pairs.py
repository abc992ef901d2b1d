"""Byte-level BPE encoding and decoding with a rank queue.

Encoding merges the adjacent pair of lowest rank until no pair is left.  The
queue keeps one bucket per rank with the places where that merge may be done;
a two-level bitmap over the ranks gives the lowest non-empty bucket by finding
the first set bit.  Places whose pair has changed since are skipped when their
bucket comes up.  A piece of n bytes takes O(n) queue steps, so pieces
without any boundary, such as long runs of one character, stay fast.

Short pieces go through one queue together: merges in one piece don't touch the
others, so a bucket's places in all pieces can be merged at once.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import text_blocks, texts_of
from .word_cache import WordCache

#: How texts are split before merging; no merge crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose ids a worker remembers, about 400 bytes each.
CACHED_WORDS = 1_000_000
#: Text encoded at once; the more new words share a queue, the less each one costs.
BLOCK_BYTES = 16 << 20
#: Bytes of the longest pieces that share a queue.
SHORT_PIECE = 64


class PairRanks:
    """The rank of merging two symbols, for arrays of symbols; -1 where there is none."""

    def __init__(self, ranks: dict[bytes, int]):
        self._size = max(ranks.values(), default=0) + 2
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * self._size + right] = rank
        self._keys = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()], np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(left), -1)
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], -1)


class RankQueue:
    """Places by rank, the lowest rank first; a bit for each rank in use, and a bit for each block of 256 ranks that has any."""

    def __init__(self):
        self._buckets: dict[int, list[int]] = {}
        self._blocks: dict[int, int] = {}
        self._top = 0

    def __bool__(self) -> bool:
        return self._top != 0

    def push(self, ranks: list[int], places: list[int]) -> None:
        buckets = self._buckets
        for rank, place in zip(ranks, places):
            if rank in buckets:
                buckets[rank].append(place)
            else:
                self._add(rank, [place])

    def fill(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Put many places into an empty queue."""
        order = np.argsort(ranks, kind="stable")
        starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        found, places = ranks[order][starts].tolist(), places[order].tolist()
        for rank, start, end in zip(found, starts.tolist(), [*starts[1:].tolist(), len(places)]):
            self._add(rank, places[start:end])

    def _add(self, rank: int, places: list[int]) -> None:
        self._buckets[rank] = places
        self._blocks[rank >> 8] = self._blocks.get(rank >> 8, 0) | 1 << (rank & 255)
        self._top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        block = (self._top & -self._top).bit_length() - 1
        bits = self._blocks[block]
        self._blocks[block] = bits & (bits - 1)
        if not self._blocks[block]:
            self._top &= self._top - 1
        rank = (block << 8) + (bits & -bits).bit_length() - 1
        return rank, np.sort(np.array(self._buckets.pop(rank)))


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._split = regex.compile(pattern)
        self._pairs = PairRanks(ranks)
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    @classmethod
    def from_file_text(cls, text: str) -> "BytePairEncoder":
        """Read lines of a base64 token and its rank."""
        return cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines() if line.strip())})

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece between two splits."""
        lookup = self.ranks.get
        whole = lookup(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        # A symbol is known by where it begins. after: where it ends and the next begins; before: where the last began.
        after = list(range(1, n + 2))
        before = list(range(-1, n))
        pair: list[int | None] = [lookup(piece[i: i + 2]) for i in range(n - 1)]  # rank of merging with the next one
        pair += [None, None]
        buckets: dict[int, list[int]] = {}  # places by rank
        blocks: dict[int, int] = {}  # for each block of 256 ranks, a bit for each rank with a bucket
        top = 0  # a bit for each block that has any
        new = [(rank, i) for i, rank in enumerate(pair) if rank is not None]
        while new or top:
            for rank, i in new:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    block = rank >> 8
                    blocks[block] = blocks.get(block, 0) | 1 << (rank & 255)
                    top |= 1 << block
            block = (top & -top).bit_length() - 1
            bits = blocks[block]
            rank = (block << 8) + (bits & -bits).bit_length() - 1
            blocks[block] = bits & (bits - 1)
            if not blocks[block]:
                top &= top - 1
            new = []
            places = buckets.pop(rank)
            if len(places) > 1:
                places.sort()
            for k, i in enumerate(places):
                if pair[i] != rank:
                    continue  # stale: one of the two symbols has been merged since
                middle = after[i]
                end = after[i] = after[middle]
                before[end] = i
                pair[middle] = None
                lower = False
                pair[i] = value = lookup(piece[i: after[end]]) if end < n else None
                if value is not None:
                    new.append((value, i))
                    lower = value < rank
                left = before[i]
                if left >= 0:
                    pair[left] = value = lookup(piece[left: end])
                    if value is not None:
                        new.append((value, left))
                        lower = lower or value < rank
                if lower:  # a merge of lower rank has become possible; it goes first
                    new += [(rank, rest) for rest in places[k + 1:]]
                    break
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i: after[i]]])
            i = after[i]
        return ids

    def encode_short(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of many non-empty pieces at once."""
        lengths = np.array([len(p) for p in pieces])
        n, ends = int(lengths.sum()), np.cumsum(lengths)
        owner = np.repeat(np.arange(len(pieces)), lengths)
        # As in encode_piece, a symbol is known by where it begins. Place n stands for what is outside of a piece.
        symbols = np.append(self._bytes[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - lengths] = n
        pair = np.append(self._pairs.get(symbols[:-1], symbols[after[:-1]]), -1)
        queue, begins = RankQueue(), np.ones(n + 1, bool)
        places = np.flatnonzero(pair >= 0)
        queue.fill(pair[places], places)
        while queue:
            rank, places = queue.pop()
            places = places[pair[places] == rank]
            if not len(places):
                continue
            first = np.append(True, np.diff(owner[places]) > 0)
            again = places[~first]  # after the first merge in a piece, a lower rank may come up there
            places = places[first]
            middle = after[places]
            end = after[middle]
            symbols[places], begins[middle], pair[middle] = rank, False, -1
            after[places], before[end] = end, places
            left = before[places]
            changed = np.concatenate([places, left])
            found = self._pairs.get(symbols[changed], symbols[np.concatenate([end, places])])
            pair[changed] = found
            pair[n] = -1
            new = found >= 0
            queue.push(found[new].tolist(), changed[new].tolist())
            if len(again):
                again = again[pair[again] == rank].tolist()
                queue.push([rank] * len(again), again)
        begins = begins[:n]
        ids, counts = symbols[:n][begins].tolist(), np.bincount(owner[begins], minlength=len(pieces))
        stops = np.cumsum(counts).tolist()
        return [ids[stop - count: stop] for stop, count in zip(stops, counts.tolist())]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        split = [self._split.findall(text) for text in texts]
        pieces = {piece: piece.encode() for found in split for piece in found}
        known = {piece: [self.ranks[x]] if x in self.ranks else self.encode_piece(x)
                 for piece, x in pieces.items() if x in self.ranks or len(x) > SHORT_PIECE}
        short = [piece for piece in pieces if piece not in known]
        if short:
            known.update(zip(short, self.encode_short([pieces[piece] for piece in short])))
        return [known[found[0]] if len(found) == 1 else [i for piece in found for i in known[piece]] for found in split]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


_ENCODERS: dict[int, tuple[BytePairEncoder, WordCache]] = {}


def _worker_encoder(rank_file: str) -> tuple[BytePairEncoder, WordCache]:
    """This worker's encoder and its cache of the ids of each part of a text."""
    key = zlib.crc32(rank_file.encode())
    if key not in _ENCODERS:
        encoder = BytePairEncoder.from_file_text(rank_file)

        def encode(parts: list[str]) -> list[tuple[bytes, bytes]]:
            return [(" ".join(map(str, x)).encode(), encoder.decode(x)) for x in encoder.encode_all(parts)]

        _ENCODERS[key] = encoder, WordCache(encode, CACHED_WORDS)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    Returns the id, ``ids`` (array<int>) and ``decoded`` (binary).  A null text
    counts as empty and gives no ids.  Rows with a null or repeated id are kept
    as they are; other columns are not returned.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache = _worker_encoder(shared.value)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            found = cache.get(texts_of(block, "text"))
            ids = [[int(i) for x, _ in parts for i in x.split()] for parts in found]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([b"".join([y for _, y in parts]) for parts in found], pa.binary())], ["id", "ids", "decoded"])

    rows, shared = _prepared(docs, rank_file, id_col, text_col)
    out = rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded binary")
    return out.withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of what ``encode_documents`` gives, without moving ids out of the workers.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    one space) and ``decoded_sha256`` (of the bytes decoded from the ids).
    Odd rows are treated as in ``encode_documents``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache = _worker_encoder(shared.value)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            n, ids_sha, text_sha = [], [], []
            for parts in cache.get(texts_of(block, "text")):
                ids = b" ".join([x for x, _ in parts])
                n.append(ids.count(b" ") + bool(ids))
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(b"".join([y for _, y in parts])).hexdigest())
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                                              pa.array(text_sha, pa.string())],
                                             ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows, shared = _prepared(docs, rank_file, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema).withColumnRenamed("id", id_col)


def _prepared(docs: DataFrame, rank_file: str, id_col: str, text_col: str):
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
            docs.sparkSession.sparkContext.broadcast(rank_file))

"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence with the least room that still holds it.  Documents
longer than a sequence are first cut into full sequences and one rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .frames import text_blocks, texts_of
from .word_cache import WordCache

#: Pieces packed together in one task. The rests of a few thousand documents fill sequences almost without gaps.
PIECES_PER_GROUP = 4096

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


class OpenSequences:
    """Open sequences by the room left in them, with the tightest fit found in O(log capacity).

    A segment tree over the capacities 0..capacity counts the open sequences
    below each node; the search walks to the leftmost non-empty leaf at or
    right of the wanted size.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``size``, and that room; it is removed."""
        node = size + self._leaves
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` lie in 1..capacity. Ties keep their order."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    tree = OpenSequences(capacity)
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        found = tree.take(size)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > size:
            tree.add(found[0], found[1] - size)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int,
                 id_col: str, text_col: str, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut them into pieces of at most ``capacity`` tokens."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _token_cache(shared.value)
        for block in text_blocks(batches, "text"):
            rows, start, length, crc, total, ids = [], [], [], [], [], []
            for row, parts in enumerate(cache.get(texts_of(block, "text"))):
                parts.append(end)
                tokens = b"".join(parts)
                n = len(tokens) // 4
                for at in range(0, n, capacity):
                    piece = tokens[4 * at: 4 * (at + capacity)]
                    rows.append(row)
                    start.append(at)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(n)
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [block.column("id").take(pa.array(rows, pa.int64())),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc, total))]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(ids)))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(cut, f"id {out_type}, {PIECES}" + ", token_ids array<int>" * with_ids)


_CACHES: dict[int, WordCache] = {}


def _token_cache(tokenizer_json: str) -> WordCache:
    """This worker's cache of token ids, as little-endian 32-bit integers by part of a text."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _CACHES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        def encode(parts: list[str]) -> list[bytes]:
            return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

        _CACHES[key] = WordCache(encode)
    return _CACHES[key]


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Place every token of every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence; pieces of a sequence follow each other without
    a gap.  ``with_ids`` adds the piece's ``token_ids``.

    Null and empty texts are the end token alone.  Rows with a null or
    repeated id are packed like any other.  Other columns are not returned.
    An empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col, with_ids), "pieces")
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))
    apart = F.when(F.col("id").isNull(), F.monotonically_increasing_id())  # equal texts without an id go to many groups
    pieces = pieces.withColumn("pack_group", F.pmod(F.xxhash64("id", "start", "ids_crc32", apart), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start", "ids_crc32"], na_position="first", ignore_index=True)
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["pack_group"] * (1 << 32) + sequence
        group["offset"] = offset
        return group.drop(columns="pack_group")

    id_type = pieces.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, {PIECES}" + ", token_ids array<int>" * with_ids + ", sequence_id long, offset long"
    packed = pieces.groupBy("pack_group").applyInPandas(place, columns)
    if with_ids:
        packed = packed.select(*packed.drop("token_ids").columns, "token_ids")
    return packed.withColumnRenamed("id", id_col)

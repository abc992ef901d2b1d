"""Removal of repeated passages, found with suffix arrays and their common-prefix intervals.

Every stretch of ``length`` bytes has an anchor: the run of ``ANCHOR`` bytes in
it with the smallest hash, the leftmost of equals.  Equal stretches have equal
anchors, so stretches are dealt to tasks by the hash of their anchor and each
task sees all copies of its stretches.  Neighbouring stretches with the same
anchor travel together as one slice of text.  A first pass sends only the hashes
of anchors and finds those that occur twice; a second one sends their slices,
equal ones that a task reads once.

A task sorts those suffixes of its slices whose first ``length`` bytes have a
hash that occurs again.  In the sorted array, suffixes that share ``length``
bytes or more form an interval; all but its first place are repeats.  Where all
slices of an anchor are equal there is nothing to sort: they are one repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import text_blocks, texts_of
from .hashing import mix

LENGTH = 100
ANCHOR = 16
#: Text of the corpus for each group of slices that is compared at once.
BYTES_PER_PART = 4 << 20
#: Bytes that are hashed at once, few enough for a processor's cache.
CHUNK = 1 << 15

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_STEPS = mix(np.arange(301, 365, dtype=np.uint64)) | np.uint64(1)


def _in_chunks(values: np.ndarray, size: int, of_windows: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
    """``of_windows(chunk, its start)`` for overlapping chunks that hold every window of ``size`` values once."""
    return np.concatenate([of_windows(values[at: at + CHUNK + size - 1], at) for at in range(0, max(1, len(values) - size + 1), CHUNK)])


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    return _in_chunks(data, size, lambda chunk, _: _run_hashes(chunk, size))


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hashes of one chunk, put together from runs of powers of two."""
    runs, width = _BYTES[data], 1
    joined, covered = None, 0
    while True:
        if size & width:  # runs of this width make up a part of the size
            joined = runs.copy() if joined is None else joined[: len(runs) - covered] * _STEPS[0] + runs[covered:]
            covered += width
        if covered == size:
            return mix(joined[: max(0, len(data) - size + 1)])
        runs = runs[:-width] * _STEPS[width.bit_length()] + runs[width:]
        width *= 2


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The place of the smallest hash (its upper half) in each window, the leftmost of equals."""
    return _in_chunks(hashes, window, lambda chunk, at: _anchors(chunk, window) + at)


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    n = len(hashes) - window + 1
    best = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    shift = window - width  # two overlapping powers of two make up the window
    return (np.minimum(best[:n], best[shift: shift + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The given suffixes in the order of their first ``length`` bytes, and whether each shares them with the one before."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    ranks = np.zeros(len(data) + 8, np.uint64)
    for k in range(8):
        ranks = ranks << np.uint64(8) | padded[k: k + len(ranks)]
    width = 8
    while True:
        _, ranks = np.unique(ranks, return_inverse=True)
        if width >= length:
            break
        step = min(width, length - width)
        ranks = np.append(ranks, np.zeros(step, ranks.dtype))
        ranks = ranks[:-step].astype(np.uint64) * np.uint64(len(ranks) + 1) + ranks[step:].astype(np.uint64)
        width += step
    own = ranks[starts]
    order = np.argsort(own, kind="stable")
    return order, np.append(False, own[order][1:] == own[order][:-1])


def repeated_stretches(data: np.ndarray, begin: np.ndarray, count: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Spans (id, start, end) of stretches of ``length`` bytes that also begin at an earlier place.

    Slices lie end to end in ``data`` from ``begin`` on; each has ``count`` stretches, the first at place ``at`` of text ``ids``.
    """
    owner = np.repeat(np.arange(len(begin)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    again = _occur_again(run_hashes(data, length)[begin[owner] + place])
    owner, place = owner[again], place[again]
    if not len(owner):
        return np.zeros((3, 0), np.int64)

    used, which = np.unique(owner, return_inverse=True)  # only slices with such stretches need a suffix array
    sizes = count[used] + length - 1
    order, same = suffix_order(_gather(data, begin[used], sizes), (np.cumsum(sizes) - sizes)[which] + place, length)
    ids, at = ids[owner][order], at[owner][order] + place[order]
    interval = np.cumsum(~same) - 1
    order = np.lexsort((at, ids, interval))
    first = order[np.flatnonzero(~same)][interval]
    later = np.flatnonzero((ids != ids[first]) | (at != at[first]))

    later = later[np.lexsort((at[later], ids[later]))]
    ids, at = ids[later], at[later]
    new = np.append(True, (np.diff(ids) != 0) | (np.diff(at) > length))[: len(ids)]  # others continue the span before them
    return np.stack([ids[new], at[new], at[np.append(new[1:], True)[: len(ids)]] + length])


def _occur_again(hashes: np.ndarray) -> np.ndarray:
    """The places of hashes that occur more than once."""
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return np.sort(order[np.append(same, False) | np.append(False, same)])


def _slices(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first place and number of stretches of each slice of texts laid end to end."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    short = run_hashes(data, ANCHOR)
    anchor = anchors(short, length - ANCHOR + 1)
    inside = np.ones(len(anchor), bool)  # stretches that don't cross into the next text
    for end in ends[:-1].tolist():
        inside[max(0, end - length + 1): end] = False
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.append(~inside[1:] | new[1:], True))
    whole = run_hashes(data, length)
    count = last - first + 1
    content = mix(whole[first] * np.uint64(31) + whole[last] * np.uint64(17) + count.astype(np.uint64))
    return short[anchor[first]], content, first, count


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after the other."""
    shift = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes)
    return data[np.arange(len(shift)) + shift]


def _laid_out(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block's texts end to end, and where each ends."""
    texts = [t.encode() for t in texts_of(block, "text")]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _by_part(anchor: np.ndarray, chosen: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The chosen slices of each part."""
    part = (anchor[chosen] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1))
    for a, b in zip(edges.tolist(), np.append(edges[1:], len(part)).tolist()):
        yield int(part[order[a]]), chosen[order[a:b]]


def _pack(arrays: list[np.ndarray], text: np.ndarray) -> bytes:
    """Integer arrays of one length, and bytes, compressed."""
    head = np.concatenate([np.array([len(arrays[0])]), *arrays]).astype(np.int64)
    return zstandard.ZstdCompressor(3).compress(head.tobytes() + text.tobytes())


def _unpack(packs: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    heads, texts = [], []
    for pack in packs:
        raw = zstandard.decompress(pack)
        n = int(np.frombuffer(raw, np.int64, 1)[0])
        heads.append(np.frombuffer(raw, np.int64, width * n, 8).reshape(width, n))
        texts.append(np.frombuffer(raw, np.uint8, offset=8 + 8 * width * n))
    return np.concatenate(heads, axis=1), np.concatenate(texts)


def _send_anchors(batches: Iterator[pa.RecordBatch], parts: int, length: int) -> Iterator[pa.RecordBatch]:
    """Per part the anchors of all slices with the id and the number of the slice in its text."""
    for block in text_blocks(batches, "text"):
        data, ends = _laid_out(block)
        anchor, _, first, _ = _slices(data, ends, length)
        doc = np.searchsorted(ends, first, side="right")
        number = np.arange(len(first)) - np.searchsorted(doc, doc)
        ids = block.column("id").to_numpy()
        sent = [(p, _pack([anchor[own].view(np.int64), np.diff(ids[doc[own]], prepend=0), number[own]], data[:0]))
                for p, own in _by_part(anchor, np.arange(len(first)), parts)]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in sent], pa.int64()), pa.array([x for _, x in sent], pa.binary())],
                                         ["part", "pack"])


def _repeated(packs: list[bytes]) -> pd.DataFrame:
    """The slices, by id, whose anchors occur more than once."""
    packs = [_unpack([p], 3)[0] for p in packs]
    anchor = np.concatenate([p[0] for p in packs])
    ids, number = np.concatenate([np.cumsum(p[1]) for p in packs]), np.concatenate([p[2] for p in packs])
    order = np.argsort(anchor)
    same = np.diff(anchor[order]) == 0
    again = order[np.append(same, False) | np.append(False, same)]
    again = again[np.argsort(ids[again], kind="stable")]
    edges = np.flatnonzero(np.append(True, np.diff(ids[again]) != 0)[: len(again)])
    return pd.DataFrame({"id": ids[again][edges], "numbers": np.split(number[again].astype(np.int32), edges[1:]) if len(edges) else []})


def _send_slices(batches: Iterator[pa.RecordBatch], parts: int, length: int) -> Iterator[pa.RecordBatch]:
    """Per part the slices whose anchors are repeated; those that repeat an earlier one of their block as spans."""
    chosen_rows = (b.filter(b.column("numbers").is_valid()) for b in batches)
    for block in text_blocks(chosen_rows, "text"):
        data, ends = _laid_out(block)
        anchor, content, first, count = _slices(data, ends, length)
        doc = np.searchsorted(ends, first, side="right")
        begin = np.searchsorted(doc, np.arange(block.num_rows))
        chosen = [np.array([n for part in numbers for n in part], np.int64) + at
                  for numbers, at in zip(block.column("numbers").to_pylist(), begin.tolist())]
        chosen = np.concatenate(chosen)
        ids = block.column("id").to_numpy()[doc]
        start = first - np.append(0, ends)[doc]
        order = chosen[np.lexsort((start[chosen], ids[chosen], content[chosen]))]
        again = np.append(False, content[order][1:] == content[order][:-1])[: len(order)]
        head = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
        gone = order[again & ((ids[order] != ids[head]) | (start[order] != start[head]))]
        packs = [(p, _pack([anchor[own].view(np.int64), content[own].view(np.int64), ids[own], start[own], count[own]],
                           _gather(data, first[own], count[own] + length - 1)))
                 for p, own in _by_part(anchor, order[~again], parts)]
        spans = _pack([ids[gone], start[gone], start[gone] + count[gone] - 1 + length], data[:0])
        part = int(ids[gone[0]]) % parts if len(gone) else 0
        packs.append((part, None))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in packs], pa.int64()), pa.array([x for _, x in packs], pa.binary()),
             pa.array([None] * (len(packs) - 1) + [spans], pa.binary())], ["part", "pack", "spans"])


def _compare(packs: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Spans (id, start, end) of one part's slices that repeat an earlier place."""
    (anchor, content, ids, start, count), text = _unpack(packs, 5)
    sizes = count + length - 1
    begin = np.cumsum(sizes) - sizes
    order = np.lexsort((start, ids, content, anchor))
    new_anchor = np.append(True, np.diff(anchor[order]) != 0)
    new_content = new_anchor | np.append(True, np.diff(content[order]) != 0)
    group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
    head = order[np.flatnonzero(new_content)][kind]
    later = order[(ids[order] != ids[head]) | (start[order] != start[head])]
    yield np.stack([ids[later], start[later], start[later] + sizes[later]])

    kinds = np.bincount(group, new_content).astype(np.int64)  # different slices of each anchor
    kept = order[new_content & (kinds[group] > 1)]  # the first of each; the spans above cover the others
    if not len(kept):
        return
    data = _gather(text, begin[kept], sizes[kept])
    yield repeated_stretches(data, np.cumsum(sizes[kept]) - sizes[kept], count[kept], ids[kept], start[kept], length)


def _part_spans(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """All spans of one part, as arrays by id."""
    found = [_unpack([p], 3)[0] for p in group["spans"] if p is not None]
    packs = [p for p in group["pack"] if p is not None]
    found += _compare(packs, length) if packs else []
    ids, start, end = np.concatenate(found, axis=1)
    order = np.argsort(ids, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0)[: len(ids)])
    cut = lambda x: np.split(x[order], edges[1:]) if len(edges) else []
    return pd.DataFrame({"id": ids[order][edges], "starts": cut(start), "ends": cut(end)})


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a stretch of ``length`` bytes which also begins at an earlier place.

    Earlier means a smaller id, or a smaller offset in the same text; stretches
    never cross texts and are judged on the texts as given.  Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept`` (the remaining bytes, which may cut a letter in two).

    A null text counts as empty.  A row with a null id is neither cut nor
    compared.  Rows that share an id are cut alike.  Ids must be integers.
    Other columns are not returned.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BYTES_PER_PART

    # Both joins read the same shuffled texts.
    anchors_sent = rows.where("id is not null").mapInArrow(lambda b: _send_anchors(b, parts, length), "part long, pack binary")
    repeated = (anchors_sent.groupBy("part").applyInPandas(lambda g: _repeated(list(g["pack"])), "id long, numbers array<int>")
                .groupBy(F.col("id").alias("slice_id")).agg(F.collect_list("numbers").alias("numbers")))
    chosen = rows.join(repeated, F.col("id") == F.col("slice_id"), "left").select("id", "text", "numbers")
    slices = chosen.mapInArrow(lambda b: _send_slices(b, parts, length), "part long, pack binary, spans binary")
    spans = (slices.groupBy("part").applyInPandas(lambda g: _part_spans(g, length), "id long, starts array<long>, ends array<long>")
             .groupBy(F.col("id").alias("cut_id")).agg(F.flatten(F.collect_list("starts")).alias("starts"),
                                                       F.flatten(F.collect_list("ends")).alias("ends")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            removed, runs, kept, sizes = [], [], [], []
            columns = [block.column(c).to_pylist() for c in ("text", "starts", "ends")]
            for text, starts, ends in zip(*columns):
                data = np.frombuffer(text.encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                if starts:
                    np.add.at(steps, np.minimum(starts, len(data)), 1)
                    np.add.at(steps, np.minimum(ends, len(data)), -1)
                gone = np.cumsum(steps[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([block.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                                              pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, F.col("id") == F.col("cut_id"), "left").select("id", "text", "starts", "ends")
    return (joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))

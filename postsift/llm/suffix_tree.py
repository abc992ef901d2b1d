"""Language-model scoring with a probabilistic suffix tree over words.

The next word's distribution depends on the words before it.  A run of up to
``DEPTH`` words is a state of the tree if it occurs twice in the training texts
and its distribution diverges from that of the run without its first word: the
words that follow it must be more probable after the longer run, each judged
without its own occurrence.  A distribution is smoothed with that of the next
shorter state; at the root stand the words' own shares, and one symbol for all
words that no training text holds.  A word is scored by the longest state that
precedes it.

All of this follows from how often runs occur, so only counts are exchanged.
Texts are cut into slices.  Each slice sends the hashes of its different runs,
with its own counts, to the ranges of hashes that they belong to, and gets the
totals back.  A longer run is asked for only if both shorter runs in it occur
twice.  Sorted hashes and counts travel as compressed arrays.  No run is a hot
key, since a slice sends each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .frames import text_blocks, texts_of
from .hashing import mix, normal_words, word_hashes

#: Words in the longest contexts.
DEPTH = 5
#: Lengths of runs that are counted together.  Counts of one round decide which runs the next one asks for.
ROUNDS = ((1, 2), tuple(range(3, DEPTH + 2)))
#: Least gain, in nats each time a context occurs, for which the longer context is worth keeping.
MIN_DIVERGENCE = 0.01
#: Weight of the shorter state's distribution, in occurrences, for contexts of one word, of two and so on.
SMOOTHING = (30.0, 8.0, 3.0, 2.0, 1.0)
#: Words of text for each range of hashes.
RANGE_WORDS = 1 << 22
#: Bits that tell longer runs apart within a range, where about one in 10^5 is mistaken for another.  Words have all 64.
RUN_BITS = 40

#: Stands for the end of a text among the hashes of words, and as a context for the start of the next.
END_WORD = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: What slices send for each length and range of hashes, and what they get back.  Contexts have negative lengths.
_REQUEST = "slice long, length int, range long, size int, keys binary, own binary"
_ANSWER = "slice long, length int, range long, size int, sums binary, total long, kinds long, once long"


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, first all lowest bytes, then all second ones and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.decompress(data, size * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, size).T).view(kind).ravel()


def slice_texts(rows: DataFrame) -> DataFrame:
    """(id, text, training) in slices of many texts, with their words as numbers.

    ``kinds`` are the sorted hashes of a slice's different words, and ``tokens`` says which of them stands at each place,
    with an end before the first text and after each.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(text_blocks(batches, "text"), first):
            words, counts = word_hashes([normal_words(t) for t in texts_of(block, "text")])
            kinds, tokens = np.unique(np.insert(words, np.append(0, np.cumsum(counts)), END_WORD), return_inverse=True)
            lists = [pa.ListArray.from_arrays([0, len(counts)], x) for x in (block.column("id"), block.column("training"), pa.array(counts + 1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *lists, pa.array([len(tokens)]), pa.array([len(kinds)]), pa.array([_pack(np.diff(kinds, prepend=np.uint64(0)))]),
                 pa.array([_pack(tokens.astype(np.int32))])], ["slice", "ids", "training", "lengths", "n_tokens", "n_kinds", "kinds", "tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"slice long, ids array<{id_type}>, training array<boolean>, lengths array<long>, "
                                "n_tokens long, n_kinds long, kinds binary, tokens binary")


class SliceRuns:
    """The runs of words in a slice, and what is known of them.

    ``tokens`` are the hashes of all words and ends.  By the place where a run of k words ends, ``runs[k]`` holds
    its hash and ``counts[k]`` how often it occurs in training texts; 0 also
    stands for runs that weren't asked for.
    """

    def __init__(self, texts: pa.Table, answers: pa.Table):
        row = texts.select(["n_tokens", "n_kinds", "kinds", "tokens"]).to_pylist()[0]
        kinds = np.cumsum(_unpack(row["kinds"], row["n_kinds"], np.uint64), dtype=np.uint64)
        which = _unpack(row["tokens"], row["n_tokens"], np.int32)
        self.tokens = kinds[which]
        self.n_tokens = pc.list_flatten(texts.column("lengths")).to_numpy()
        self.training = np.append(False, np.repeat(pc.list_flatten(texts.column("training")).to_numpy(), self.n_tokens))
        self.runs, self.counts, self._asked, self._kinds = {1: self.tokens}, {}, {1: np.ones(len(which), bool)}, {1: (kinds, which)}
        self._answers: dict[int, list] = {}
        for row in answers.select(["length", "range", "size", "sums"]).to_pylist():
            self._answers.setdefault(row["length"], []).append((row["range"], row["size"], row["sums"]))
        for length in sorted(k for k in self._answers if k > 0):
            places, _, which = self.asked_runs(length)
            self.counts[length] = np.zeros(len(self.tokens), np.int64)
            self.counts[length][places] = self.answer(length)[which]

    def asked_runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places where runs end whose count is needed, their different hashes, and which of those each place has."""
        if length == 1:
            return np.arange(len(self.tokens)), *self._kinds[1]
        self.runs[length] = np.append(self.tokens[:1], mix(self.runs[length - 1][:-1] * _STEP + self.tokens[1:]))
        new_round = any(length == lengths[0] for lengths in ROUNDS)
        shorter = self.counts[length - 1] > 1 if new_round else self._asked[length - 1]
        asked = np.append(False, shorter[1:] & shorter[:-1])
        if length > 2:  # a text doesn't depend on the one before it
            asked[1:] &= self.tokens[:-1] != END_WORD
        self._asked[length] = asked
        places = np.flatnonzero(asked)
        keys, which = np.unique(self.runs[length][places], return_inverse=True)
        self._kinds[length] = keys, np.zeros(len(asked), np.int32)
        self._kinds[length][1][places] = which
        return places, keys, which

    def answer(self, length: int) -> np.ndarray:
        """The totals of all hashes sent for a length, in their order."""
        return np.concatenate([_unpack(data, size, np.int64) for _, size, data in sorted(self._answers[length])])

    def contexts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the places after a context that occurs twice, the contexts' different hashes, which of those
        each place has, how often its context occurs, and how often with the word at the place."""
        for length in range(1, DEPTH + 1):
            if length + 1 in self.counts:
                repeated = self.counts[length][:-1] > 1
                if length > 1:
                    repeated &= self.tokens[:-1] != END_WORD
                places = np.flatnonzero(repeated) + 1
                if len(places):
                    keys, which = self._kinds[length]
                    used = np.zeros(len(keys), bool)
                    used[which[places - 1]] = True
                    which = (np.cumsum(used) - 1)[which[places - 1]]
                    yield length, places, keys[used], which, self.counts[length][places - 1], self.counts[length + 1][places]

    def word_shares(self, total: int, unseen: float) -> np.ndarray:
        """The probability of each token at the root of the tree."""
        return np.where(self.counts[1] > 0, self.counts[1] * ((1 - unseen) / max(total, 1)), unseen)


def _by_range(number: int, length: int, keys: np.ndarray, own: np.ndarray, range_bits: int) -> Iterator[dict]:
    """What a slice sends for the sorted hashes ``keys``: a row for each range of hashes."""
    if not len(keys):
        return
    ranges = keys >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(keys), np.uint64)
    if length != 1:
        keys = keys << np.uint64(range_bits) >> np.uint64(64 - RUN_BITS)
    starts = np.append(0, np.flatnonzero(np.diff(ranges)) + 1)
    for start, end in zip(starts, np.append(starts[1:], len(keys))):
        yield {"slice": number, "length": length, "range": int(ranges[start]), "size": end - start,
               "keys": _pack(np.diff(keys[start:end], prepend=np.uint64(0))), "own": _pack(own[start:end])}


def _add_up(requests: pa.Table) -> pa.Table:
    """The totals over all slices for one length and range; for contexts, whether the total is above zero."""
    rows = requests.to_pylist()
    contexts = rows[0]["length"] < 0
    keys = np.concatenate([np.cumsum(_unpack(r["keys"], r["size"], np.uint64), dtype=np.uint64) for r in rows])
    own = np.concatenate([_unpack(r["own"], r["size"], np.float32 if contexts else np.int64) for r in rows])
    keys, which = np.unique(keys, return_inverse=True)
    sums = np.bincount(which, own)
    sums = (sums > 0 if contexts else sums).astype(np.int64)
    found = np.split(sums[which], np.cumsum([r["size"] for r in rows])[:-1])
    figures = {"total": int(sums.sum()), "kinds": int((sums > 0).sum()), "once": int((sums == 1).sum())}
    return pa.Table.from_pylist(
        [{k: r[k] for k in ("slice", "length", "range", "size")} | {"sums": _pack(x)} | (dict.fromkeys(figures, 0) if i else figures)
         for i, (r, x) in enumerate(zip(rows, found))], _arrow_schema(_ANSWER))


def _exchange(slices: DataFrame, answers: DataFrame, send, name: str) -> DataFrame:
    """The answers to what ``send(SliceRuns)`` yields for each slice: length, sorted hashes and own figures."""
    words = slices.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    range_bits = max(0, int(words) // RANGE_WORDS).bit_length()

    def ask(texts: pa.Table, known: pa.Table) -> pa.Table:
        number = texts.column("slice")[0].as_py()
        return pa.Table.from_pylist([row for length, keys, own in send(SliceRuns(texts, known))
                                     for row in _by_range(number, length, keys, own, range_bits)], _arrow_schema(_REQUEST))

    requests = _with_answers(slices, answers).applyInArrow(ask, _REQUEST)
    return materialize(requests.groupBy("length", "range").applyInArrow(_add_up, _ANSWER), name)


def _with_answers(slices: DataFrame, answers: DataFrame):
    return slices.groupBy("slice").cogroup(answers.groupBy("slice"))


def count_runs(slices: DataFrame) -> DataFrame:
    """How often the runs of each slice occur in training texts."""
    answers = slices.sparkSession.createDataFrame([], _ANSWER)
    for lengths in ROUNDS:
        def send(runs: SliceRuns, lengths: tuple[int, ...] = lengths) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for length in lengths:
                places, keys, which = runs.asked_runs(length)
                yield length, keys, np.bincount(which, runs.training[places], len(keys)).astype(np.int64)

        answers = answers.unionByName(_exchange(slices, answers, send, "run-counts"))
    return answers


def choose_contexts(slices: DataFrame, counts: DataFrame, total: int, unseen: float) -> DataFrame:
    """Which contexts of each slice are states of the tree.

    A context's gain is summed over its occurrences, each of which is left out of the counts that judge it.
    """
    def send(runs: SliceRuns) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        share = runs.word_shares(total, unseen)
        for length, places, keys, which, n, seen in runs.contexts():
            itself, before, weight = runs.training[places], share[places], SMOOTHING[length - 1]
            share[places] = (np.maximum(seen - itself, 0) + weight * before) / (n - itself + weight)
            gain = np.where(itself, np.log(share[places] / before) - MIN_DIVERGENCE, 0)
            gains = np.bincount(which, gain).astype(np.float32)
            yield -length, keys, (gains.view(np.uint32) & np.uint32(0xFFFFFF00)).view(np.float32)  # 16 significant bits take less room

    return _exchange(slices, counts, send, "contexts")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every whole text, under the tree and under smoothed word frequencies.

    ``training`` says which rows the model learns from.  Tokens are words in
    lower case (A-Z) between ASCII white space, and one end.  Returns the id,
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (from word frequencies, 0.1 added to each)
    and ``score`` (from the tree).  Both treat all words that no training text
    holds as one symbol.

    Each row is scored by itself, also if it shares its id with others or has
    none.  A null or empty text is its end alone.  With no training rows every
    token is unknown, with a probability of one half.  Other columns are not
    returned.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    slices = materialize(slice_texts(rows), "slices")
    counts = count_runs(slices)
    total, distinct, once = counts.where("length = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "kinds", "once"))).first()
    unseen = (once + 0.5) / (total + 1)
    answers = counts.unionByName(choose_contexts(slices, counts, total, unseen))
    mass = float(np.log10(total + 0.1 * (distinct + 1)))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        runs = SliceRuns(texts, known)
        share = runs.word_shares(total, unseen)
        for length, places, _, which, n, seen in runs.contexts():
            kept = runs.answer(-length)[which] > 0
            places, weight = places[kept], SMOOTHING[length - 1]
            share[places] = (seen[kept] + weight * share[places]) / (n[kept] + weight)
        starts = np.cumsum(runs.n_tokens) - runs.n_tokens
        words = runs.counts[1][1:]
        return pa.table({
            "id": pc.list_flatten(texts.column("ids")), "n_tokens": runs.n_tokens, "n_known": np.add.reduceat((words > 0).astype(np.int64), starts),
            "base": np.add.reduceat(np.log10(words + 0.1), starts) - runs.n_tokens * mass, "score": np.add.reduceat(np.log10(share[1:]), starts)})

    id_type = rows.schema["id"].dataType.simpleString()
    scores = _with_answers(slices, answers).applyInArrow(score, f"id {id_type}, n_tokens long, n_known long, base double, score double")
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         F.col("base").alias("base_score"), "score")

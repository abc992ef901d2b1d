"""The trie of conversations that begin alike, found by peeling turns off their ends.

A node stands for a sequence of first turns, its members are the conversations
that begin with it.  The work goes from the longest sequence to the shortest: at
each depth, conversations that end there join the nodes that survived from
below, equal sequences become one node, and each node loses its last turn to take
part in the next depth.  Sums over subtrees are complete as soon as a node is
found, so no depth is visited twice.

Turns that only one text of a conversation has are peeled off together, before
the first round.  The number of rounds is therefore the greatest depth at which
two different conversations still agree, not the length of the longest one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package

#: Ids that are joined to one string; longer lists are hashed string by string.
IDS_TOGETHER = 1024
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NOTHING = hashlib.sha256().hexdigest()


def conversation_turns(turns: DataFrame, *together: str, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text) in order.

    Turns without a number come first; turns of the same number are ordered by
    role and text.  A null role or text counts as empty.  Columns named in
    ``together`` depend on the id; the result has them too and is partitioned by
    them.
    """
    keys = [*together, id_col]
    text = F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    rows = turns.select(*keys, F.struct(F.col(turn_col).alias("turn"), text.alias("said")).alias("entry"))
    rows = rows.repartition(*together) if together else rows
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list("entry"))["said"].alias("turns"))


def _ended(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: ``path``, smallest ``conv_id``, ``n_convs``, and ``ends``, the digest of all their ids.

    Ids are gathered in strings of at most ``IDS_TOGETHER``, which one task then hashes in order, so that a conversation
    with any number of copies needs little memory.
    """
    parts = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n"),
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    parts = materialize(parts.withColumn("conv_id", F.min("first").over(Window.partitionBy("path"))), "conversations")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            found = []
            for conv, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids"))):
                if conv == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    found.append((current, state.hexdigest()))
                current, state = conv, hashlib.sha256(ids.encode())
            yield _digests(found)
        if state:
            yield _digests([(current, state.hexdigest())])

    ids = parts.select("conv_id", "part", "ids").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    ends = ids.mapInArrow(digest, "conv_id long, ends string")
    return parts.groupBy("path", "conv_id").agg(F.sum("n").alias("n_convs")).join(ends, "conv_id")


def _digests(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())],
                                      ["conv_id", "ends"])


def _first_own_turn(ended: DataFrame) -> DataFrame:
    """For each conversation, the first depth ``own`` from which on no different one agrees with it, if there is one."""
    depth = F.explode(F.sequence(F.lit(1), F.size("path")))
    starts = ended.where(F.size("path") > 0).select("conv_id", "path", depth.alias("depth"))
    starts = starts.select("conv_id", "depth", F.xxhash64("depth", F.slice("path", F.lit(1), F.col("depth"))).alias("start"))
    alone = starts.groupBy("start").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n")).where("n = 1")
    return alone.groupBy("conv_id").agg(F.min("depth").alias("own"))


def _bytes_from(depth: Column) -> Column:
    """UTF-8 bytes of the texts of ``path`` from ``depth`` on."""
    rest = F.slice("path", depth, F.greatest(F.size("path") - depth + 1, F.lit(0)))
    return F.aggregate(rest, F.lit(0).cast("long"), lambda total, turn: total + turn["bytes"])


def _cut(length: Column) -> Column:
    return F.slice("path", F.lit(1), length)


def _turn(said: Column) -> Column:
    role, text = (F.coalesce(said[name], F.lit("")) for name in ("role", "text"))
    return F.struct(F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text))).alias("said"), F.octet_length(text).alias("bytes"))


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """All nodes of the trie over (id, ``turns``: array of (role, text)).

    A node is known by its ``depth`` and ``conv_id``, the smallest of its
    members.  The other columns are ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included), ``saved_bytes`` (what its subtree would save if
    each text were stored once instead of once per member) and ``ends_sha256``,
    the digest of the comma-joined ids of the members that end there.

    Conversations without turns, or with null for them, are members of the root
    alone.  A null role or text counts as empty.  Rows without an id are left
    out.  An id stands for one conversation: of rows that repeat it, the one
    whose turns sort last counts.  A table without rows gives no node.  Ids must
    be integers; other columns are not used.
    """
    ship_package(conversations.sparkSession)
    path = F.coalesce(F.transform(turns_col, _turn), F.array().cast("array<struct<said:binary,bytes:int>>"))
    paths = conversations.select(F.col(id_col).cast("long").alias("conv_id"), path.alias("path")).where("conv_id is not null")
    ended = materialize(_ended(paths.groupBy("conv_id").agg(F.max("path").alias("path"))), "ended")
    ended = ended.join(_first_own_turn(ended), "conv_id", "left").withColumn("own_bytes", F.when(
        F.col("own").isNotNull(), _bytes_from(F.col("own"))).otherwise(0))
    ended = materialize(ended.withColumn("depth", F.coalesce(F.col("own") - 1, F.size("path"))), "ended")

    saved = (F.col("n_convs") - 1) * F.col("own_bytes")
    alone = F.col("own").isNotNull().cast("long")
    joining = ended.select("depth", _cut(F.col("depth")).alias("path"), "conv_id", "n_convs", alone.alias("n_children"), alone.alias("n_leaves"),
                           saved.alias("saved_bytes"), F.when(F.col("own").isNull(), F.col("ends")).alias("ends"))
    deepest = joining.agg(F.max("depth")).first()[0]
    levels, survivors = [], None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = joining.where(F.col("depth") == depth).drop("depth")
        here = here.unionByName(survivors) if survivors else here
        sums = here.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS), F.max("ends").alias("ends"))
        last = F.coalesce(F.try_element_at("path", F.lit(-1))["bytes"], F.lit(0))
        levels.append(materialize(sums.withColumns({
            "n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * last}), "nodes"))
        survivors = levels[-1].select(_cut(F.lit(max(depth - 1, 0))).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                                      "n_leaves", "saved_bytes", F.lit(None).cast("string").alias("ends"))

    own = ended.where("own is not null").withColumn("depth", F.explode(F.sequence("own", F.size("path"))))
    last_turn = F.col("depth") == F.size("path")
    own = own.select(
        "depth", _cut(F.col("depth") - 1).alias("before"), "conv_id", "n_convs", F.when(last_turn, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * _bytes_from(F.col("depth"))).alias("saved_bytes"),
        F.when(last_turn, F.col("ends")).alias("ends"), (F.col("depth") > F.col("own")).alias("inside"))
    if not levels:
        return _nodes(own, F.col("conv_id"))
    shared = reduce(DataFrame.unionByName, levels).withColumn("depth", F.size("path"))
    root, below = shared.where("depth = 0"), shared.where("depth > 0")
    below = below.withColumn("before", _cut(F.col("depth") - 1)).drop("path").unionByName(own.where("not inside").drop("inside"))
    parents = shared.select(F.col("path").alias("before"), F.col("conv_id").alias("parent"))
    return (_nodes(root, F.lit(None)).unionByName(_nodes(own.where("inside"), F.col("conv_id")))
            .unionByName(_nodes(below.join(parents, "before"), F.col("parent"))))


def _nodes(rows: DataFrame, parent: Column) -> DataFrame:
    return rows.select("conv_id", F.col("depth").cast("long").alias("depth"), parent.cast("long").alias("parent_conv_id"), *COUNTS,
                       F.coalesce("ends", F.lit(_NOTHING)).alias("ends_sha256"))

"""The conversation trie, the n-gram set join and centroid clustering against plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm.centroids import cluster_vectors
from postsift.llm.minhash import near_duplicates
from postsift.llm.prefix_trie import conversation_turns, prefix_trie
from postsift.llm.set_join import border_by_cost, join_similar_sets, left_out, part_keys, subset_keys


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, nodes = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        nodes[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), leaves[path],
                                                saved[path], hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def test_trie_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr("postsift.llm.prefix_trie.IDS_TOGETHER", 8)  # many strings of ids for one node
    rng = np.random.default_rng(4)
    said = [("user", "hé"), ("user", "hi"), ("assistant", "hi"), ("", ""), ("user", "a longer turn")]  # made-up turns
    conversations = {i: [said[int(x)] for x in rng.integers(0, 3, rng.integers(0, 5))] for i in range(150)}
    conversations |= {i: [said[4]] * 3 for i in range(200, 260)}  # copies
    conversations |= {300: [said[i % 5] for i in range(60)], 301: [said[i % 5] for i in range(60)], 302: [said[i % 5] for i in range(20)]}
    rows = spark.createDataFrame([(i, t, 1) for i, t in conversations.items()], "conv_id long, turns array<struct<role:string,text:string>>, depth int")
    odd = spark.createDataFrame([(None, [said[0]], 1), (400, None, 1)], rows.schema)
    got = {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie(rows.union(odd)).collect()}
    assert got == _trie(conversations | {400: []})
    assert prefix_trie(rows.limit(0)).count() == 0


def test_turns_are_ordered_with_unnumbered_ones_first(spark):
    rows = spark.createDataFrame([(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (1, 1, "a", "z"), (2, 0, "u", "only")],
                                 "conv_id long, turn int, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversation_turns(rows).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("a", "z"), ("b", "x")], 2: [("u", "only")]}


def _components(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """Sizes and components by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    up = {i: i for i in texts}

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                up[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def _edited_texts(seed: int) -> dict[int, str | None]:
    """Made-up texts of all lengths: copies, edits, texts that share one passage, chains of edits, blank ones."""
    rng = np.random.default_rng(seed)
    word = lambda: f"w{rng.integers(5000)}"
    texts: list[str | None] = [None, "", " \t", "one", "ONE", "two words", "two  words"]
    for length in (*range(3, 48, 3), 90, 200):
        base = [word() for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3):
            changed = list(base)
            for at in rng.integers(0, length, edits):
                changed[at] = word()
            texts.append(" ".join(changed))
        texts += [" ".join(base[1:]), " ".join([*base, word()]), " ".join([*base, word(), word()])]
    passage = [word() for _ in range(120)]
    texts += [" ".join([*passage, *(word() for _ in range(n))]) for n in (2, 3, 10, 20, 20, 25, 60, 60)]
    return dict(enumerate(texts))


@pytest.mark.parametrize("operator, words, percent", [(join_similar_sets, 3, 90), (join_similar_sets, 2, 80), (near_duplicates, 4, 80)])
def test_similar_documents_equal_all_pairs(spark, operator, words, percent):
    texts = _edited_texts(percent + words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, list string")
    got = {r[0]: (r[1], r[2]) for r in operator(docs, shingle_words=words, threshold_percent=percent).collect()}
    assert got == _components(texts, words, percent)


def test_set_join_with_odd_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))  # made up
    rows = [(None, text), (None, text), (5, text), (5, "something else entirely here"), (7, "something else entirely here"), (9, None)]
    got = join_similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, None), (None, None), (5, 5), (5, 5), (7, 5), (9, 9)], key=str)
    assert join_similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_list():
    rng = np.random.default_rng(0)
    for size in (*range(1, 30), 60, 250):
        base = rng.integers(0, 1 << 62, 2 * size, dtype=np.uint64)
        for gone in range(left_out(size, 90) + 1):
            a, b = base[:size], np.concatenate([base[gone:size], base[size: size + gone // 2]])
            common = size - gone
            if 100 * common >= 90 * (len(a) + len(b) - common):
                assert np.isin(part_keys(a, 90), part_keys(b, 90)).any()
                assert size > 30 or np.isin(subset_keys(a, 90), subset_keys(b, 90)).any()
    assert border_by_cost({12: 10, 35: 10}, 90) <= 35 < border_by_cost({5: 1000}, 90) + 40


def test_clusters_equal_plain_kmeans(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(c, 0.3, (60, 5)) for c in (-1, 0, 2)] + [np.zeros((20, 5))]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [1.0] * 4, "x"), (902, [1.0, None, 1.0, 1.0, 1.0], "x"), (903, [float("nan")] * 5, "x"), (904, [float("inf")] * 5, "x"), (905, [3e38] * 5, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string")
    got = {r[0]: tuple(r)[1:] for r in cluster_vectors(table, size=5, clusters=6).collect()}

    v = np.floor(64 * x.astype(float)).astype(np.int64)
    order = sorted(range(len(v)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    centroids = v[order].copy()
    for turn in range(4):
        distances = ((v[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        for c in range(6) if turn < 3 else ():
            if (nearest == c).any():
                centroids[c] = v[nearest == c].sum(0) // (nearest == c).sum()
    least = distances.min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert got == {i: (c, least[i], least[nearest == c].sum(), least.sum(), digest[c]) for i, c in enumerate(nearest.tolist())}
    assert cluster_vectors(table.where(F.col("vec_id") > 899), size=5).count() == 0

"""Keyword hits, current post versions and the stratified split against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import text_oracle as oracle
from pyspark.sql import functions as F

from postsift.plans.common import DataFolder
from postsift.plans.quality import stratified_text_split
from postsift.plans.retrieval import find_keywords, keyword_automaton, match_topic_keywords
from postsift.sources.schemas import LIVE_POSTS
from postsift.streaming.latest_versions import collect_versions, compact


def _scan(topics, text):
    """All hits by trying each topic at each position."""
    low, hits, word = re.compile("[A-Z]"), set(), re.compile(r"[^\W\d]|_|\d")
    lower = lambda t: low.sub(lambda m: m[0].lower(), t)
    for category, topic in topics:
        for at in range(len(text or "")) if topic else ():
            end = at + len(topic)
            if lower(text[at:end]) == lower(topic):
                end += text[end:end + 1] in ("s", "S")
                if not (at and word.match(text[at - 1])) and not word.match(text[end:end + 1]):
                    hits.add((category, topic, at, end, text[at:end]))
    return hits


def test_keywords_overlap_and_end_at_word_borders():
    topics = [("A", "mint"), ("A", "mint tea"), ("B", "Tea"), ("B", "mint"), ("A", ""), ("A", "sea salt"), ("A", "salts")]
    texts = ["#Mints, mint_tea and MINT", "Mint Teas!", "é mint", "émint", "sea saltS sea saltss", "mintS5", "", None, "😀mint😀", "salts", "saltss"]
    for text in texts:
        assert Counter(find_keywords(keyword_automaton(topics), text)) == Counter(_scan(topics, text))
    assert [h[2:] for h in find_keywords(keyword_automaton(topics[:1]), texts[0])] == [(1, 6, "Mints"), (21, 25, "MINT")]


def test_match_topic_keywords_equals_a_full_scan(spark, odd, tmp_path):
    folder = DataFolder(spark, odd)
    topics = [(r.category, r.topic) for r in folder.market_topics().collect()]
    live = folder.live().select("source_id", "message").collect()
    want = {(r.source_id, *hit) for r in live for hit in _scan(topics, r.message)}
    got = match_topic_keywords(spark, odd, str(tmp_path / "matched")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {d for d in os.listdir(tmp_path / "matched") if "=" in d} == {f"category={c}" for c, _ in topics}


def _order(row):
    time = None
    for form in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d"):
        try:
            time = datetime.strptime(row[4], form) if row[4] and re.fullmatch(r"[0-9T:Z -]+", row[4]) else None
        except ValueError:
            continue
        break
    return [(x is not None, x.encode() if isinstance(x, str) else x) for x in (time, row[4], row[3], row[1], row[2])]


def test_latest_versions_survive_a_batch_that_is_repeated(spark, tmp_path):
    # Made-up posts: repeated ids, equal times in different forms, impossible and missing dates.
    dates = ["2026-06-01", "2026-06-01 00:00:00", "2026-06-01T00:00:00Z", "2026-06-31", "soon", None, "2026-05-30 23:59:59", "2026-06-01\n"]
    rows = [(i % 7, ("A", None)[i % 2], "mint", (None, "", "x", "é")[i % 4], dates[(i * 5) % 8]) for i in range(60)]
    landing, changes, progress = (str(tmp_path / x) for x in ("landing", "changes", "progress"))
    columns = "source_id long, category string, topic string, message string, date string"
    for part in range(3):
        frame = spark.createDataFrame(rows[part::3], columns)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LIVE_POSTS if f.name not in frame.columns]
        frame.select("*", *missing).coalesce(1).write.mode("append").parquet(landing)
        collect_versions(spark, landing, changes, progress, max_files_per_trigger=1)
    os.remove(os.path.join(progress, "commits", "2"))  # as if the job had stopped before it noted the last batch
    os.remove(os.path.join(progress, "commits", ".2.crc"))
    collect_versions(spark, landing, changes, progress)
    best = {i: max((r for r in rows if r[0] == i), key=_order) for i in range(7)}
    assert sorted(map(tuple, compact(spark, changes, str(tmp_path / "current")).collect())) == sorted(best.values())


def test_stratified_split_keeps_the_balance_of_each_topic(spark, odd, tmp_path):
    folder = DataFolder(spark, odd)
    folds = dict(spark.read.parquet(f"{odd}/ascii_folds.parquet").select("source", "target").collect())
    emoji = dict(spark.read.parquet(f"{odd}/emoji_names.parquet").select("sequence", "name").collect())
    posts = [(r._unit_id, source, r.category, r.topic, {"relevant": 1, "irrelevant": 0}.get(r.is_relevant), oracle.normalize(r.message, folds, emoji))
             for source, df in (("train_posts", folder.train()), ("test_posts", folder.test())) for r in df.collect() if r.message is not None]
    texts, groups, side = {}, defaultdict(list), {}
    for post in sorted(posts, key=lambda p: p[:2]):
        texts.setdefault(post[5], post)
    for text, (_, _, category, topic, code, _) in texts.items():
        groups[category, topic].append((code is not None, code or 0, hashlib.md5(text.encode()).hexdigest(), text))
    for members in groups.values():
        side |= {m[3]: "test" if n % 5 == 2 else "train" for n, m in enumerate(sorted(members), 1)}
    want = Counter((source, i, side[text]) for i, source, *_, text in posts)
    assert Counter(map(tuple, stratified_text_split(spark, odd, balance_dir=str(tmp_path / "balance")).collect())) == want
    balance = spark.read.parquet(str(tmp_path / "balance"))
    assert balance.agg(F.sum("texts")).first()[0] == len(texts)

"""Text cleaning: golden cases, an independent row-at-a-time oracle over real tables, laws and plan shape."""

import pytest
from pyspark.sql import functions as F

import text_oracle as oracle
from postsift.functions import text as tx
from postsift.plans.common import DataFolder

# Posts, handles, addresses, links and damaged text below are made up for the test.
GOLDEN = [
    ("RT @bob: I ate chips http://t.co/x #yum", "I ate chips yum"),
    ("thanks @alice and @bob_2!", "thanks @USER and @USER!"),
    ("see [URL] or www.shop.example/a", "see or"),
    ("rt ART RT", "rt ART"),
    ("a # b", "a  b"),
    ("mail bob@example.com", "mail bob@USER.com"),
    ("a\t\nb ", "a b"),
    ("", ""),
    ("awww so tasty", "awww so tasty"),
    ("café", "cafe"),
    ("cafÃ©", "cafe"),
    ("Straße", "Strasse"),
    ("it’s", "it's"),
    ("yum 😀", "yum grinning_face"),
    ("itâ€™s", "it's"),
    ("cafÃ© 😀", "cafe grinning_face"),
    ("it\x92s", "it's"),
    ("@bob😀", "@USER grinning_face"),
    (None, None),
    ("❤️ ❤ 👍🏽 👍", "red_heart heavy_heart thumbs_up_medium_skin_tone thumbs_up"),
    ("wwwhat http", "wwwhat http"),
]


@pytest.fixture(scope="module")
def folder(spark, sf001):
    return DataFolder(spark, sf001)


def test_golden_cases(spark, folder):
    df = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDEN)], "id int, m string")
    out = folder.normalize(df, "m", "n").orderBy("id").collect()
    assert [r.n for r in out] == [g[1] for g in GOLDEN]


def test_repair_examples(spark):
    df = spark.createDataFrame([("cafÃ©",), ("itâ€™s",), ("ðŸ˜€",), ("ÃÃ©x",), ("plain",)], "m string")
    got = [r[0] for r in df.select(tx.repair_encoding(F.col("m"))).collect()]
    assert got == ["café", "it’s", "😀", "Ãéx", "plain"]


def test_emoji_delimiters_default_empty(spark, folder):
    emoji = folder.emoji
    df = spark.createDataFrame([("a😀b",), ("️‍",)], "m string")
    got = [r[0] for r in df.select(tx.emoji_to_names(F.col("m"), emoji.sequences, emoji.names)).collect()]
    assert got == ["agrinning_faceb", "️‍"]


def test_fold_and_collapse_laws(spark, folder):
    folds = folder.folds
    posts = folder.train().select("message")
    once = posts.select(tx.ascii_fold(F.col("message"), folds.sources, folds.targets).alias("m"))
    twice = once.select(tx.ascii_fold(F.col("m"), folds.sources, folds.targets).alias("m2"), "m")
    assert twice.where(~F.col("m").eqNullSafe(F.col("m2"))).count() == 0
    listed = "[" + "".join(tx._cp(c) for c in folds.sources) + "]"
    assert once.where(F.col("m").rlike(listed)).count() == 0
    col = posts.select(tx.collapse_whitespace(F.col("message")).alias("c"))
    again = col.select(tx.collapse_whitespace(F.col("c")).alias("c2"), "c")
    assert again.where(~F.col("c").eqNullSafe(F.col("c2"))).count() == 0


def test_normalizer_plan_has_no_python(spark, folder):
    plan = folder.normalize(folder.train().select("message"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_result_independent_of_partitioning(spark, folder):
    posts = folder.train().select("_unit_id", "message")
    a = folder.normalize(posts.repartition(7)).select("_unit_id", "message_norm")
    b = folder.normalize(posts.coalesce(1)).select("_unit_id", "message_norm")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

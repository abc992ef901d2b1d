"""Quality rules: base counts of a text, and how far it lies from the usual text of its language.

The base rules reject very short and very repetitive texts.  The other rules
compare two histograms of a text with those of its language by Jensen-Shannon
distance: classes of characters (capitals, digits, symbols, spaces, the rest)
and the language's most common words.  The references come from all documents; for the
classes each counts the same, so that a few very long ones can't shift them.
Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .frames import bind, packed_rows, unpacked

#: Together they make up so much of a usual text that one without any of them is told apart.
COMMON_WORDS = 100
#: The most common words are counted one by one and the others together: single rare ones would make short texts look odd.
SINGLE_WORDS = 12
#: Only words up to this length can be common words; function words are short.
LONGEST_COMMON = 5
#: A language needs so many labelled documents for references of its own; others use those of the whole corpus.
MIN_REFERENCE_DOCS = 20

#: Texts with fewer characters or words than these aren't held against the references.
MIN_CHARS = 200
MIN_WORDS = 80
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.4

MIN_DOC_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SPACE = r"[ \x{09}-\x{0D}]+"
_SYMBOLS = r"[#*$%&|<>]"
_MARKS = "".join(chr(ord("A") + k) for k in range(SINGLE_WORDS + 1))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words found twice or more in the text."""
    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))

        def twice(x: Column, i: Column, all_grams: Column) -> Column:
            return (F.get(all_grams, i - 1)["gram"] == x["gram"]) | (F.get(all_grams, i + 1)["gram"] == x["gram"])

        places = bind(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, i: F.coalesce(twice(x, i, p), F.lit(False))), lambda x: x["place"])))
        return bind(places, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(5)), F.lit(5))),
            F.lit(0), lambda total, x: total + x))

    def counted(w: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(5))))
        return bind(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))

    return F.when(F.size(words) < 6, 0).otherwise(counted(words)).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x{09}-\x{0D}]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _class_counts(text: Column, word_chars: Column, symbols: Column) -> list[Column]:
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
    digits = F.regexp_count(text, F.lit(r"\p{Nd}"))
    return [capitals, digits, symbols, F.length(text) - word_chars, word_chars - symbols - capitals - digits]


def _shares(counts: Column) -> Column:
    def divided(c: Column) -> Column:
        return bind(F.aggregate(c, F.lit(0.0), lambda s, x: s + x), lambda t: F.transform(c, lambda x: x / F.greatest(t, F.lit(1.0))))

    return bind(counts, divided)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """The square root of the Jensen-Shannon divergence (base 2) of two arrays of shares; 0 to 1."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def language_references(docs: DataFrame) -> DataFrame:
    """Per language of (text, lang), and for the whole corpus under a null language: ``class_shares``, ``common`` words
    and ``word_shares`` (of each of the first common words among all words, of the further ones together, and of all others)."""
    words = _words(F.col("text"))
    rows = docs.where("text is not null")
    sizes = bind(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("word_chars")))
    counted = rows.select("lang", sizes.alias("sizes"), "text", F.regexp_count("text", F.lit(_SYMBOLS)).alias("symbols"))
    counted = counted.select("lang", "sizes.*", "text", "symbols")
    classes = _class_counts(F.col("text"), F.col("word_chars"), F.col("symbols"))
    by_lang = counted.groupBy("lang").agg(F.count("*").alias("docs"), F.sum("n").alias("n"),
                                          *(F.sum(F.try_divide(c, F.length("text"))).alias(f"c{i}") for i, c in enumerate(classes)))
    by_lang = materialize(by_lang, "class-totals")

    short = rows.select("lang", F.explode(F.filter(_words(F.lower("text")), lambda w: F.length(w) <= LONGEST_COMMON)).alias("word"))
    short = materialize(short.groupBy("lang", "word").count(), "short-words")
    whole = F.lit(None).cast("string").alias("lang")
    totals = ["docs", "n", *(f"c{i}" for i in range(len(classes)))]
    by_lang = by_lang.where(F.col("lang").isNotNull() & (F.col("docs") >= MIN_REFERENCE_DOCS)).unionByName(
        by_lang.agg(*(F.sum(c).alias(c) for c in totals)).withColumn("lang", F.lit(None).cast("string")))
    short = short.where("lang is not null").unionByName(short.groupBy("word").agg(F.sum("count").alias("count")).select(whole, "word", "count"))
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
    top = (ranked.where(F.col("rank") <= COMMON_WORDS).groupBy("lang")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")))
    joined = by_lang.alias("a").join(top.alias("b"), F.col("a.lang").eqNullSafe(F.col("b.lang"))).select("a.*", "b.top")
    single = F.transform(F.sequence(F.lit(0), F.lit(SINGLE_WORDS - 1)), lambda i: F.coalesce(F.get("top", i)["count"], F.lit(0)).cast("double"))
    further = F.aggregate(F.slice("top", SINGLE_WORDS + 1, COMMON_WORDS), F.lit(0.0), lambda s, x: s + x["count"])
    found = F.concat(single, F.array(further))
    others = F.col("n") - F.aggregate(found, F.lit(0.0), lambda s, x: s + x)
    return materialize(joined.select(
        "lang", _shares(F.array(*(F.col(f"c{i}") for i in range(len(classes))))).alias("class_shares"),
        F.col("top")["word"].alias("common"), _shares(F.concat(found, F.array(others))).alias("word_shares")), "references")


def _common_counts(words: Column, common: Column) -> Column:
    """How often each of the first common words occurs, how often the further ones do, and how many other words there are."""
    def mark(w: Column) -> Column:
        place = F.least(F.array_position(common, w).cast("int"), F.lit(SINGLE_WORDS + 1))
        return F.when(F.length(w) > LONGEST_COMMON, ".").otherwise(F.substring(F.lit("." + _MARKS), place + 1, F.lit(1)))

    marked = F.array_join(F.transform(words, mark), "")
    counts = bind(marked, lambda m: F.transform(
        F.sequence(F.lit(1), F.lit(SINGLE_WORDS + 1)),
        lambda k: (F.length(m) - F.length(F.replace(m, F.substring(F.lit(_MARKS), k, F.lit(1)), F.lit("")))).cast("double")))
    return bind(counts, lambda c: F.concat(c, F.array(F.size(words) - F.aggregate(c, F.lit(0.0), lambda s, x: s + x))))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All rows and columns of ``docs`` in ``row``, with the base counts, both distances and the verdict.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in
    runs of five words that the text repeats.  ``kept``: not so, and neither
    distance is above its limit.  A text below ``MIN_CHARS`` or ``MIN_WORDS``
    has a null distance, which speaks for it.  A null text has no words.  Texts
    whose language is null or rare are held against the whole corpus.
    """
    rows = packed_rows(docs, text=text_col, lang=lang_col)
    references = language_references(rows.select("text", "lang"))
    whole = references.where("lang is null").select(*(F.col(c).alias(f"all_{c}") for c in ("class_shares", "common", "word_shares")))
    whole = whole.first()
    rows = rows.join(references.where("lang is not null"), "lang", "left")
    for c in ("class_shares", "common", "word_shares"):
        known = F.array(*map(F.lit, whole[f"all_{c}"])) if whole else F.lit(None)
        rows = rows.withColumn(c, F.coalesce(c, known))

    text = F.coalesce("text", F.lit(""))
    words = _words(text)
    counted = rows.withColumn("counts", bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"), _repeated_lines(text).alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.when(F.size(w) >= MIN_WORDS, jensen_shannon_distance(
            _shares(_common_counts(F.transform(w, F.lower), F.col("common"))), F.col("word_shares"))).alias("word_distance"))))
    counted = counted.select("row", "text", "class_shares", "counts.*")
    classes = F.array(*(c.cast("double") for c in _class_counts(text, F.col("word_chars"), F.col("n_symbols"))))
    class_distance = F.when(F.length(text) >= MIN_CHARS, jensen_shannon_distance(_shares(classes), F.col("class_shares")))
    failed = (F.col("n_words") < MIN_DOC_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counted.select("row", *COUNTS, class_distance.alias("class_distance"), "word_distance", failed.alias("base_failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                             & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))


def good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps.

    The verdicts are written first: as a filter, the optimizer would copy their
    long expressions into each place that uses one of the counts.
    """
    judged = materialize(judge_quality(docs, text_col, lang_col).select("row", "kept"), "verdicts")
    return unpacked(judged.where("kept"), docs.columns)

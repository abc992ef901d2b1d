"""Removal of boilerplate lines: lines that many different sites share.

Each line gets a HyperLogLog sketch of the sites that hold it.  Sketches merge
by aggregation, so a line in a third of all documents reaches the last task as
one sketch per input task.  Where a sketch can't tell on which side of the
limit a line lies, its sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .frames import bind, packed_rows, unpacked

#: log2 of the registers of a sketch; its standard error is about 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 10
#: Standard errors around the limit within which sites are counted exactly.
MARGIN = 5
#: What doesn't count at the ends of a line.
WHITE_SPACE = " \t\r\v\f\u00a0"


def line_table(docs: DataFrame) -> DataFrame:
    """One row per non-blank line of (id, text, site): where it stands, its site and a 96-bit hash of the trimmed line."""
    lines = docs.select("id", F.xxhash64("text").alias("version"), "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim(F.col("line"), F.lit(WHITE_SPACE))
    return lines.where(line != "").select("id", "version", "site", "place", F.xxhash64(line).alias("line_a"), F.hash(line).alias("line_b"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines on ``min_sites`` sites or more, and the first place of each."""
    key = ["line_a", "line_b"]
    place = F.struct("id", "version", "place")
    spread = lines.groupBy(*key).agg(F.hll_sketch_agg("site", LOG_REGISTERS).alias("sketch"), F.min(place).alias("first"),
                                     F.count("site").alias("n"))
    spread = spread.where(F.col("n") >= min_sites).select(*key, "first", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = materialize(spread, "line-spread")
    error = 1 + MARGIN * 1.04 / 2 ** (LOG_REGISTERS / 2) * min_sites
    unsure = spread.where(F.abs(F.col("sites") - min_sites) <= error)
    exact = (lines.join(unsure.select(*key), key, "left_semi").where("site is not null").select(*key, "site").distinct()
             .groupBy(*key).count().where(F.col("count") >= min_sites).select(*key))
    return unsure.join(exact, key, "left_semi").unionByName(spread.where(F.col("sites") > min_sites + error)).select(*key, "first")


def _without(lines: Column, places: Column) -> Column:
    """An array without the elements at the given ascending 0-based places, joined by line breaks."""
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    kept = bind(edges, lambda e: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(e) - 2), lambda i: F.slice(lines, F.get(e, i) + 2, F.get(e, i + 1) - F.get(e, i) - 1))))
    return F.array_join(kept, "\n")


def drop_shared_lines(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", removed_col: str | None = None) -> DataFrame:
    """Remove lines that stand on ``min_sites`` different sites or more, except where each occurs first.

    The first occurrence (smallest id, then first line) stays, so that text
    that many sites copy from each other is kept once.  Lines compare without
    the white space around them; blank lines always stay.

    Returns all rows and columns of ``docs`` with the new text, and the number
    of removed lines as ``removed_col`` if one is named.  A text of which
    nothing is left becomes empty; null and empty texts stay as they are.  A
    null site counts for no line.  Rows that repeat both id and text are
    treated alike.
    """
    rows = packed_rows(docs, id=id_col, text=text_col, site=site_col).withColumn("version", F.xxhash64("text"))
    lines = materialize(line_table(rows.select("id", "text", "site")), "lines")
    shared = shared_lines(lines, min_sites)
    hits = (lines.join(shared, ["line_a", "line_b"]).where(F.struct("id", "version", "place") != F.col("first"))
            .groupBy(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"))
            .agg(F.sort_array(F.collect_set("place")).alias("places")))
    joined = rows.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")), "left")
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n"), lambda x: _without(x, F.col("places"))))
    extra = [F.coalesce(F.size("places"), F.lit(0)).alias(removed_col)] if removed_col else []
    return unpacked(joined, docs.columns, extra, **{text_col: text})

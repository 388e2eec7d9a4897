"""Removing lines that many sites share.

For every distinct line a HyperLogLog sketch counts the sites it stands on;
sketches merge, so a very common line is reduced to one small row in each task
before anything is shuffled. Lines whose estimate lies near the threshold are
counted exactly before a decision is made.

The lines of a page that was copied to many sites stand on many sites too, but
always in the same company. So a line also has to stand next to as many different
texts. What counts as such a text are the lines of a page that are not shared. A
line with some changed words doesn't count either: it begins or ends like a shared
line that is missing from the page. Pages without a line of their own are taken for
copies of one page, whatever they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.common import read_parquet_table, stored

# Sites on which a line has to stand to count as boilerplate.
MIN_SITES = 10

# Relative error within which an estimate is checked by an exact count; sketches
# of 2**SKETCH_LOG2 registers stay within it by many standard errors.
NEAR = 0.25
SKETCH_LOG2 = 11

# Characters at either end by which a line with a changed word is recognised.
END_CHARS = 12


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null if blank."""
    trimmed = _trimmed(line)
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _line_keys(line: Column) -> Column:
    """Hashes of a line and of its two ends."""
    trimmed = _trimmed(line)
    head, tail = F.substring(trimmed, 1, END_CHARS), F.right(trimmed, F.lit(END_CHARS))
    return F.struct(_line_key(line).alias("line"), F.xxhash64(head, F.lit(0)).alias("head"), F.xxhash64(tail, F.lit(1)).alias("tail"))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` of every line hash in ``lines(line, site)`` that stands on at
    least ``min_sites`` distinct sites. Rows without a site count for none."""
    spread = lines.filter("line is not null and site is not null")
    sketches = stored(
        spread.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2)).alias("sketch"))
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR)),
        "line-spread",
    )
    near = sketches.filter(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = spread.join(near, "line", "left_semi").distinct().groupBy("line").count().filter(F.col("count") >= min_sites)
    return exact.select("line").union(sketches.filter(F.col("sites") > min_sites * (1 + NEAR)).select("line"))


def _changed_lines(own: DataFrame, held: DataFrame) -> DataFrame:
    """``(page, line)`` for lines in ``own`` with an end that more shared lines have than
    stand on the page. ``held`` has the shared lines of each page."""
    ends = lambda df: df.select("*", F.explode(F.array("head", "tail")).alias("end"))
    known = stored(ends(held.select("line", "head", "tail").distinct()).groupBy("end").agg(F.count_distinct("line").alias("known")), "shared-ends")
    alike = ends(own).join(known, "end").select("page", "line", "end", "known")
    here = ends(held).groupBy("page", "end").agg(F.count_distinct("line").alias("here"))
    return alike.join(here, ["page", "end"], "left").filter("known > coalesce(here, 0)").select("page", "line").distinct()


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` of every shared line that stands next to ``min_sites`` different texts,
    given ``lines(page, site, line, head, tail)``. Repeated rows change nothing."""
    shared = stored(shared_lines(lines.select("line", "site"), min_sites), "shared-lines")
    held = stored(lines.join(shared, "line").select("page", "line", "head", "tail").distinct(), "shared-places")
    # Other pages have no part in the decision.
    own = lines.join(shared, "line", "left_anti").select("page", "line", "head", "tail")
    own = stored(own.join(held.select("page").distinct(), "page", "left_semi").distinct(), "own-lines")
    company = own.join(_changed_lines(own, held), ["page", "line"], "left_anti").groupBy("page").agg(F.bit_xor("line").alias("company"))
    beside = held.join(company, "page", "left").select("line", F.coalesce("company", F.lit(0)).alias("company"))
    return beside.distinct().groupBy("line").count().filter(F.col("count") >= min_sites).select("line")


def remove_shared_lines(df: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """``df`` without the lines that stand on ``min_sites`` sites or more, next to
    as many different texts.

    They go whatever their share of a text, which may be left empty, and also from
    pages that hold nothing else. A line that stands on such pages alone stays.
    Other lines and their line breaks are untouched; so are null texts, and no row
    is dropped. Rows without a site count for no site. A repeated row is treated
    like the first. A column ``n_removed`` counts the lines taken out of each text.
    """
    keys = F.explode(F.array_distinct(F.transform(F.split(F.col(text), "\n"), _line_keys))).alias("keys")
    on = F.col(site).cast("string")
    rows = df.select(F.col(key).alias("doc"), on.alias("site"), F.xxhash64(on, F.col(text)).alias("page"), keys)
    lines = stored(rows.select("doc", "site", "page", "keys.*").filter("line is not null"), "lines")
    # By key alone: rows that share a key share the list, which is still one of shared lines.
    found = lines.join(boilerplate_lines(lines, min_sites), "line").groupBy("doc").agg(F.collect_set("line").alias("shared"))

    kept = [c for c in df.columns if c != "n_removed"]
    joined = df.select(F.struct(*kept).alias("row")).join(found, F.col(f"row.`{key}`").eqNullSafe(F.col("doc")), "left")
    body = F.col(f"row.`{text}`")
    parts = F.split(body, "\n")
    rest = F.filter(parts, lambda x: ~F.coalesce(F.array_contains("shared", _line_key(x)), F.lit(False)))
    marked = joined.withColumn("rest", F.when(F.col("shared").isNotNull(), rest))
    change = F.col("rest").isNotNull()
    columns = [F.when(change, F.array_join("rest", "\n")).otherwise(body).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in kept]
    return marked.select(*columns, F.when(change, F.size(parts) - F.size("rest")).otherwise(0).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines shared across sites."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs)

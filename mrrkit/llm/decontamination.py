"""Finding benchmark passages in training documents by winnowing.

Every text is reduced to fingerprints: of each ``WINDOW - GRAM + 1`` neighbouring
word 5-grams, the smallest hash. Two texts that share ``WINDOW`` words in a row
share all 5-grams in them, so they share that smallest hash as well: no shared
passage of that length can be missed. Documents and benchmark items are joined
on fingerprints, and around each hit the full windows are compared.

Everything here is a DataFrame expression; no text leaves the JVM. Arrays that
an expression computes are exploded with ``explode_outer``: for ``explode`` Spark
adds a filter on the array's size, and evaluates all of it once for each word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.common import read_parquet_table, stored

# A word is a run of ASCII digits, ASCII letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words in a row that count as a shared passage.
WINDOW = 10

# Words in a hashed gram.
GRAM = 5


def _lowered(text: Column) -> Column:
    """ASCII letters in lower case; others keep theirs."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_list(text: Column) -> Column:
    """Words of a text; none for a null text."""
    return F.coalesce(F.regexp_extract_all(_lowered(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _grams(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, in order. ``words`` has to be a
    column of the input, not an expression, or each run would evaluate it."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.xxhash64(F.lit(length), F.slice(words, i, length))
    )
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def _winnowed(grams: Column) -> Column:
    """Smallest hash of each ``WINDOW - GRAM + 1`` grams in a row."""
    width = WINDOW - GRAM + 1
    lowest = F.transform(F.sequence(F.lit(1), F.size(grams) - width + 1), lambda i: F.array_min(F.slice(grams, i, width)))
    return F.when(F.size(grams) >= width, F.array_distinct(lowest)).otherwise(F.array().cast("array<bigint>"))


def _with_fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """Adds ``prints`` to a table with ``words``: the winnowed grams, and all
    runs of the lengths ``short``, for items that are shorter than a window."""
    grams = df.withColumn("grams", _grams(F.col("words"), GRAM))
    return grams.withColumn("prints", F.concat(_winnowed(F.col("grams")), *(_grams(F.col("words"), n) for n in short)))


def _item_windows(items: DataFrame) -> DataFrame:
    """``(item, length, w1, w2)``: two hashes of each window of each item."""
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = items.filter(F.size("words") > 0).select(
        "item", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at")
    )
    run = F.slice("words", F.col("at"), F.col("length"))
    return starts.select("item", "length", F.xxhash64(run).alias("w1"), F.hash(run).alias("w2")).distinct()


def _suspect_windows(suspects: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` words that hold a fingerprint hit."""
    if length == WINDOW:
        width = WINDOW - GRAM + 1
        near = suspects.withColumn("marks", F.transform("grams", lambda g: F.array_contains("hits", g)))
        found = lambda i: F.array_contains(F.slice("marks", i, width), True)
    else:
        near = suspects.withColumn("marks", F.transform(_grams(F.col("words"), length), lambda g: F.array_contains("hits", g)))
        found = lambda i: F.element_at("marks", i)
    last = F.size("words") - length + 1
    starts = F.explode_outer(F.when(last > 0, F.filter(F.sequence(F.lit(1), last), found)))
    run = F.slice("words", F.col("at"), length)
    return near.select("*", starts.alias("at")).select(
        "doc", "text_hash", "at", F.lit(length).alias("length"), F.xxhash64(run).alias("w1"), F.hash(run).alias("w2")
    )


def shared_passages(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Texts of ``df`` that hold a passage of ``benchmark``.

    A passage is ``WINDOW`` words in a row of an item, or all words of a shorter
    item. One row for each such text: ``doc`` (its key), ``text_hash``,
    ``n_hit`` (words inside a passage) and ``items`` (ids of the items, as
    sorted strings). Texts and items without words match nothing; an item
    without an id counts as one named ``""``.
    """
    items = stored(
        benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), word_list(F.col(item_text)).alias("words")),
        "benchmark-words",
    )
    # At most WINDOW - 1 numbers.
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).filter(f"n > 0 and n < {WINDOW}").distinct().collect())
    item_prints = stored(_with_fingerprints(items, short).select(F.explode_outer("prints").alias("print")).distinct(), "benchmark-prints")
    item_windows = stored(_item_windows(items), "benchmark-windows")

    docs = df.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    read = docs.select("doc", "text_hash", word_list(F.col("text")).alias("words"))
    prints = _with_fingerprints(read, short).select("doc", "text_hash", F.explode_outer("prints").alias("print"))
    hits = prints.join(item_prints, "print").groupBy("doc", "text_hash").agg(F.collect_set("print").alias("hits"))

    same = F.expr("d.doc <=> h.doc and d.text_hash = h.text_hash")
    suspects = docs.alias("d").join(hits.alias("h"), same).select("d.doc", "d.text_hash", "h.hits", word_list(F.col("d.text")).alias("words"))
    suspects = stored(suspects.withColumn("grams", _grams(F.col("words"), GRAM)), "suspect-texts")
    windows = _suspect_windows(suspects, WINDOW)
    for length in short:
        windows = windows.union(_suspect_windows(suspects, length))
    spans = (
        windows.join(item_windows, ["length", "w1", "w2"])
        .groupBy("doc", "text_hash")
        .agg(F.collect_set(F.struct("at", "length")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    return spans.select("doc", "text_hash", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")


def remove_contaminated(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``df`` without a passage of ``benchmark``; columns as they are."""
    found = shared_passages(df, benchmark, key, text)
    same = df[key].eqNullSafe(found["doc"]) & (F.xxhash64(df[text]) == found["text_hash"])
    return df.join(found, same, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, how many of them lie inside a benchmark
    passage, and a digest of the ids of the items found, for comparing reports
    of different runs."""
    docs = read_parquet_table(spark, data_dir, "documents")
    found = shared_passages(docs, read_parquet_table(spark, data_dir, "benchmark"))
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("hash"),
        F.coalesce(F.regexp_count(_lowered(F.col("text")), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0))
    return counted.join(found, counted["doc_id"].eqNullSafe(found["doc"]) & (F.col("hash") == F.col("text_hash")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )

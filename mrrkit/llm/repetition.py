"""Repetition inside texts, found with suffix arrays over words.

Sorting all suffixes of a text puts repeats next to each other; the longest
common prefix of two neighbours is a repeat that cannot be extended. The union
of the long ones gives the share of a text that is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.common import read_parquet_table, slices

# A text fails when repeats of REPEAT_WORDS words or more cover over MAX_COVERED
# of its words, or one repeat has over MAX_REPEAT words.
REPEAT_WORDS = 10
MAX_COVERED = 0.2
MAX_REPEAT = 100

# Words in a window that counts as repeated when it is found twice.
WINDOW_WORDS = 5
BATCH_BYTES = 4 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, split at ASCII white space, and how many words
    come before each text (one number more than texts)."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    full = pc.not_equal(words, "")  # white space at either end leaves an empty one
    counts = np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return words.filter(full), np.concatenate([[0], np.cumsum(counts)])


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``keys``, and the place in it where each one's equals begin."""
    order = np.argsort(keys)
    values = keys[order]
    starts = np.maximum.accumulate(np.where(np.concatenate([[True], values[1:] != values[:-1]]), np.arange(len(keys)), 0))
    return order, starts


def repeat_lengths(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run beginning there that also
    stands elsewhere in the same text. ``words`` are integers, texts end to end;
    ``starts`` as from :func:`split_words`.

    Suffixes are sorted by their first 1, 2, 4, ... words. Only those that are
    still tied go to the next step.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(starts[1:], sizes) - np.arange(n)
    order, place = _ranks(text * (int(words.max()) + 1) + words)
    rank = np.empty(n, np.int64)
    rank[order] = place
    levels, width = [rank.copy()], 1
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied):
        after = np.where(left[tied] > width, rank[np.minimum(tied + width, n - 1)] + 1, 0)
        order, place = _ranks(rank[tied] * (n + 1) + after)
        group = rank[tied][order]
        first = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(tied)), 0))
        rank[tied[order]] = group + place - first
        levels.append(rank.copy())
        width *= 2
        tied = tied[np.bincount(rank[tied], minlength=n)[rank[tied]] > 1]

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Neighbours whose first words agree, and how far they agree.
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b, common = suffixes[pair], suffixes[pair + 1], np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.minimum(left[a], left[b]) - common >= 1 << k
        x, y = np.minimum(a + common, n - 1), np.minimum(b + common, n - 1)
        common += np.where(inside & (levels[k][x] == levels[k][y]), 1 << k, 0)
    out = np.zeros(n, np.int64)
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return out


def covered_words(lengths: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """Words of each text inside repeats of at least ``least`` words."""
    at = np.flatnonzero(lengths >= least)
    change = np.bincount(at, minlength=len(lengths) + 1) - np.bincount(at + lengths[at], minlength=len(lengths) + 1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return inside[starts[1:]] - inside[starts[:-1]]


def measure_repetition(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without ``text`` but with the numbers of each text: ``n_words``,
    ``n_repeat_words`` (inside 5-word windows found twice or more),
    ``n_covered`` (inside repeats of ``REPEAT_WORDS`` or more) and
    ``longest_repeat``, all in words. Null and empty texts have zeros."""
    names = ["n_words", "n_repeat_words", "n_covered", "longest_repeat"]
    others = [c for c in df.columns if c not in (text, *names)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, BATCH_BYTES):
            words, starts = split_words(part[text])
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            lengths = repeat_lengths(codes, starts)
            top = np.maximum.reduceat(np.append(lengths, 0), starts[:-1]) if part.num_rows else lengths
            longest = np.where(np.diff(starts) > 0, top, 0)
            numbers = [np.diff(starts), covered_words(lengths, starts, WINDOW_WORDS), covered_words(lengths, starts, REPEAT_WORDS), longest]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in others), *(pa.array(x, pa.int64()) for x in numbers)], [*others, *names])

    schema = df.select(*others).schema
    for name in names:
        schema = schema.add(name, "long")
    return df.select(*others, text).mapInArrow(work, schema)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether to keep it."""
    docs = read_parquet_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    white = " \t\n\x0b\x0c\r"
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, white, "") != "")
    measured = measure_repetition(
        docs.select(
            "doc_id",
            "text",
            F.length(F.translate(text, white, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    repetitive = (F.col("n_covered") > MAX_COVERED * F.col("n_words")) | (F.col("longest_repeat") > MAX_REPEAT)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), "n_covered", "longest_repeat",
    )

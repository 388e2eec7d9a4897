"""What the text operators share: reading tables, tables kept between jobs,
batches of bounded size for Python workers, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.storage import checkpoint_path, checkpoint_root

# Text that a Python worker handles at once; a longer text is handled alone.
BATCH_BYTES = 8 << 20

# Bits of one stored bitmap, and how many bitmaps a filter has at most (16 MB).
BITMAP_BITS = 8 * 4096
MAX_BITMAPS = 4096


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under ``spark.checkpoint.dir``."""
    return checkpoint_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir``
    and read back. The rows are then fixed: a lost executor costs a re-read,
    not a recomputation, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by_members(df: DataFrame, key: Column, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` may be among those of ``members``, a
    table with one column, and rows for which that is certainly not so.

    Joins that only concern few rows of a large table need to shuffle no more than
    the first part. ``members`` become a filter of 16 bits each that every task
    gets. It has an upper size; beyond some 50 million members the first part grows
    until it is the whole table. Keys must not be null.
    """
    wanted = members.count()
    bitmaps = min(MAX_BITMAPS, 1 + 16 * wanted // BITMAP_BITS)

    def place(k: Column) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(k, F.lit(7)), F.lit(bitmaps * BITMAP_BITS))
        return F.floor(at / BITMAP_BITS).alias("_bitmap"), F.pmod(at, F.lit(BITMAP_BITS)).alias("_bit")

    bits = members.select(*place(members[members.columns[0]])).groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    marked = df.select("*", *place(key)).join(F.broadcast(bits), "_bitmap", "left")  # at most 16 MB
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, F.pmod("_bit", F.lit(8)).cast("int")) == 1, F.lit(False))
    return tuple(marked.filter(side).select(*(marked[c] for c in df.columns)) for side in (possible, ~possible))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that ``column`` holds about
    ``limit`` bytes a piece, whatever the number of rows in a batch."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes lie in one of the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# ASCII letters, or letters and digits, with everything beyond ASCII.
LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS_AND_DIGITS = LETTERS | byte_table((0x30, 0x39))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins (one
    number more than texts). A null text has no bytes."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def terms_of(texts: pa.Array, members: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All maximal runs of the bytes in ``members``, A-Z in lower case, and how many
    of them come before each text (one number more than texts). Bytes outside
    ``members`` must be ASCII, so that no character is cut."""
    data, offsets = text_bytes(texts)
    inside = members[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    kept = LOWER[data[inside]]
    starts = np.append((np.cumsum(inside) - 1)[first], len(kept)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(kept)])
    return terms, np.searchsorted(np.flatnonzero(first), offsets)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where
    ``component`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node hands its smaller
    neighbours to the smallest. Both shrink paths by about half, so the number
    of passes grows with the logarithm of the longest path. Neighbours are
    never gathered: a step is an aggregate and a join, so a node with very many
    neighbours is split like any skewed join key. Each pass is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (
        edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

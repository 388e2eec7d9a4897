"""Uniform shuffles into shards of exact size.

How many rows each stored partition sends to each shard is drawn first: one
multivariate hypergeometric draw a partition, from what the shards still have
room for. That matrix is distributed as in a shuffle of all rows at once, yet
needs only the partitions' sizes. Every partition then deals its rows out in
random order by its line of the matrix, and every shard orders what it gets at
random. No row's place depends on any other row's content.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.llm.common import read_parquet_table, stored

# Rows, and bytes in them, that a task puts in order at once within a shard.
BLOCK_ROWS = 100_000
BLOCK_BYTES = 64 << 20

# Rows from which on numpy draws no hypergeometric numbers.
NUMPY_ROWS = 1_000_000_000

# Bits of a generated id that number the rows of one partition.
ROW_NUMBER = (1 << 33) - 1


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good. The chances of all
    numbers within 14 deviations follow from each other by their ratios."""
    total = good + bad
    spread = 14 * (n * good / total * (bad / total) * (total - n) / max(1, total - 1)) ** 0.5 + 10
    mean = n * good // total
    k = np.arange(max(0, n - bad, mean - int(spread)), min(n, good, mean + int(spread)) + 1, dtype=np.float64)
    ratios = np.log((good - k[:-1]) * (n - k[:-1])) - np.log((k[:-1] + 1) * (bad - n + k[:-1] + 1))
    chance = np.concatenate([[0.0], np.cumsum(ratios)])
    below = np.cumsum(np.exp(chance - chance.max()))
    return int(k[np.searchsorted(below, rng.random() * below[-1], "right")])


def _draw_line(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """How ``n`` rows spread over shards that have ``room`` for all rows."""
    if room.sum() < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    line, rest = [], int(room.sum())
    for places in room.tolist():
        rest -= places
        line.append(_draw(rng, places, rest, n) if n and places else 0)
        n -= line[-1]
    return np.array(line, np.int64)


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition to each shard. Lines add up to ``sizes``, and
    columns to shard sizes that are at most one apart.

    Partitions are halved until their rows are few enough for numpy; each half
    first draws its share of every shard as a whole."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    out = np.zeros((len(sizes), shards), np.int64)
    open_ = [(0, len(sizes), np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64))]
    while open_:
        low, high, room = open_.pop()
        if high - low > 1 and room.sum() >= NUMPY_ROWS:
            half = (low + high) // 2
            first = _draw_line(rng, room, sum(sizes[low:half]))
            open_ += [(half, high, room - first), (low, half, first)]
            continue
        for i in range(low, high):
            out[i] = _draw_line(rng, room, sizes[i])
            room = room - out[i]
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (place in the shard, without
    gaps from 0); columns of those names are replaced. All rows are kept,
    repeated ones too. Rows are first stored, so the result stays the same when
    lost tasks run again. Only one number a partition and shard is gathered.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    row = F.struct(*kept) if kept else F.lit(None)
    # Partitions are put in random order before they are stored, so a row's number
    # in its partition is its turn to be dealt, and rows need not meet for that.
    given = df.select(row.alias("row"), F.monotonically_increasing_id().alias("id"))
    mixed = given.sortWithinPartitions(F.xxhash64("id", F.lit(seed)), "id")
    rows = stored(mixed.select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")), "unshuffled")
    texts = [f.name for f in df.schema if f.name in kept and f.dataType.typeName() in ("string", "binary")]
    length = sum((F.coalesce(F.octet_length(F.col("row")[c]), F.lit(0)) for c in texts), F.lit(0).cast("long"))
    found = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum(length).alias("bytes")).collect()
    sizes, n_bytes = {r["part"]: r["rows"] for r in found}, sum(r["bytes"] for r in found)
    parts = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in parts], shards, seed)
    ends = np.cumsum(matrix, axis=1).tolist()
    deal = spark.createDataFrame([(p, e) for p, e in zip(parts, ends)], "part int, ends array<long>")

    turn = F.col("id").bitwiseAND(F.lit(ROW_NUMBER))
    dealt = rows.join(F.broadcast(deal), "part").withColumn("shard", F.size(F.filter("ends", lambda e: e <= turn)))
    # A shard is ordered in blocks of neighbouring random keys.
    blocks = max(1, -(-sum(sizes.values()) // (shards * BLOCK_ROWS)), -(-n_bytes // (shards * BLOCK_BYTES)))
    key = F.xxhash64("id", F.lit(seed + 1))
    dealt = dealt.select("row", "id", "shard", key.alias("key"), F.pmod(F.shiftrightunsigned(key, 20), F.lit(blocks)).alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "id")) - 1
    placed = dealt.withColumn("place", place).join(F.broadcast(starts), ["shard", "block"])
    return placed.select(*(F.col("row").getField(c).alias(c) for c in kept), "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """Shard and slot of every document. Texts move to their shards, and what has
    arrived there is measured: the size it takes up (an eight-byte length and its
    UTF-8 bytes) and a checksum."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs, shards, seed).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

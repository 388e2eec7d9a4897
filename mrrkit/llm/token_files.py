"""Packed token files with keyed access.

Texts are encoded and their ids written end to end, in ascending key order, to
shards: one row of a Parquet table each, with the raw ids as one binary value.
A minimal perfect hash over the shard's keys gives each document a slot of its
own; the slot holds a fingerprint of the key and where its ids begin and end.
Finding one document in a shard therefore takes a few bit tests, without a
search and without storing keys in the index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.llm.byte_pairs import _shared, tokenizer_source
from mrrkit.llm.common import new_folder, read_parquet_table, slices

# Written after the ids of every document.
END_ID = 0

# Ids after which a shard is closed; a document is never split.
SHARD_IDS = 4 << 20

SHARD_SCHEMA = (
    "first_key long, last_key long, n_docs long, n_ids long, keys binary, "
    "level_bits array<long>, bits binary, fingerprints binary, spans binary, id_bytes int, ids binary"
)

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1, one to one.

    Each level is a bit array twice as long as the keys that reach it. Keys
    that hash to a bit alone set it; those that share one go to the next level.
    A key's slot is the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._before = np.concatenate([[0], np.cumsum(bits)])
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mix(keys + ODD * np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            at = cls._place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key. A key that the index was not built from gets some
        slot or -1, so callers compare fingerprints."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self._starts[level] + self._place(keys[open_], level, size)
            hit = self.bits[at]
            out[open_[hit]] = self._before[at[hit]]
            open_ = open_[~hit]
        return out


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ ODD) >> np.uint64(48)).astype("<u2")


def entry_keys(keys: list[int | None]) -> np.ndarray:
    """Index key of each document of an ascending list. Repeated keys are told
    apart by their turn, and a missing key has one of its own."""
    out = np.array([0 if k is None else k for k in keys], np.int64).view(np.uint64)
    missing = np.array([k is None for k in keys], bool)
    first = np.concatenate([[True], (out[1:] != out[:-1]) | (missing[1:] != missing[:-1])]) if len(out) else missing
    turn = np.arange(len(out)) - np.maximum.accumulate(np.where(first, np.arange(len(out)), 0))
    with np.errstate(over="ignore"):
        return mix(out) + mix(turn.astype(np.uint64) * np.uint64(2) + missing) * ODD


def _shard(keys: list[int | None], ids: list[np.ndarray], width: str) -> dict:
    entries = entry_keys(keys)
    index = PerfectHash.build(entries)
    slots = index.slots(entries)
    ends = np.cumsum([len(x) for x in ids])
    prints, spans = np.zeros(len(keys), "<u2"), np.zeros((len(keys), 2), "<u8")
    prints[slots] = fingerprint(entries)
    spans[slots] = np.column_stack([np.concatenate([[0], ends[:-1]]), ends])
    return {
        "first_key": keys[0],
        "last_key": keys[-1],
        "n_docs": len(keys),
        "n_ids": int(ends[-1]),
        "keys": pa.array(keys, pa.int64()).fill_null(0).to_numpy().astype("<i8").tobytes() + bytes(k is None for k in keys),
        "level_bits": index.sizes,
        "bits": np.packbits(index.bits).tobytes(),
        "fingerprints": prints.tobytes(),
        "spans": spans.tobytes(),
        "id_bytes": np.dtype(width).itemsize,
        "ids": np.concatenate(ids).astype(width).tobytes(),
    }


def write_token_files(df: DataFrame, path: str, tokenizer_json: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode ``text`` and write the shards to ``path``, in ascending order of
    the integer column ``key`` (missing keys first, repeated keys together).
    A null text is an empty one: its document holds the end id alone."""
    source = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared(source.value)
        width = "<u2" if len(tokenizer._bytes) <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4")
        keys, ids, size = [], [], 0
        for part in slices(batches, "text"):
            for k, t in zip(part["key"].to_pylist(), part["text"].to_pylist()):
                if size >= SHARD_IDS and k != keys[-1]:
                    yield pa.RecordBatch.from_pylist([_shard(keys, ids, width)], arrow)
                    keys, ids, size = [], [], 0
                found = np.concatenate([tokenizer.encode(t or ""), end]).astype(width)
                keys.append(k)
                ids.append(found)
                size += len(found)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, ids, width)], arrow)

    arrow = pa.schema(
        [("first_key", pa.int64()), ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.binary())]
        + [("level_bits", pa.list_(pa.int64())), ("bits", pa.binary()), ("fingerprints", pa.binary()), ("spans", pa.binary())]
        + [("id_bytes", pa.int32()), ("ids", pa.binary())]
    )
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(work, SHARD_SCHEMA).write.parquet(path)


class Shard:
    """One shard read back: ``ids(key)`` gives a document's ids."""

    def __init__(self, row: dict):
        n = row["n_docs"]
        sizes = row["level_bits"]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
        self._index = PerfectHash(sizes, bits)
        self._prints = np.frombuffer(row["fingerprints"], "<u2")
        self._spans = np.frombuffer(row["spans"], "<u8").reshape(n, 2).astype(np.int64)
        self._ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        values, missing = np.frombuffer(row["keys"], "<i8", n), row["keys"][8 * n :]
        self.keys = [None if m else v for v, m in zip(values.tolist(), missing)]

    def spans(self, entries: np.ndarray) -> np.ndarray:
        """Begin and end of each entry's ids in the shard; -1 if it has none."""
        slots = self._index.slots(entries)
        found = (slots >= 0) & (self._prints[slots] == fingerprint(entries))
        return np.where(found[:, None], self._spans[slots], -1)

    def ids(self, key: int | None) -> np.ndarray | None:
        begin, end = self.spans(entry_keys([key]))[0]
        return None if begin < 0 else self._ids[begin:end]

    def slice(self, begin: int, end: int) -> np.ndarray:
        return self._ids[begin:end]


def read_token_spans(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of the files at ``path``, found by its key through the
    index: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    shards = spark.read.parquet(path)
    # One short row a shard; the running total needs them in order.
    order = Window.orderBy(F.col("first_key").asc_nulls_first())
    starts = shards.select("first_key", F.coalesce(F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                spans = shard.spans(entry_keys(shard.keys))
                sums = [zlib.crc32(shard.slice(b, e).astype("<u4").tobytes()) for b, e in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["first_key"]] * len(sums), pa.int64()),
                        pa.array(shard.keys, pa.int64()),
                        pa.array(spans[:, 0]),
                        pa.array(spans[:, 1] - spans[:, 0]),
                        pa.array(sums, pa.int64()),
                    ],
                    ["first_key", key, "begin", "n_tokens", "ids_crc32"],
                )

    found = shards.mapInArrow(work, f"first_key long, `{key}` long, begin long, n_tokens long, ids_crc32 long")
    joined = found.alias("f").join(starts.alias("s"), F.expr("f.first_key <=> s.first_key"))
    return joined.select(f"f.{key}", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def packed_token_spans(spark: SparkSession, data_dir: str, output_dir: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the tokens of every document of ``data_dir`` into files, and say
    from the files where each document's ids lie and what their checksum is.
    The files go to ``output_dir``, by default a new folder under the session's
    checkpoint folder."""
    docs = read_parquet_table(spark, data_dir, "documents")
    path = output_dir or new_folder(spark, "tokens")
    write_token_files(docs, path, tokenizer_source(tokenizer_path))
    return read_token_spans(spark, path)

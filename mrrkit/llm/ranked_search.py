"""Ranked lexical search: the best documents for every item of a query set.

A document's score for an item depends only on how often it holds the items' terms
and on its length factor. Documents are therefore restricted to the vocabulary of
the items, and those with the same counts and factor form a class. They meet by the
hash of counts and factor, and Spark compares the values themselves. Each class is
scored once. Only the best classes of an item are expanded, by ascending key.

Items are taken in blocks of bounded size, whose terms and weights fit in memory;
every block is searched in all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from mrrkit.llm.common import LETTERS_AND_DIGITS, read_parquet_table, slices, stored, terms_of

TOP = 10

# Share of a document's length, in hundredths, that lowers its scores.
LENGTH_SHARE = 75

# Text of the items that are searched for together, and how many are scored at once.
BLOCK_BYTES = 8 << 20
TILE_ITEMS = 256

# Numbers that a task multiplies at once.
TILE_CELLS = 4 << 20


@dataclass
class Tile:
    """Some items by number, the terms in them, and how often each item has each."""

    items: np.ndarray
    terms: np.ndarray
    times: np.ndarray

    def scores(self, owner: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """``(rows, items)``: sums of ``value`` over the items' terms, repeats included."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        used = self.terms[at] == term
        # Doubles multiply faster, and are exact while every sum stays below 2**53.
        exact = int(value.max(initial=0)) * int(self.times.sum(axis=0).max(initial=0)) < 1 << 53
        held = np.zeros((rows, len(self.terms)), np.float64 if exact else np.int64)
        held[owner[used], at[used]] = value[used]
        return (held @ self.times.astype(held.dtype)).astype(np.int64)


def _tiles(owner: np.ndarray, term: np.ndarray, n_items: int) -> list[Tile]:
    tiles = []
    for low in range(0, n_items, TILE_ITEMS):
        items = np.arange(low, min(low + TILE_ITEMS, n_items))
        own = (owner >= low) & (owner <= items[-1])
        terms, at = np.unique(term[own], return_inverse=True)
        if len(terms):
            times = np.zeros((len(terms), len(items)), np.int64)
            np.add.at(times, (at, owner[own] - low), 1)
            tiles.append(Tile(items, terms, times))
    return tiles


def _bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``(doc, n, terms, times)`` for ``docs(doc, text)``: the number of a text's terms,
    and which terms of the vocabulary it has how often, in order."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found, starts = terms_of(piece["text"], LETTERS_AND_DIGITS)
            coded = found.dictionary_encode()
            numbers = pc.index_in(coded.dictionary, known.value).fill_null(-1).to_numpy().astype(np.int64)
            term = numbers[coded.indices.to_numpy()]
            owner = np.repeat(np.arange(piece.num_rows), np.diff(starts))
            keys, times = np.unique((owner * len(known.value) + term)[term >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(piece.num_rows + 1) * len(known.value)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (keys % max(1, len(known.value)), times)]
            yield pa.RecordBatch.from_arrays([piece["doc"], pa.array(np.diff(starts), pa.int64()), *lists], ["doc", "n", "terms", "times"])

    counted = ArrayType(IntegerType())
    return docs.mapInArrow(work, docs.select("doc").schema.add("n", "long").add("terms", counted).add("times", counted))


def _best(found: pa.Table, top: int) -> pa.Table:
    """The first ``top`` rows of each item by falling score and rising ``first``."""
    found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("first", "ascending")]))
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _score_classes(classes: DataFrame, tiles: list[Tile], weights: np.ndarray, top: int) -> DataFrame:
    """``(item, score, first, m, terms, times)``: each task's best classes for each
    item, given ``classes(first, m, terms, times)``."""
    query = classes.sparkSession.sparkContext.broadcast((tiles, weights))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, weights = query.value
        best, least = None, np.ones(1 + max((int(t.items[-1]) for t in tiles), default=0), np.int64)
        rows = max(1, TILE_CELLS // max((len(t.terms) + len(t.items) for t in tiles), default=1))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                owner = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                term, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                value = weights[term] * (10**9 * times // (1000 * times + 8 * part["m"].to_numpy()[owner]))
                for tile in tiles:
                    scores = tile.scores(owner, term, value, part.num_rows)
                    limit = least[tile.items]
                    if part.num_rows > top:
                        limit = np.maximum(limit, np.partition(scores, -top, axis=0)[-top])
                    row, column = np.nonzero(scores >= limit)
                    if not len(row):
                        continue
                    found = pa.Table.from_batches([part.take(pa.array(row))])
                    found = found.add_column(0, "score", pa.array(scores[row, column])).add_column(0, "item", pa.array(tile.items[column]))
                    best = _best(pa.concat_tables([best, found]) if best else found, top)
                    item, score = best["item"].to_numpy(), best["score"].to_numpy()
                    full = np.flatnonzero(np.bincount(item, minlength=len(least)) >= top)
                    least[full] = score[np.searchsorted(item, full, "right") - 1]
        if best:
            yield from best.combine_chunks().to_batches()

    schema = classes.sparkSession.createDataFrame([], "item long, score long").schema
    for field in classes.schema:
        schema = schema.add(field)
    return classes.mapInArrow(work, schema)


def _search_block(docs: DataFrame, items: list[tuple[object, str]], top: int) -> DataFrame | None:
    """``(number, rank, doc, score)`` for the ``items`` by their number in the list."""
    terms, starts = terms_of(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS)
    coded = terms.dictionary_encode()
    vocabulary, term = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    if not len(vocabulary):
        return None
    bags = stored(_bags(docs, vocabulary), "item-terms")
    n_docs, n_terms = bags.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for r in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = int(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))

    m = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {n_docs}L) div {n_terms}L").alias("m")
    known = bags.filter(F.size("terms") > 0).select("doc", m, "terms", "times")
    classes = known.groupBy("m", "terms", "times").agg(F.min("doc").alias("first")).select("first", "m", "terms", "times")
    tiles = _tiles(np.repeat(np.arange(len(items)), np.diff(starts)), term, len(items))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("first"))
    best = _score_classes(classes, tiles, weights, top).withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= top)
    best = stored(best.drop("turn"), "best-classes")

    # A class needs no more members than places in a result.
    same = ["m", "terms", "times"]
    chosen = stored(best.select(*same).distinct().withColumn("class", F.monotonically_increasing_id()), "chosen-classes")
    by_key = F.asc_nulls_last("doc")
    members = known.join(chosen, same).select("class", "doc")
    members = members.withColumn("turn", F.row_number().over(Window.partitionBy("class").orderBy(by_key))).filter(F.col("turn") <= top)
    hits = best.join(chosen, same).select("item", "score", "class").join(members, "class")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), by_key))
    return hits.select("item", rank.alias("rank"), "doc", "score").filter(F.col("rank") <= top)


def ranked_search(df: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item, rank, key, score)``: for each item the ``top`` rows of ``df`` with the
    highest scores above 0, equal scores by ascending key. The first and third column
    are named like ``item`` and ``key``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case.
    Rare terms weigh more, repeats in a document count less and less, and long
    documents score lower. Null and empty texts match nothing. Repeated rows of
    ``df`` each have a place, and a null key comes last. Texts of one item that
    stands in several rows count as one text; repeated rows of it count once.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    queries = items.select(F.col(item).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    id_type = items.schema[item].dataType
    schema = spark.createDataFrame([], "rank int, score long").schema
    out = spark.createDataFrame([], schema).select(F.lit(None).cast(id_type).alias(item), "rank", F.lit(None).cast(df.schema[key].dataType).alias(key), "score")
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        texts: dict[object, list[str]] = {}
        for r in own.orderBy("item", "text").collect():
            texts.setdefault(r["item"], []).append(r["text"])
        found = _search_block(docs, [(k, "\n".join(t)) for k, t in texts.items()], top)
        if found is not None:
            names = spark.createDataFrame(list(enumerate(texts)), own.select(F.lit(0).cast("long").alias("number"), "item").schema)
            out = out.union(found.withColumnRenamed("item", "number").join(names, "number").select("item", "rank", "doc", "score"))
    return out


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each item of ``benchmark`` most."""
    found = ranked_search(read_parquet_table(spark, data_dir, "documents"), read_parquet_table(spark, data_dir, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")

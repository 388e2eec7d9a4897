"""Text quality as gradient-boosted trees judge it from document statistics.

Every text is described by a few dozen numbers: its length, what kinds of
characters it holds, and how often words, word pairs and lines repeat. Trees are
grown on histograms: each number is cut into at most ``BINS`` ranges, and a split is
chosen from the sums of gradients per range. All trees have the same depth and are
kept as flat arrays, so numpy walks all texts through all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mrrkit.llm.common import byte_table, read_parquet_table, slices, terms_of, text_bytes

# Labelled texts that the trees are fitted to at most, picked by a hash of the key.
SAMPLE_TEXTS = 20_000

BINS = 64
TREES = 80
DEPTH = 4
LEARNING_RATE = 0.2
LEAF_PENALTY = 1.0

# Kinds of bytes that are counted: white space, line feeds, lower and upper case,
# digits, marks of a sentence, symbols, other ASCII, and parts of other characters.
KINDS = np.full(256, 7)
for _kind, _bytes in enumerate((b" \t\r\x0b\x0c", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"#*$%&|<>")):
    KINDS[list(_bytes)] = _kind
KINDS[0x80:] = 8

WORD_BYTES = ~byte_table((0x09, 0x0D), (0x20, 0x20))
LINE_BYTES = ~byte_table((0x0A, 0x0A))


def _repeats(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Of the items of each text: how many, how many distinct, and how often the
    commonest one stands there."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, times = np.unique(owner * (int(codes.max(initial=0)) + 1) + codes, return_counts=True)
    home = keys // (int(codes.max(initial=0)) + 1)
    most = np.zeros(len(sizes), np.int64)
    np.maximum.at(most, home, times)
    return [sizes, np.bincount(home, minlength=len(sizes)), most]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """``(texts, numbers)``. Null and empty texts have zeros."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size)
    kinds = np.bincount(owner * 9 + KINDS[data], minlength=9 * len(size)).reshape(len(size), 9)
    words, starts = terms_of(texts, WORD_BYTES)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    n_words, distinct, most = _repeats(codes, starts)
    # Two words in a row; the last word of a text begins none.
    inside = np.ones(len(codes), bool)
    inside[starts[1:][n_words > 0] - 1] = False
    after = np.append(codes[1:], 0)
    pairs = np.unique(codes * (len(codes) + 1) + after, return_inverse=True)[1]
    n_pairs, distinct_pairs, most_pairs = _repeats(pairs[inside], np.concatenate([[0], np.cumsum(np.maximum(n_words - 1, 0))]))
    same = np.concatenate([[0], np.cumsum(inside & (codes == after))])
    lines, line_starts = terms_of(texts, LINE_BYTES)
    n_lines, distinct_lines, most_lines = _repeats(lines.dictionary_encode().indices.to_numpy().astype(np.int64), line_starts)

    share = lambda part, whole: part / np.maximum(whole, 1)
    counts = [size, n_words, n_lines, distinct, kinds[:, 3], kinds[:, 6], kinds[:, 7], n_words - distinct]
    shares = [share(kinds[:, k], size) for k in range(9)]
    shares += [share(size - kinds[:, 0] - kinds[:, 1], n_words), share(n_words, n_lines), share(kinds[:, 3], kinds[:, 2] + kinds[:, 3])]
    shares += [share(distinct, n_words), share(most, n_words), share(distinct_pairs, n_pairs), share(most_pairs, n_pairs)]
    shares += [share(same[starts[1:]] - same[starts[:-1]], n_pairs), share(distinct_lines, n_lines), share(most_lines, n_lines)]
    return np.column_stack([*(np.log1p(c) for c in counts), *shares])


@dataclass
class BoostedTrees:
    """Trees of equal depth. Node ``i`` of a tree has the children ``2 i + 1``, for
    values up to its ``limit``, and ``2 i + 2``; ``leaves`` follow the last level."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        node = np.zeros((len(numbers), len(self.features)), np.int64)
        rows, trees = np.arange(len(numbers))[:, None], np.arange(len(self.features))[None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (numbers[rows, self.features[trees, node]] > self.limits[trees, node])
        total = self.base + self.leaves[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(numbers: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Trees that lower the logistic loss on ``numbers(rows, features)`` with labels 0
    and 1. Without rows, or with one label alone, no tree splits anything."""
    n, width = numbers.shape
    edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS, method="lower")) if n else np.zeros(1) for x in numbers.T]
    bins = np.column_stack([np.searchsorted(e, x, "left") for e, x in zip(edges, numbers.T)]) if n else np.zeros((0, width), np.int64)
    share = (labels.sum() + 1) / (n + 2)
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((TREES, 2**DEPTH - 1), np.int64),
        np.full((TREES, 2**DEPTH - 1), np.inf),
        np.zeros((TREES, 2**DEPTH)),
    )
    place = bins + np.arange(width) * BINS
    total = np.full(n, model.base)
    for tree in range(TREES if n else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * BINS + place).ravel()
            sums = [np.bincount(at, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS) for v in (slope, bend)]
            left = [s.cumsum(axis=2) for s in sums]
            whole = [s[:, :, -1:] for s in left]
            gain = left[0] ** 2 / (left[1] + LEAF_PENALTY) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + LEAF_PENALTY) - whole[0] ** 2 / (whole[1] + LEAF_PENALTY)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, (feature, cut) in enumerate(zip(best // BINS, best % BINS)):
                # Beyond the last edge, and without a gain, all rows go left.
                if gain[i, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    model.features[tree, first + i], model.limits[tree, first + i] = feature, edges[feature][cut]
            node = 2 * node + 1 + (numbers[np.arange(n), model.features[tree, node]] > model.limits[tree, node])
        leaf = node - (2**DEPTH - 1)
        top, bottom = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, bend))
        model.leaves[tree] = LEARNING_RATE * top / (bottom + LEAF_PENALTY)
        total += model.leaves[tree][leaf]
    return model


def _with_statistics(df: DataFrame, text: str, kept: list[str]) -> DataFrame:
    """Columns ``kept`` of ``df``, and ``numbers``, the statistics of ``text``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text, 4 << 20):
            numbers = pa.array(list(text_statistics(piece[text])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in kept), numbers], [*kept, "numbers"])

    return df.select(*kept, text).mapInArrow(work, df.select(*kept).schema.add("numbers", ArrayType(DoubleType())))


def train_quality(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = SAMPLE_TEXTS) -> BoostedTrees:
    """Trees fitted to texts of ``df`` whose ``key`` has a ``label`` of 0 or 1 in
    ``labels``. Of more than ``most`` labels, those with the lowest hashes are used."""
    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("key is not null and label in (0, 1)")
    sample = usable.orderBy(F.xxhash64("key"), "key", "label").limit(most)
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")  # at most ``most`` rows
    found = _with_statistics(rows, "text", ["key", "label"]).orderBy("key", "label").select("numbers", "label").toArrow()
    numbers = found["numbers"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    width = text_statistics(pa.array([""])).shape[1]
    return fit_trees(numbers.reshape(-1, width), found["label"].to_numpy())


def score_quality(df: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability of good quality, in place of ``text``. Null
    and empty texts are scored like any other; a column called ``score`` is replaced."""
    kept = [c for c in df.columns if c not in (text, "score")]
    trained = df.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text, 4 << 20):
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in kept), pa.array(trained.value.scores(text_statistics(piece[text])))], [*kept, "score"])

    return df.select(*kept, text).mapInArrow(work, df.select(*kept).schema.add("score", "double"))


def _held_out(key: Column) -> Column:
    """A third of all keys, the same in every table."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as the labelled ones suggest it, and whether its
    label was held out of training, for measuring accuracy."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_parquet_table(spark, data_dir, "labels").filter(~_held_out(F.col("doc_id")))
    scored = score_quality(docs.withColumn("held_out", _held_out(F.col("doc_id"))), train_quality(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language labels from a bidirectional recurrent network over bytes.

Two gated recurrent units read a text in windows of bytes, one forwards and one
backwards, and together label every byte position. A document's probabilities
are the mean over all its positions. The network is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.llm.common import read_parquet_table, slices

UNDETERMINED = "und"

# Bytes that the network reads in a row, and numbers in its state.
WINDOW = 64
HIDDEN = 6

# Labelled texts per language used for training, and characters of each.
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 512
DRAWN_PER_TEXT = 4

STEPS = 250
BATCH = 192
LEARNING_RATE = 0.02

# Windows that are read side by side.
LANES = 2048

# ASCII letters are read in lower case.
CODES = np.arange(256, dtype=np.uint8)
CODES[65:91] += 32


@dataclass
class ByteNetwork:
    """Weights by name: ``x`` maps a byte, ``h`` the last state to the gates of a
    direction (forwards 0, backwards 1), ``o`` the states to languages."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        weights = {f"{k}{d}": draw(3 * HIDDEN, n) for d in (0, 1) for k, n in (("x", 256), ("h", HIDDEN))}
        weights |= {"o0": draw(len(languages), HIDDEN), "o1": draw(len(languages), HIDDEN), "b": np.zeros((len(languages), 1), np.float32)}
        return cls(languages, weights)

    def _gates(self, d: int, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Update and reset gates, candidate state, and its part from the state."""
        given = np.take(self.weights[f"x{d}"], codes, axis=1, mode="clip")
        carried = self.weights[f"h{d}"] @ state
        both = np.tanh((given[: 2 * HIDDEN] + carried[: 2 * HIDDEN]) * np.float32(0.5))
        both += 1
        both *= np.float32(0.5)
        return both, np.tanh(given[2 * HIDDEN :] + both[HIDDEN:] * carried[2 * HIDDEN :]), carried[2 * HIDDEN :]

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """``(positions, languages, lanes)`` for bytes ``(positions, lanes)``."""
        out = np.tile(self.weights["b"], (len(codes), 1, codes.shape[1]))
        for d, order in ((0, range(len(codes))), (1, range(len(codes) - 1, -1, -1))):
            state = np.zeros((HIDDEN, codes.shape[1]), np.float32)
            for t in order:
                both, new, _ = self._gates(d, codes[t], state)
                state = new + both[:HIDDEN] * (state - new)
                out[t] += self.weights[f"o{d}"] @ state
        out -= out.max(axis=1, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by
        backpropagation through time. ``labels`` holds a language per lane."""
        length, lanes = codes.shape
        error = self.probabilities(codes)
        error[:, labels, np.arange(lanes)] -= 1
        error /= length * lanes
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grads["b"] = error.sum(axis=(0, 2))[:, None]
        for d, order in ((0, list(range(length))), (1, list(range(length - 1, -1, -1)))):
            state, kept = np.zeros((HIDDEN, lanes), np.float32), []
            for t in order:
                both, new, carried = self._gates(d, codes[t], state)
                kept.append((state, both, new, carried))
                state = new + both[:HIDDEN] * (state - new)
            back, inputs = np.zeros((HIDDEN, lanes), np.float32), np.empty((3 * HIDDEN, length, lanes), np.float32)
            for t, (last, both, new, carried) in zip(reversed(order), reversed(kept)):
                update, reset = both[:HIDDEN], both[HIDDEN:]
                grads[f"o{d}"] += error[t] @ (new + update * (last - new)).T
                back = back + self.weights[f"o{d}"].T @ error[t]
                to_new = back * (1 - update) * (1 - new * new)
                to_update = back * (last - new) * update * (1 - update)
                to_reset = to_new * carried * reset * (1 - reset)
                inputs[:, t] = np.concatenate([to_update, to_reset, to_new])
                through = np.concatenate([to_update, to_reset, to_new * reset])
                grads[f"h{d}"] += through @ last.T
                back = back * update + self.weights[f"h{d}"].T @ through
            for row, values in zip(grads[f"x{d}"], inputs):
                row += np.bincount(codes.ravel(), weights=values.ravel(), minlength=256)
        return grads


def train_network(texts: list[str], labels: list[str], seed: int = 0) -> ByteNetwork | None:
    """A network fitted to labelled texts, or None without any."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data = [CODES[np.frombuffer(t.encode("utf-8"), np.uint8)] for t in texts]
    rows = [(np.pad(x, (0, max(0, WINDOW - len(x))), constant_values=32), languages.index(y)) for x, y in zip(data, labels) if len(x)]
    if not rows:
        return None
    by_language = [[x for x, y in rows if y == k] for k in range(len(languages))]
    present = [k for k, own in enumerate(by_language) if own]
    network = ByteNetwork.new(languages, rng)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    for step in range(1, STEPS + 1):
        picked = rng.choice(present, BATCH)
        lanes = []
        for k in picked:
            text = by_language[k][rng.integers(len(by_language[k]))]
            at = rng.integers(len(text) - WINDOW + 1)
            lanes.append(text[at : at + WINDOW])
        grads = network.gradients(np.stack(lanes, axis=1).astype(np.intp), picked)
        rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        for k, g in grads.items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
            network.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return network


def text_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """``(texts, languages)``: mean over all byte positions; zeros if empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = CODES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    sizes = np.diff(offsets)
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin, end = offsets[owner] + turn * WINDOW, offsets[owner + 1]
    out = np.zeros((len(texts), len(network.languages)))
    for i in range(0, len(owner), LANES):
        at = begin[i : i + LANES] + np.arange(WINDOW)[:, None]
        real = at < end[i : i + LANES]
        codes = np.where(real, data[np.minimum(at, len(data) - 1)], 32).astype(np.intp)
        found = np.einsum("tlb,tb->lb", network.probabilities(codes), real.astype(np.float32))
        for k, values in enumerate(found):
            out[:, k] += np.bincount(owner[i : i + LANES], weights=values, minlength=len(texts))
    return out / np.maximum(sizes, 1)[:, None]


def label_languages(df: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (that language's probability).

    ``labelled(id, text, lang)`` is what the network may learn from; of each
    language it uses ``SAMPLE_TEXTS`` texts, picked by a hash of ``id``, and
    ``SAMPLE_CHARS`` characters of each. A null text and one without letters are
    ``und`` with a score of 0, as is every text if nothing is labelled.
    """
    begin = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Thins out common languages where they are read: some DRAWN_PER_TEXT rows
    # for each place in the sample go on, however many there are.
    totals = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("total"))
    part = F.shiftrightunsigned(F.xxhash64("id", F.lit(2)), 11) / F.lit(2.0**53)
    sample = (
        usable.join(F.broadcast(totals), "lang")  # one row a language, fewer than the sample
        .filter(part * F.col("total") < SAMPLE_TEXTS * DRAWN_PER_TEXT)
        .select("id", "lang", F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= SAMPLE_TEXTS)
        .orderBy("lang", "place")
        .collect()
    )
    trained = df.sparkSession.sparkContext.broadcast(train_network([r.text for r in sample], [r.lang for r in sample]))
    kept = [c for c in df.columns if c not in ("lang_pred", "score")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = trained.value
        for part in slices(batches, text, 4 << 20):
            found = text_probabilities(network, part[text]) if network else np.zeros((part.num_rows, 1))
            names = np.array(network.languages if network else [UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in kept), pa.array(names[found.argmax(axis=1)], pa.string()), pa.array(found.max(axis=1))],
                [*kept, "lang_pred", "score"],
            )

    schema = df.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & (F.col("score") > 0)
    return (
        df.select(*kept)
        .mapInArrow(work, schema)
        .withColumn("lang_pred", F.when(readable, F.col("lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(readable, F.least("score", F.lit(1.0))).otherwise(0.0))
    )


def _fold(key: Column) -> Column:
    """0 to 4, the same for a key in every table."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(5))


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents that a network may learn from; fold 0 is held out."""
    return docs.filter(_fold(F.col("doc_id")) != 0).select(F.col("doc_id").alias("id"), "text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of
    training, for measuring accuracy."""
    docs = read_parquet_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), "text")
    return label_languages(rows, training_rows(docs)).select("doc_id", "held_out", "lang_pred", "score")

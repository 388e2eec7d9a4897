"""Byte-pair encoding and decoding of whole texts.

A vocabulary fixes which two bytes can stand side by side inside a token. Every
other pair of neighbouring bytes is a certain cut: no merge can ever cross it.
Texts are cut there, each fragment is encoded on its own, and the ids are
concatenated. Fragments are about as long as words and repeat a great deal, so
a worker encodes each one once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from mrrkit.llm.common import read_parquet_table, slices

# How byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Memory for fragments that a worker remembers before it starts over, what each one
# takes besides its bytes and ids, and the longest that is worth keeping.
REMEMBERED_BYTES = 128 << 20
ENTRY_BYTES = 170
KEPT_BYTES = 64


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself
    where it is printable Latin-1, else the next free code point from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Fragments(dict):
    """Ids of each fragment, as little-endian 32-bit integers. Long fragments hardly
    ever repeat and are not kept."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self.size = 0

    def __missing__(self, fragment: bytes) -> bytes:
        ids = np.array(self._encode(fragment.decode("utf-8")), "<u4").tobytes()
        if len(fragment) <= KEPT_BYTES:
            if self.size > REMEMBERED_BYTES:
                self.clear()
                self.size = 0
            self[fragment] = ids
            self.size += len(fragment) + len(ids) + ENTRY_BYTES
        return ids


class BytePairTokenizer:
    """Encodes and decodes like the tokenizers library does with the same file,
    for byte-level BPE without normaliser, prefix space or templates."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        byte = byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of merges")

        self.special = added
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._bytes = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode("utf-8"), i) for t, i in added.items())]:
            self._bytes[i] = token
        self._cut = self._certain_cuts(ranks)
        plain = tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._ids = _Fragments(plain.encode_ordinary)

    @staticmethod
    def _certain_cuts(ranks: dict[bytes, int]) -> np.ndarray:
        """For each pair of bytes (first * 256 + second), whether to cut there.

        Of the pairs inside no token, those are used that also leave the
        splitting pattern's other boundaries alone: before white space, where a
        piece can only begin, and between two ASCII letters.
        """
        cut = np.zeros((256, 256), bool)
        cut[:, list(WHITE_SPACE)] = True
        cut[np.ix_(list(LETTERS), list(LETTERS))] = True
        for token in ranks:
            for first, second in zip(token, token[1:]):
                cut[first, second] = False
        return cut.ravel()

    def _encode_plain(self, text: str) -> bytes:
        data = text.encode("utf-8")
        codes = np.frombuffer(data, np.uint8)
        pairs = (codes[:-1].astype(np.uint16) << 8) | codes[1:]
        ends = (np.flatnonzero(self._cut[pairs]) + 1).tolist()
        ends.append(len(data))
        return b"".join(map(self._ids.__getitem__, [data[i:j] for i, j in zip([0, *ends], ends)]))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the strings of added tokens count as those tokens."""
        parts = self._special.split(text) if self._special else [text]
        out = [
            np.array([self.special[p]], "<u4").tobytes() if i % 2 else self._encode_plain(p)
            for i, p in enumerate(parts)
            if p
        ]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _shared(tokenizer_json: str) -> BytePairTokenizer:
    return BytePairTokenizer(tokenizer_json)


def tokenizer_source(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the byte-level one in the folder
    that ``TOKENIZER_DIR`` names. It travels to the workers with the job."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the array column ``ids`` in place of the column ``text``.

    A null text counts as empty and has no ids. Rows are never split, merged or
    dropped, and every other column is passed on as it is; a column already
    called ``ids`` is replaced.
    """
    others = [c for c in df.columns if c not in (text, ids)]
    source = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared(source.value)
        for part in slices(batches, text):
            found = [tokenizer.encode(t or "") for t in part[text].to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            flat = np.concatenate(found).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in others), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], [*others, ids]
            )

    out = df.select(*others).schema.add(ids, ArrayType(IntegerType()))
    return df.select(*others, text).mapInArrow(work, out)


def decode_ids(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``df`` with the string column ``text`` in place of the array ``ids``.
    Ids that do not form valid UTF-8 give replacement characters; null ids give
    an empty text."""
    others = [c for c in df.columns if c not in (text, ids)]
    source = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared(source.value)
        for batch in batches:
            spans = batch[ids]
            texts = [tokenizer.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in spans]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(texts, pa.string())], [*others, text])

    out = df.select(*others).schema.add(text, "string")
    return df.select(*others, ids).mapInArrow(work, out)


def encoded_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the
    text that they decode to, for comparing tokenised copies of a corpus."""
    source = tokenizer_source(tokenizer_path)
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, source).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode_ids(encoded, source).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )

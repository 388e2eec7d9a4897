"""What the queries over stored tables return: each column against a plain
computation, and the same rows whatever other columns the tables have. All texts here
are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from mrrkit.llm import (
    byte_pairs,
    decontamination,
    language,
    licenses,
    main_text,
    quality,
    ranked_search,
    repetition,
    sharding,
    site_boilerplate,
    source_divergence,
    token_files,
)

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICE = "Licensed under the Apache License, Version 2.0"

PER_DOCUMENT = [byte_pairs.encoded_digests, decontamination.benchmark_contamination, licenses.license_notices, repetition.repetition_report]
QUERIES = PER_DOCUMENT + [
    language.document_languages,
    main_text.page_texts,
    quality.document_quality,
    ranked_search.benchmark_neighbours,
    sharding.document_shards,
    site_boilerplate.documents_without_boilerplate,
    source_divergence.document_source_divergence,
    token_files.packed_token_spans,
]

# Names that results or steps on the way to them have as well.
OTHER_COLUMNS = (
    "at begin doc end file hash held_out html id item item_id items key keys kept line lines license m n n_removed n_words node page part "
    "place print quality rank row score set shard shared site size slot start text_hash tf title token_ids tokens total url value w words"
).split()


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def corpus():
    rng = random.Random(8)
    prose = lambda n, size=300: " ".join(f"w{rng.randrange(size)}" for _ in range(n))
    items = [(f"item{i}", prose(14)) for i in range(6)] + [("item10", "Only four words here"), ("none", None), ("", "...")]
    texts = [None, "", " \n\t", "one", "#a $b|c <d> & e*%", "é 日本語 🙂 b\n\n é 日本語 🙂 b\n", "A\x0bb\x0cc\r\nA\x0bb\x0cc\r\n\r\n", "only FOUR words, here"]
    for i in range(90):
        lines = [prose(rng.randrange(1, 25), rng.choice([3, 300])) for _ in range(rng.randrange(1, 5))]
        if i % 4 == 0:
            lines += [lines[0], items[i % 6][1].upper().replace(" ", " - ")]
        if i % 6 == 0:
            lines.append(NOTICE)
        lines.append("Read our rules on cookies before going on")
        texts.append("\n".join(lines))
    texts += texts[20:30]
    docs = [(i, t, ["en", "fr", None][i % 3], None if i % 13 == 0 else f"s{i % 14}", len(t or "")) for i, t in enumerate(texts)]
    pages = [(i, f"https://example.org/{i}", None if i == 3 else f"<html><body><nav><a>menu</a></nav><article><p>{prose(60)}, and so on.</p></article></body></html>") for i in range(8)]
    labels = [(i, None if i % 9 == 0 else i % 2, 0) for i in range(0, len(docs), 2)]
    return {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (items, "item_id string, text string"),
        "pages": (pages, "page_id long, url string, html string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same tables as they are, and with more columns."""
    plain, wide = (str(tmp_path_factory.mktemp(name)) for name in ("plain", "wide"))
    for name, (rows, schema) in corpus().items():
        df = spark.createDataFrame(rows, schema)
        df.repartition(1).write.parquet(f"{plain}/{name}.parquet")
        more = {c: df[df.columns[0]].cast("string") for c in OTHER_COLUMNS if c not in df.columns}
        df.withColumns(more).repartition(1).write.parquet(f"{wide}/{name}.parquet")
    return plain, wide


def rows_of(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_other_columns_change_nothing(spark, folders, query):
    plain, wide = (query(spark, folder) for folder in folders)
    assert plain.columns == wide.columns
    found = rows_of(plain)
    assert found and found == rows_of(wide)


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_repeated_rows_are_treated_alike(spark, folders, tmp_path, query):
    for name in ("documents", "benchmark"):
        df = spark.read.parquet(f"{folders[0]}/{name}.parquet")
        df.union(df).write.parquet(f"{tmp_path}/{name}.parquet")
    once = rows_of(query(spark, folders[0]))
    assert rows_of(query(spark, str(tmp_path))) == Counter({row: 2 * n for row, n in once.items()})


def test_size_and_symbols_equal_counting(spark, folders):
    texts = {r[0]: r[1] for r in corpus()["documents"][0]}
    for r in repetition.repetition_report(spark, folders[0]).collect():
        text = texts[r.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_contamination_equals_looking_for_every_window(spark, folders):
    tables = corpus()
    items = {key: re.findall(TERM, lowered(text)) for key, text in tables["benchmark"][0]}
    texts = {r[0]: r[1] for r in tables["documents"][0]}
    found = decontamination.benchmark_contamination(spark, folders[0]).collect()
    assert len(found) == len(texts) and any(r.contaminated for r in found)
    for r in found:
        words, hit, names = re.findall(TERM, lowered(texts[r.doc_id])), set(), set()
        for name, item in items.items():
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit.update(i + k for i in at for k in range(size))
            names |= {name} if at else set()
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(names), digest, bool(hit))


def test_digests_equal_those_of_the_tokenizers_library(spark, folders):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r[0]: r[1] or "" for r in corpus()["documents"][0]}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in byte_pairs.encoded_digests(spark, folders[0]).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        expected = (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == expected

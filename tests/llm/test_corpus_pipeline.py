"""One small made-up corpus through all stages of the pipeline."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SYLLABLES = {"en": ["the", "ing", "wh", "ou", "st"], "de": ["sch", "ein", "ü", "pf", "keit"]}
BANNER = "Accept all cookies to go on reading"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)

    def prose(lang, n=60):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n))

    rows = [(i, prose("de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", f"s{i % 15}") for i in range(150)]
    rows = [(i, f"{text}\n{BANNER}" if i < 40 else text, lang, source) for i, text, lang, source in rows]
    passage = prose("en", 14)
    copied = prose("en", 80)
    rows += [
        (200, None, "en", "s1"),
        (201, "", "en", "s1"),
        (202, "12 34 !?", None, "s1"),
        (210, copied, None, "s1"),
        (211, copied, "en", "s2"),
        (212, copied + " added", "en", None),
        (220, f"{prose('en', 30)} {passage} {prose('en', 30)}", "en", "s3"),
        (230, rows[60][1], "de", "s4"),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows + rows[70:75]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r for r in rows}


def test_stages_keep_what_they_should(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        after[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == columns
    keys = {name: sorted(r.doc_id for r in found) for name, found in after.items()}
    everything = sorted([*rows, *range(70, 75)])
    assert keys["language"] == [k for k in everything if k not in (200, 201, 202)]
    assert {r.doc_id: r.lang for r in after["language"]}[210] == "en"
    assert keys["boilerplate"] == keys["language"]
    assert {r.doc_id: r.text for r in after["boilerplate"]} == {k: rows[k][1].replace(f"\n{BANNER}", "") for k in keys["language"]}
    assert all(r.n_chars == len(r.text) for r in after["boilerplate"])
    assert keys["near_duplicates"] == [*range(150), 210, 220]
    assert keys["decontamination"] == keys["tokens"] == [*range(150), 210]

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in after["tokens"]:
        assert r.token_ids == tokenizer.encode(rows[r.doc_id][1].replace(f"\n{BANNER}", ""), add_special_tokens=False).ids


def test_a_corpus_without_documents(spark, corpus, tmp_path):
    folder, _ = corpus
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

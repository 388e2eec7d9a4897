"""Each text operator against a plain computation on small tables. All texts,
keys and licence lines here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mrrkit.llm import byte_pairs, decontamination, language, licenses, main_text, overlap_join, repetition, sharding, site_boilerplate, token_files

ODD_TEXTS = [None, "", " \n\t", "one", "One  two", "a\x0bb\x0cc", "x " * 4000, "éÉ ß 日本語 🙂 b", "<|endoftext|> it's  we'll\r\n\n y", "!!! ###"]


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, `end` int")


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(pattern, lowered)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizers_library(spark, tokenizer):
    rng = random.Random(3)
    alphabet = "aeilrstvd 'nEÉß\n\t\r  .,!0123  漢🙂\x00"
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]
    df = documents(spark, [(i, t, None, 1) for i, t in enumerate(texts)])
    source = byte_pairs.tokenizer_source()
    encoded = byte_pairs.encode_texts(df, source)
    found = {r.doc_id: r.token_ids for r in encoded.collect()}
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert found == expected
    back = {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, source).collect()}
    assert back == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}


def test_token_files_give_back_every_document(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    rows = [(i * 7 % 101, t, None, 1) for i, t in enumerate(ODD_TEXTS + ["some words here"] * 40)] + [(5, "again", None, 1), (5, "again", None, 1), (None, "no key", None, 1)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, rows), path, byte_pairs.tokenizer_source())
    found = sorted(token_files.read_token_spans(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k or 0))
    sums = Counter()
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
        sums[r.doc_id, r.ids_crc32] += 1
    ids = [(k, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for k, t, *_ in rows]
    assert sums == Counter((k, zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in ids)


def test_perfect_hash_is_one_to_one():
    keys = token_files.entry_keys(list(range(5000)))
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_repetition_equals_counting_windows(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(60), rng.choice([2, 5, 50])) for _ in range(150)] + [prose(rng, 30) + " " + "a b c d e f g h i j k l " * 9]
    found = repetition.measure_repetition(documents(spark, [(i, t, None, 1) for i, t in enumerate(texts)])).collect()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        def covered(n):
            runs = Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
            return len({i + k for i in range(len(words) - n + 1) if runs[tuple(words[i : i + n])] > 1 for k in range(n)})
        longest = 0
        while longest < len(words) and covered(longest + 1):
            longest += 1
            if len(words) > 1000:
                longest = len(words) - 1
        assert (r.n_words, r.n_repeat_words, r.n_covered, r.longest_repeat) == (len(words), covered(5), covered(10), longest), texts[r.doc_id][:80]


def test_lines_on_many_sites_go(spark):
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 30)}\n Accept all \nkeep {i}", f"s{i % 14}", 1) for i in range(40)]
    rows += [(100 + i, f"{prose(rng, 9)}\nnine sites", f"s{i}", 1) for i in range(9)]
    copied = prose(rng, 20)
    rows += [(200 + i, copied, f"s{i}", 1) for i in range(12)] + [(300, None, "s1", 1), (301, "", None, None), (None, "Accept all\n" + prose(rng, 9), None, 2)]
    found = {r.doc_id: r for r in site_boilerplate.remove_shared_lines(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for key, text, _, _ in rows:
        lines = (text or "").split("\n")
        gone = [x for x in lines if x.strip() == "Accept all"]
        assert found[key].n_removed == len(gone)
        assert found[key].text == (None if text is None else "\n".join(x for x in lines if x not in gone))


def test_shared_lines_go_from_short_pages_but_copies_stay(spark):
    rng = random.Random(2)
    notice = ["We use cookies to make this site work better for you.", "Read our terms before you go on."]
    copied = [prose(rng, 20) for _ in range(9)]
    rows = [(i, "\n".join([*notice, f"hi {i}"]), f"s{i % 12}", 1) for i in range(24)]
    rows += [(100 + i, "\n".join(copied), f"s{i}", 1) for i in range(12)]
    # Copies in which one word of one line is another.
    for i in range(24):
        words = [line.split() for line in copied]
        words[i % 9][10] = f"other{i}"
        rows.append((200 + i, "\n".join(map(" ".join, words)), f"s{i % 12}", 1))
    rows.append((300, "\n".join(notice), "s1", 1))
    found = {r.doc_id: (r.text, r.n_removed) for r in site_boilerplate.remove_shared_lines(documents(spark, rows)).collect()}
    expected = {i: (t, 0) for i, t, *_ in rows} | {i: (f"hi {i}", 2) for i in range(24)} | {300: ("", 2)}
    assert found == expected


def test_overlap_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", 4000)
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for size in (4, 12, 25, 60, 300):
        base = prose(rng, size).split()
        texts.append(" ".join(base))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = f"W{rng.randrange(9)}"
            texts.append(" ".join(copy[: size - rng.randrange(1 + size // 20)]).upper())
    rows = [(i, t, None, 1) for i, t in enumerate(texts)]
    for length, similarity in ((3, 0.9), (5, 0.8)):
        sets = []
        for t in texts:
            w = words_of(t)
            sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
        root = list(range(len(texts)))
        for a, b in combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= round(100 * similarity) * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
        found = overlap_join.overlap_components(documents(spark, rows), length, similarity).collect()
        assert {r.doc: (r.n_shingles, r.component) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = overlap_join.keep_one_each(documents(spark, [*rows, *rows[11:14]]), 5, 0.8)
    assert kept.columns == ["doc_id", "text", "source", "end"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_all_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", block)
    rng = random.Random(8)
    texts = [None, ""]
    for _ in range(4):
        words = prose(rng, 60).split()
        for _ in range(12):
            changed = list(words)
            changed[rng.randrange(60)] = f"x{rng.randrange(4)}"
            texts.append(" ".join(changed))
    texts.append(texts[5])
    sets = [frozenset(zip(w, w[1:])) for w in map(words_of, texts)]
    alike = {frozenset(p) for p in combinations({s for s in sets if s}, 2) if 10 * len(p[0] & p[1]) >= 9 * len(p[0] | p[1])}
    links, found = overlap_join.overlap_links(documents(spark, [(i, t, None, 1) for i, t in enumerate(texts)]), 2, 0.9)
    rows = found.collect()
    assert {r.doc: r.n_links for r in rows} == {i: sum(s in p for p in alike) for i, s in enumerate(sets)}
    held = {r.node: sets[r.doc] for r in rows}
    pairs = [frozenset((held[r.a], held[r.b])) for r in links.collect()]
    assert len(pairs) == len(alike) and set(pairs) == alike


def test_shared_passages_equal_comparing_windows(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 25)) for i in range(5)] + [(5, "Short one"), (6, "tiny"), (7, None), (8, "..."), (None, prose(rng, 12))]
    rows = [(i, t, None, 1) for i, t in enumerate(ODD_TEXTS)] + [(50, "a short-one b", None, 1), (50, "tiny", None, 1)]
    for i in range(40):
        source = items[i % 5][1].split()
        cut = source[rng.randrange(6) :][: rng.randrange(7, 16)]
        rows.append((100 + i, f"{prose(rng, rng.randrange(30))} {' - '.join(cut).upper()} {prose(rng, 5)}", None, 1))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for key, text in items:
        w = words_of(text, pattern)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add("" if key is None else str(key))
    expected = {}
    for key, text, *_ in rows:
        w, hit, names = words_of(text, pattern), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        if hit:
            expected[key, len(hit)] = sorted(names)
    df, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.shared_passages(df, benchmark).collect()
    assert {(r.doc, r.n_hit): r["items"] for r in found} == expected
    clean = decontamination.remove_contaminated(df, benchmark)
    assert clean.columns == df.columns and clean.count() == len(rows) - len(expected)
    assert decontamination.shared_passages(df, benchmark.limit(0)).count() == 0


def test_shards_are_exact_and_mixed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 20)
    df = spark.range(1003, numPartitions=5).selectExpr("id", "id % 3 as shard")
    found = sharding.shuffle_into_shards(df, 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(r.id for r in found) == list(range(1003))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {143, 144}
    assert sharding.shuffle_into_shards(df.limit(0), 7).count() == 0
    matrix = sharding.communication_matrix([100, 0, 7], 4, 1)
    assert matrix.sum(axis=1).tolist() == [100, 0, 7] and set(matrix.sum(axis=0)) <= {26, 27}


def test_document_texts_reach_their_shards(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one"), (2, None), (3, "drei ü")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shuffle = sharding.shuffle_into_shards
    # Sizes and checksums have to be those of the sharded texts, here in upper case.
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda *a: shuffle(*a).selectExpr("doc_id", "upper(text) as text", "shard", "slot"))
    found = {r.doc_id: (r["size"], r.text_crc32) for r in sharding.document_shards(spark, str(tmp_path), 2).collect()}
    assert found == {i: (8 + len(t), zlib.crc32(t)) for i, t in ((1, b"ONE"), (2, b""), (3, "DREI Ü".encode()))}


def test_gradients_and_languages(spark):
    rng = np.random.default_rng(1)
    network = language.ByteNetwork.new(["a", "b"], rng)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    codes, labels = rng.integers(97, 100, (5, 4)), np.array([0, 1, 1, 0])
    loss = lambda: -np.log(network.probabilities(codes)[:, labels, np.arange(4)]).mean()
    for name, grad in network.gradients(codes, labels).items():
        at = (1, 98 if name[0] == "x" else 0)
        network.weights[name][at] += 1e-4
        high = loss()
        network.weights[name][at] -= 2e-4
        assert grad[at] == pytest.approx((high - loss()) / 2e-4, rel=1e-3, abs=1e-7)
        network.weights[name][at] += 1e-4

    words = {"xx": ["der", "und", "nicht", "über"], "yy": ["the", "and", "with", "of"]}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[k], k=30)), k, 1) for i in range(200) for k in words]
    labelled = documents(spark, rows).selectExpr("doc_id as id", "text", "source as lang")
    tests = [(900, " ".join(words["xx"] * 50), "yy", 1), (901, "the and of with", None, 1), (902, None, None, 1), (903, "12 !?", None, 1), (904, "", None, 1)]
    found = {r.doc_id: r for r in language.label_languages(documents(spark, tests), labelled).collect()}
    assert [found[i].lang_pred for i in range(900, 905)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.label_languages(documents(spark, tests), labelled.limit(0)).filter("lang_pred <> 'und'").count() == 0


def test_notices_are_found_in_place(spark):
    gpl = "This work is licensed under the\n  GNU General Public License, version 2"
    text = f"Intro text. {gpl}. Then more. Released under the MIT License. Released under the MIT License."
    rows = [(i, t, None, 1) for i, t in enumerate([*ODD_TEXTS, text, "I got my driving license under the bridge."])]
    found = licenses.scan_licenses(documents(spark, rows)).orderBy("begin").collect()
    assert [(r.doc_id, r.license) for r in found] == [(10, "GPL-2.0"), (10, "MIT"), (10, "MIT")]
    assert found[0].notice == gpl and text[found[1].begin : found[1]["end"]] == "Released under the MIT License"
    assert licenses.patience_pairs(list("xabcdey"), list("abqde")) == [(1, 0), (2, 1), (4, 3), (5, 4)]


def test_no_notice_is_lost_before_it_is_aligned():
    assert [n[0] for n in licenses.find_notices("Licensed under the MIT License")] == ["MIT"]
    rng = random.Random(4)
    for template in licenses._TEMPLATES:
        size = len(template.words)
        for _ in range(50):
            # As many other words as a notice may have, in any places but those of the name.
            free = [i for i, w in enumerate(template.words) if w not in template.must]
            other = set(rng.sample(free, min(len(free), size - template.need)))
            words = [f"x{i}" if i in other else w for i, w in enumerate(template.words)]
            if len(licenses.patience_pairs(words, template.words)) >= template.need:
                assert licenses.find_notices(" ".join(words)), words


@pytest.mark.parametrize(
    "text, name",
    [
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Released under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Licensed under CC BY-NC 3.0", "CC-BY-NC-3.0"),
        ("This work is licensed under a Creative Commons Attribution 3.0 Unported License", "CC-BY-3.0"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License", "GPL"),
        ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
        ("Licensed under the Apache License, Version 2.0", "Apache-2.0"),
        ("Licensed under the Foo License", None),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under the BSD 3-Clause License", "BSD-3-Clause"),
        ("Licensed under the Mozilla Public License, Version 2.0", "MPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ],
)
def test_licences_are_told_from_their_neighbours(text, name):
    assert [n[0] for n in licenses.find_notices(f"Some text. {text}. More text.")] == [name] * (name is not None)


def test_every_wording_gives_its_own_licence():
    for name, _, text in licenses.TEMPLATES:
        assert [n[:2] for n in licenses.find_notices(f"Some text. {text} More text.")] == [(name, 1.0)], text


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies, many, many, many.</p></div>
    <article><header><h1>A &amp; B</h1></header><p>First,&nbsp;long <b>para</b>graph<br>goes on<p>Second <a href="x>y">one</a>
    <script>var a = "</p>";</script><form><p>Join, now, please</p></form><ul><li>x<li>y</ul><div id="comments"><p>Nice, really, nice.</p></div>
    </article><aside><p>Related, texts, here</p></aside><footer>&copy;</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just & text"), (5, "<p>open < tag")], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.with_main_text(pages).collect()}
    assert found == {1: "A & B First, long paragraph goes on Second one x y", 2: "", 3: "", 4: "just & text", 5: "open < tag"}


@pytest.mark.parametrize(
    "start, end",
    [
        ('<article class="post category-social">', "</article>"),
        ('<div class="content has-sidebar">', "</div>"),
        ('<div id="page"><div class="content-sidebar-wrap"><div class="entry">', "</div></div></div>"),
        ('<article><div class="entry with-banner">', "</div></article>"),
    ],
)
def test_articles_stay_whatever_their_names(start, end):
    article = "<h1>Title</h1><p>The first paragraph, which is long, goes on for a while.</p><p>The second one, too, has some words.</p>"
    menu = '<div class="menu"><ul>' + '<li><a href="/">Some page, or other</a></li>' * 30 + "</ul></div>"
    page = f"""<body>{menu}{start}{article}<div class="share-box"><p>Tell your friends</p></div>{end}
    <div class="sidebar"><p>Other, texts</p></div><div class="comments-area"><p>{"Nice, really, nice. " * 40}</p></div></body>"""
    expected = "Title The first paragraph, which is long, goes on for a while. The second one, too, has some words."
    assert main_text.extract_main_text(page) == expected

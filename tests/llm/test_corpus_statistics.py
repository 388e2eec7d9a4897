"""Source divergence, ranked search and text quality against plain computations.
All texts, sources and labels here are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mrrkit.llm import quality, ranked_search, source_divergence
from mrrkit.llm.common import LETTERS, terms_of

LOWER = {i: i + 32 for i in range(65, 91)}
ODD_TEXTS = [None, "", " \n", "1 2 3", "É é ß", "a" * 5000, "日本語 日本語", "don't STOP-me now 4ever", "\x00a\x7fb"]


def terms(text, pattern=r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"):
    return [w.translate(LOWER) for w in re.findall(pattern, text or "")]


def prose(rng, n, vocabulary):
    return " ".join(f"{rng.choice('aBcdé')}{rng.choice(['ou', 'en', 'st'])}{'x' * rng.randrange(vocabulary)}" for _ in range(n))


def test_terms_are_cut_where_a_pattern_cuts_them():
    texts = ODD_TEXTS + ["one", "Two three"]
    for array in (pa.array(texts, pa.string()), pa.array(["skipped words", *texts], pa.string())[1:]):
        found, starts = terms_of(array, LETTERS)
        assert [found.to_pylist()[a:b] for a, b in zip(starts, starts[1:])] == [terms(t) for t in texts]


def expected_divergence(rows, least=10, top=10):
    counts, spread, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        group = (lang or "", source or "")
        groups.add(group)
        counts[group].update(terms(text))
        spread[group[0]].update(set(terms(text)))
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in spread[lang].items() if n >= least)
        sources = [s for g, s in groups if g == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def chances(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        usual, own = chances(whole), {s: chances(counts[lang, s]) for s in sources}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(o, sum(far(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            words = [(t, far(own[s][t], usual[t])) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, items, n in (("pair", pairs, len(pairs)), ("term", words, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:n]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return sorted(out)


def test_divergence_equals_comparing_all_terms(spark):
    rng = random.Random(5)
    rows = [(prose(rng, rng.randrange(60), 9), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "Z", None])) for _ in range(240)]
    rows += rows[:40] * 3 + [(t, "en", "a") for t in ODD_TEXTS] + [(None, "fr", "alone"), (None, "xx", "s1"), ("few words", "xx", "s2")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    found = source_divergence.source_divergence(df)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows)
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def expected_search(docs, items, top=10):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    bags = [(key, Counter(terms(text, pattern))) for key, text in docs]
    bags = [(key, bag, bag.total()) for key, bag in bags if bag]
    n, length = len(bags), sum(x for _, _, x in bags)
    spread = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for key, bag, own in bags:
            m = 25 + 75 * own * n // length
            held = [(t, bag[t]) for t in terms(text, pattern) if t in bag]
            scores.append((-sum(int(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * m)) for t, tf in held), key))
        out += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:top]) if score < 0]
    return sorted(out)


@pytest.mark.parametrize("block", [8 << 20, 400])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "TILE_ITEMS", 3)
    monkeypatch.setattr(ranked_search, "TILE_CELLS", 600)
    rng = random.Random(6)
    docs = [(1000 - i, prose(rng, rng.randrange(40), 12)) for i in range(300)]
    docs += [(2000 + i, docs[7][1]) for i in range(25)] + [(3000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, prose(rng, 1 + i, 12)) for i in range(10)] + [(50, docs[7][1]), (51, None), (52, "unheard-of"), (53, "4EVER")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int")
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    found = ranked_search.ranked_search(df, queries)
    assert sorted(map(tuple, found.collect())) == expected_search(docs, items)


def test_search_without_documents_or_items(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(df.limit(0), queries).count() == 0
    assert ranked_search.ranked_search(df, queries.limit(0)).count() == 0
    assert ranked_search.ranked_search(df, queries).count() == 1


def test_tile_scores_stay_exact_beyond_doubles():
    tile = ranked_search.Tile(np.array([0]), np.array([3, 5]), np.array([[1], [2]]))
    owner, term, value = np.array([0, 0, 1]), np.array([3, 5, 5]), np.array([2**53 + 1, 7, 3])
    assert tile.scores(owner, term, value, 2).tolist() == [[2**53 + 15], [6]]


def test_trees_walk_like_a_loop_over_nodes():
    rng = np.random.default_rng(1)
    numbers = rng.normal(size=(3000, 5)).round(1)
    labels = ((numbers[:, 0] > 0.3) ^ (numbers[:, 3] > 0)).astype(int)
    model = quality.fit_trees(numbers[:2000], labels[:2000])
    found = model.scores(numbers)
    assert ((found[2000:] >= 0.5) == labels[2000:]).mean() > 0.97
    for row in range(0, 3000, 400):
        total = model.base
        for features, limits, leaves in zip(model.features, model.limits, model.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if numbers[row, features[node]] > limits[node] else 1)
            total += leaves[node - len(features)]
        assert found[row] == pytest.approx(1 / (1 + math.exp(-total)))


def test_statistics_do_not_depend_on_the_neighbours():
    texts = ODD_TEXTS + ["The same the same the same\nthe same", "x | y | z\n!!! ###"]
    together = quality.text_statistics(pa.array(texts, pa.string()))
    for text, row in zip(texts, together):
        assert np.array_equal(quality.text_statistics(pa.array([text], pa.string()))[0], row)
    assert np.isfinite(together).all() and not together[:2].any()


def test_quality_of_texts_that_were_not_labelled(spark):
    rng = random.Random(7)
    good = lambda: prose(rng, rng.randrange(20, 90), 9)
    bad = lambda: rng.choice([" ".join([rng.choice(["buy", "now"])] * rng.randrange(20, 60)), good().replace(" ", " ### ")])
    rows = [(i, (good if i % 3 else bad)(), i) for i in range(400)]
    df = spark.createDataFrame(rows + [(900 + i, t, None) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 1) for i in range(200)] + [(None, 1, 1), (3, None, 1), (5000, 0, 1)], "doc_id long, quality int, text int")
    scored = {r.doc_id: r.score for r in quality.score_quality(df, quality.train_quality(df, labels)).collect()}
    assert len(scored) == 400 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scored.values())
    assert sum((scored[i] >= 0.5) == (i % 3 > 0) for i in range(200, 400)) >= 190
    unknown = quality.train_quality(df, labels.limit(0))
    assert {r.score for r in quality.score_quality(df, unknown).collect()} == {0.5}

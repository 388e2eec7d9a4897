"""Removal of lines that many sites share. All pages here are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from mrrkit.llm import site_boilerplate
from mrrkit.llm.site_boilerplate import END_CHARS, MIN_SITES

BANNER = "Accept all cookies to go on reading"


def removed(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, line int, n_removed string")
    return sorted((r.doc_id, r.text, r.n_removed) for r in site_boilerplate.remove_shared_lines(df).collect())


def by_hand(rows):
    """The same rule over all pages at once, with plain sets."""
    pages = {(site, text): {x.strip() for x in text.split("\n")} - {""} for _, text, site, *_ in rows if text is not None}
    sites = defaultdict(set)
    for (site, _), lines in pages.items():
        for x in lines:
            sites[x] |= {site} - {None}
    shared = {x for x, on in sites.items() if len(on) >= MIN_SITES}
    ends = lambda x: ((0, x[:END_CHARS]), (1, x[-END_CHARS:]))
    company = defaultdict(set)
    for lines in pages.values():
        missing = {e for x in shared - lines for e in ends(x)}
        own = frozenset(x for x in lines - shared if not missing & set(ends(x)))
        for x in lines & shared:
            company[x].add(own)
    gone = {x for x, beside in company.items() if len(beside) >= MIN_SITES}
    out = []
    for key, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip() not in gone]
        out.append((key, None if text is None else "\n".join(kept), len(lines) - len(kept)))
    return sorted(out)


def pages(own, n=40, sites=20):
    return [(i, "\n".join([*own(i), BANNER]), f"site{i % sites}", 1, "x") for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        pages(lambda i: [f"{i} tells its own story"]),
        pages(lambda i: [f"{i} tells its own story"]) * 2,
        pages(lambda i: [f"{i} tells its own story"] * 2),
        pages(lambda i: [f"Accept all cookies, says page {i}"]),
        pages(lambda i: [f"{i} tells its own story"], 20) + [(100 + i, BANNER, f"site{i}", 1, "x") for i in range(20)],
    ],
    ids=["once", "repeated rows", "repeated lines", "alike lines", "banner alone on some"],
)
def test_a_banner_goes_from_every_page(spark, rows):
    found = removed(spark, rows)
    assert sum(n for _, _, n in found) == len(rows)
    assert not any(BANNER in text for _, text, _ in found)


def test_pages_with_nothing_but_a_shared_line_are_copies(spark):
    found = removed(spark, pages(lambda i: []))
    assert all(n == 0 and text == BANNER for _, text, n in found)


def test_removal_equals_the_rule_by_hand(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    line = lambda n=8: " ".join(rng.choices(words, k=n))
    banners = [line(5) for _ in range(6)]
    story = [line(9) for _ in range(5)]
    rows = []
    for i in range(260):
        lines = [line() for _ in range(rng.randrange(4))] + rng.sample(banners, rng.randrange(4))
        if i % 5 == 0:  # a story that is copied everywhere, at times with another word
            lines = list(story)
            if i % 2:
                at = rng.randrange(5)
                lines[at] = lines[at].replace(lines[at].split()[4], "other")
        if i % 7 == 0:
            lines = [f" {x}\t" for x in lines] * 2
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), f"s{rng.randrange(16)}" if i % 11 else None, i, None))
    rows += rows[:30] + [(900, None, "s1", 1, None), (901, "", "s2", 1, None), (902, "\n\n", None, 1, None)]
    found = removed(spark, rows)
    assert found == by_hand(rows)
    assert any(n for _, _, n in found)


def test_no_pages(spark):
    assert removed(spark, []) == []

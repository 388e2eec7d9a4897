"""Licence notices in texts, found by patience alignment with templates.

A notice may be cut, re-wrapped or reworded in places. Words that occur once in
both the text and a template anchor the alignment; the longest run of anchors in
the same order is kept, and the gaps between them are aligned the same way. The
share of a template's words that find a partner is its coverage. The words that
name the licence and its version have to be among them.

Covered are MIT, ISC, zlib, Unlicense, CC0-1.0, BSL-1.0, BSD-2-Clause, BSD-3-Clause,
Apache (1.1, 2.0), MPL (1.1, 2.0), EPL (1.0, 2.0), GPL (1 to 3), LGPL (2, 2.1, 3),
AGPL-3.0, and Creative Commons BY, BY-SA, BY-NC, BY-ND, BY-NC-SA and BY-NC-ND (1.0 to
4.0), each by its usual English notice and a short "Licensed under". Other licences,
other languages and bare identifiers give no row.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mrrkit.llm.common import read_parquet_table, slices

# Licence, words that a notice has to have (they tell it from its neighbours), and
# a common wording; a licence may have several. A name without a version is for
# notices that give none, or one that is not listed.
TEMPLATES = [
    ("MIT", "mit", "Released under the MIT License."),
    (
        "MIT",
        "granted deal",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache", "apache", "Licensed under the Apache License."),
    ("ISC", "isc", "Licensed under the ISC License."),
    (
        "ISC",
        "fee granted appear",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Zlib", "zlib", "Licensed under the zlib License."),
    (
        "Zlib",
        "as-is authors",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
        "any damages arising from the use of this software.",
    ),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "boost", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "cc0", "Licensed under CC0 1.0."),
    (
        "CC0-1.0",
        "waived neighboring",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    (
        "CC0-1.0",
        "dedicated neighboring",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.",
    ),
    ("MPL", "mozilla", "Licensed under the Mozilla Public License."),
    ("MPL-1.1", "mozilla 1.1", "Licensed under the Mozilla Public License, Version 1.1."),
    ("MPL-2.0", "mozilla 2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-1.1",
        "mozilla 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "MPL-2.0",
        "mozilla 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("EPL", "eclipse", "Licensed under the Eclipse Public License."),
]
for _version in ("1.0", "2.0"):
    _made = "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
    TEMPLATES += [
        (f"EPL-{_version}", f"eclipse {_version}", f"Licensed under the Eclipse Public License, Version {_version}."),
        (f"EPL-{_version}", f"eclipse {_version}", f"{_made} {_version}"),
        (f"EPL-{_version}", f"eclipse v{_version}", f"{_made} v{_version}"),
    ]

# The second BSD licence has the conditions of the first and one more.
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
TEMPLATES += [
    ("BSD", "bsd", "Licensed under the BSD License."),
    ("BSD-2-Clause", "bsd 2-clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "bsd 3-clause", "Licensed under the BSD 3-Clause License."),
    ("BSD", "redistribution binary", _BSD),
    ("BSD-2-Clause", "redistribution reproduce", _BSD_2),
    ("BSD-3-Clause", "redistribution reproduce endorse", f"{_BSD_2} {_BSD_3}"),
]

for _version in ("1.1", "2.0"):
    TEMPLATES += [
        (f"Apache-{_version}", f"apache {_version}", f"Licensed under the Apache License, Version {_version}."),
        (
            f"Apache-{_version}",
            f"apache {_version}",
            f'Licensed under the Apache License, Version {_version} (the "License"); you may not use this file except in compliance with '
            f"the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-{_version}",
        ),
    ]


def _gnu(name: str, kind: str, versions: str) -> Iterator[tuple[str, str, str]]:
    """Notices of a GNU licence, whose full name has ``kind`` before "Public"."""
    must = f"gnu {kind.lower()}"
    short = f"This work is licensed under the GNU {kind} Public License"
    long_ = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation"
    ).format(kind)
    yield from ((name, must, short), (name, must, long_))
    for version in versions.split():
        yield f"{name}-{version}.0" if "." not in version else f"{name}-{version}", f"{must} {version}", f"{short}, version {version}."
        ending = f"either version {version} of the License, or (at your option) any later version."
        yield f"{name}-{version}.0" if "." not in version else f"{name}-{version}", f"{must} {version}", f"{long_}, {ending}"


TEMPLATES += _gnu("GPL", "General", "1 2 3")
TEMPLATES += _gnu("LGPL", "Lesser General", "2.1 3")
TEMPLATES += _gnu("LGPL", "Library General", "2")
TEMPLATES += _gnu("AGPL", "Affero General", "3")


def _creative_commons(code: str, title: str) -> Iterator[tuple[str, str, str]]:
    """Notices of a Creative Commons licence in all its versions."""
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        name = f"CC-{code}-{version}"
        yield name, f"{code.lower()} {version}", f"Licensed under CC {code} {version}."
        area = {"3.0": "Unported ", "4.0": "International "}.get(version, "")
        yield name, f"commons {title.lower()} {version}", f"This work is licensed under a Creative Commons {title} {version} {area}License."


TEMPLATES += _creative_commons("BY", "Attribution")
TEMPLATES += _creative_commons("BY-SA", "Attribution-ShareAlike")
TEMPLATES += _creative_commons("BY-NC", "Attribution-NonCommercial")
TEMPLATES += _creative_commons("BY-ND", "Attribution-NoDerivatives")
TEMPLATES += _creative_commons("BY-ND", "Attribution-NoDerivs")
TEMPLATES += _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike")
TEMPLATES += _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")
TEMPLATES += _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")

# Share of a template's words that a notice has to match.
MIN_COVERAGE = 0.8

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def patience_pairs(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Index pairs of equal words, ascending in both lists."""
    out, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        once = {w for w, n in Counter(text[a:a_end]).items() if n == 1}
        place = {w: i for i, w in enumerate(template[b:b_end], b)}
        counts = Counter(template[b:b_end])
        anchors = [(i, place[w]) for i, w in enumerate(text[a:a_end], a) if w in once and counts[w] == 1]
        if not anchors:
            continue
        # Longest increasing run: the smallest last index for each length.
        lasts, tops, below = [], [], []
        for k, (_, j) in enumerate(anchors):
            at = bisect_left(lasts, j)
            below.append(tops[at - 1] if at else -1)
            lasts[at:], tops[at:] = [j, *lasts[at + 1 :]], [k, *tops[at + 1 :]]
        k = tops[-1]
        while k >= 0:
            i, j = anchors[k]
            out.append((i, j))
            open_.append((i + 1, a_end, j + 1, b_end))
            a_end, b_end, k = i, j, below[k]
        open_.append((a, a_end, b, b_end))
    return sorted(out)


class _Template:
    def __init__(self, name: str, must: str, text: str):
        self.name, self.words = name, [w.lower() for w in WORD.findall(text)]
        self.need = math.ceil(MIN_COVERAGE * len(self.words) - 1e-9)
        self.must, self.vocabulary = set(must.split()), set(self.words)
        # No notice is without this word, so it is looked for first.
        self.key = max(self.must, key=lambda w: (self.words.count(w) == 1, len(w), w))
        self.key_at = self.words.index(self.key)

    def align(self, text: list[str], at: int) -> list[tuple[int, int]]:
        """Pairs of equal words, with the key word that stands ``at`` a place in ``text``."""
        before = patience_pairs(text[:at], self.words[: self.key_at])
        behind = patience_pairs(text[at + 1 :], self.words[self.key_at + 1 :])
        return [*before, (at, self.key_at), *((i + at + 1, j + self.key_at + 1) for i, j in behind)]


_TEMPLATES = [_Template(*t) for t in TEMPLATES]
_KEYS = sorted({t.key for t in _TEMPLATES})


def find_notices(text: str | None) -> list[tuple[str, float, int, int]]:
    """``(licence, coverage, begin, end)`` of each notice in a text, by place;
    begin and end count characters. Of notices that overlap, the one with more
    matched words stays, then the one with the higher coverage."""
    lowered = (text or "").lower()
    if not any(key in lowered for key in _KEYS):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    words = [text[i:j].lower() for i, j in places]
    held = {key: [] for key in _KEYS}
    for i, word in enumerate(words):
        if word in held:
            held[word].append(i)
    found = []
    for template in _TEMPLATES:
        size, after = len(template.words), 0
        for at in held[template.key]:
            if at < after:
                continue
            start = max(after, at - size - size // 2)
            near = words[start : at + size + size // 2]
            if not template.must.issubset(near) or sum(w in template.vocabulary for w in near) < template.need:
                continue
            pairs = template.align(near, at - start)
            if len(pairs) >= template.need and template.must.issubset(template.words[j] for _, j in pairs):
                first, after = start + pairs[0][0], start + pairs[-1][0] + 1
                found.append((len(pairs), len(pairs) / size, template.name, places[first][0], places[after - 1][1]))
    kept = []
    for _, coverage, name, begin, end in sorted(found, key=lambda x: (-x[0], -x[1], x[3])):
        if all(end <= b or begin >= e for _, _, b, e in kept):
            kept.append((name, coverage, begin, end))
    return sorted(kept, key=lambda x: x[2])


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice: ``key``, ``license``, ``coverage``,
    ``begin`` and ``end`` (character offsets of the first and behind the last
    word that matches) and ``notice``, the text between. Texts
    without a notice, empty and null ones have no row."""
    names = ["license", "coverage", "begin", "end", "notice"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part["text"].to_pylist()
            rows = [(i, *n, texts[i][n[2] : n[3]]) for i, t in enumerate(texts) for n in find_notices(t)]
            at, *columns = zip(*rows) if rows else [()] * 6
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            keys = part["key"].take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns, types)], ["key", *names])

    rows = df.selectExpr(f"`{key}` as key", f"`{text}` as text")
    schema = rows.select("key").schema
    for name, kind in zip(names, ("string", "double", "long", "long", "string")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(work, schema).withColumnRenamed("key", key)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read_parquet_table(spark, data_dir, "documents"))

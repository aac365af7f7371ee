"""Finds license notices and measures how much of each is there, by patience
alignment.

Words that occur exactly once in both a stretch of text and a template are
anchors. The longest increasing subsequence of the anchors fixes an alignment,
and the gaps between them are aligned the same way, where more words have become
unique. The coverage is the share of the template's words that are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from pkgutil import get_data

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.shingles import LETTER_BYTES, runs
from meridian.llm.words import char_places


def _gnu(license: str, version: str) -> list[str]:
    """The usual headers of works under a GNU license."""
    terms = f"under the terms of the GNU {license}"
    free = "This program is free software: you can redistribute it and/or modify it"
    by = "as published by the Free Software Foundation"
    return [f"This work is licensed under the GNU {license}, version {version}",
            f"{terms} {by}, either version {version}",
            f"{terms} version {version} {by}",
            f"{free} {terms} {by}, either version {version} of the License, or (at your option) "
            "any later version"]


# Names of licenses and the notices by which texts declare them.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction"],
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "AGPL-3.0": [*_gnu("Affero General Public License", "3"),
                 "GNU Affero General Public License Version 3, 19 November 2007"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Licensed under CC0 1.0", "To the extent possible under law, the author has waived all "
                "copyright and related or neighboring rights to this work"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "All-Rights-Reserved": ["All rights reserved"],
}
# Licenses whose whole text is known, in ``license_texts``.
WHOLE_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0",
               "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "OFL-1.1", "Unlicense")


def known_notices() -> dict[str, list[str]]:
    """``NOTICES`` and the whole texts of licenses."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for name in WHOLE_TEXTS:
        text = get_data("meridian.llm", f"license_texts/{name}.txt")
        found.setdefault(name, []).append(text.decode())
    # The AGPL is the GPL but for its name, preamble and one section.
    found["AGPL-3.0"].append(re.sub("(?i)(gnu) (general)", r"\1 Affero \2", found["GPL-3.0"][-1]))
    return found


def patience(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned positions (in text, in template), increasing in both."""
    aligned, waiting = [], [(0, len(text), 0, len(template))]
    while waiting:
        a, b, c, d = waiting.pop()
        # Equal ends are aligned first; they hold no anchors if their words repeat.
        while a < b and c < d and text[a] == template[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        if a == b or c == d:
            continue
        places: dict[int, list[int]] = {}
        for side, words, first, last in ((0, text, a, b), (1, template, c, d)):
            for i in range(first, last):
                if side == 0 or words[i] in places:
                    places.setdefault(words[i], [0, 0, 0, 0])[2 * side] += 1
                    places[words[i]][2 * side + 1] = i
        anchors = sorted((x[1], x[3]) for x in places.values() if x[0] == x[2] == 1)
        chosen = _longest_increasing(anchors)
        aligned += chosen
        if chosen:
            for (i, j), (k, n) in zip([(a - 1, c - 1), *chosen], [*chosen, (b, d)], strict=True):
                waiting.append((i + 1, k, j + 1, n))
    return sorted(aligned)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs`` whose second values increase."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    chosen, k = [], ends[-1] if ends else -1
    while k >= 0:
        chosen.append(pairs[k])
        k = back[k]
    return chosen[::-1]


class NoticeFinder:
    def __init__(self, notices: dict[str, list[str]], coverage: float):
        self.coverage = coverage
        templates = [(name, runs(text.encode(), LETTER_BYTES)[0])
                     for name, texts in notices.items() for text in texts]
        self.known = np.unique(np.concatenate([words for _, words in templates]))
        self.templates = []
        for name, words in templates:
            places = np.searchsorted(self.known, words)
            self.templates.append((name, places, *np.unique(places, return_counts=True)))

    def find(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end), offsets in bytes, without overlaps.

        Only stretches around a template's rarest words are aligned: a notice
        with the wanted coverage lacks at most a known number of words, so one
        of one more than that many is in it."""
        words, starts, ends = runs(text, LETTER_BYTES)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == words)
        held = at[places]
        counts = np.bincount(held, minlength=len(self.known))
        found = []
        for name, template, distinct, needed in self.templates:
            n = len(template)
            missing = int((1 - self.coverage) * n + 1e-9)
            if np.minimum(counts[distinct], needed).sum() < n - missing:
                continue
            times = counts[template]
            rare = np.argsort(times, kind="stable")[:missing + 1].tolist()
            slack = missing + 2
            windows = sorted({max(0, i - j - slack) for j in rare
                              for i in places[held == template[j]].tolist()})
            # Words that no template knows are alike here: they match nothing.
            wanted, free, tried = template.tolist(), 0, -1
            for first in windows:
                first = max(first, free)  # copies of a notice may follow each other at once
                if first == tried:
                    continue
                tried = first
                last = first + n + 2 * slack
                while last - first >= n - missing:
                    stretch = np.where(self.known[at[first:last]] == words[first:last], at[first:last], -1)
                    # No alignment has more words than both sides hold.
                    held_here = np.bincount(stretch + 1, minlength=len(self.known) + 1)[distinct + 1]
                    if np.minimum(held_here, needed).sum() < n - missing:
                        break
                    aligned = patience(stretch.tolist(), wanted)
                    share = len(aligned) / n
                    if share < self.coverage:
                        break
                    low, high = first + aligned[0][0], first + aligned[-1][0]
                    free = max(free, high + 1)
                    found.append((2 * len(aligned) - n, share, name, int(starts[low]), int(ends[high])))
                    last = low  # another copy may stand before this one
        # Of overlapping notices the one with the most aligned words less missing ones
        # counts: a whole license before a header in it, and the right one of two alike.
        chosen: list[tuple[int, int, str, float]] = []  # by place, so that only neighbours can overlap
        for _, share, name, start, end in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            k = bisect_left(chosen, (start,))
            if (k == 0 or chosen[k - 1][1] <= start) and (k == len(chosen) or end <= chosen[k][0]):
                chosen.insert(k, (start, end, name, share))
        return [(name, share, start, end) for start, end, name, share in chosen]


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", coverage: float = 0.8) -> DataFrame:
    """A row per notice found: id, license, coverage, start, end (code points).
    Texts that are NULL, empty or without a notice give no row."""
    wanted = docs.sparkSession.sparkContext.broadcast(notices or known_notices())
    source = docs.where(F.col(text_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(wanted.value, coverage)
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py()
                if notices_here := finder.find(text):
                    names, shares, *edges = zip(*notices_here, strict=True)
                    starts, ends = char_places(text, np.array(edges)).tolist()
                    rows += zip([i] * len(names), names, shares, starts, ends, strict=True)
            at, *columns = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["id", "license", "coverage", "start", "end"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scanned, f"id {kind}, license string, coverage double, start long, end long") \
        .withColumnRenamed("id", id_col)

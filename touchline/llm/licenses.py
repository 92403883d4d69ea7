"""License notices and texts in documents, by MinHash over overlapping windows.

Templates are short notices, standard file headers and whole license texts.
They are cut into pieces of at most `PIECE` runs of three words, long ones of
`LONG_PIECE`. The same
runs of a document are looked at in overlapping windows twice as long as a
piece, so every occurrence of a piece lies whole in some window and makes up
half of it. With `BANDS` bands of one MinHash value each, a window that holds
a piece shares a value with it unless 20 even chances fail, one in a million.
A shared value only retrieves the template: a match is reported when the
document really contains `CONTAINED` of the template's runs at that place. A
long template is looked for there only when a quarter of its pieces is
retrieved, and where licenses share their wording the closest one is named.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.llm.contamination import WORDS
from touchline.llm.words import hashed_words, in_parts, mix

PIECE = 8
LONG_PIECE = 64
BANDS = 20
CONTAINED = 0.8

#: Whole license texts, each named by its license; an underscore begins what tells several texts of one license apart.
TEXTS = Path(__file__).parent / "license_texts"

_HEADER = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
_ONLY = "under the terms of the GNU General Public License version {} as published by the Free Software Foundation"

#: Short forms in which common licenses are stated, standard file headers, and the openings of full texts.
NOTICES = {
    "agpl-3.0": [_HEADER.format("Affero General Public License", "3"), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "cc0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "gpl-2.0": [_HEADER.format("General Public License", "2"), _ONLY.format("2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _HEADER.format("General Public License", "3"),
        _ONLY.format("3"),
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-2.0": [_HEADER.format("Library General Public License", "2"), "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "lgpl-2.1": [_HEADER.format("Lesser General Public License", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl-3.0": [_HEADER.format("Lesser General Public License", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

MATCHES = "array<struct<license:string,start:bigint,end:bigint,contained:double>>"

_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of the three words from each word on."""
    following = np.concatenate([hashes[1:], np.zeros(2, dtype=np.uint64)])
    return mix(hashes * np.uint64(3) + following[: len(hashes)] * np.uint64(5) + following[1 : len(hashes) + 1] * np.uint64(7))


def license_templates() -> dict[str, list[str]]:
    """The notices, and the terms of every whole text without preamble and appendix."""
    templates = {name: list(texts) for name, texts in NOTICES.items()}
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms = re.search(r"\n\s*TERMS AND CONDITIONS(.*?)END OF TERMS AND CONDITIONS", text, re.DOTALL)
        templates.setdefault(path.stem.split("_")[0], []).append(terms[1] if terms else text)
    return templates


class Templates:
    """Runs of every template, and the MinHash values of its pieces by piece length."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        names = [(name, text) for name, texts in notices.items() for text in texts]
        found = hashed_words(pa.array([text for _, text in names], type=pa.large_string()), WORDS)
        self.names, self.runs, self.pieces, values = [], [], [], {}
        for k, (name, _) in enumerate(names):
            runs = _runs(found.hashes[found.of(k)])[:-2]
            if not len(runs):
                continue
            size = LONG_PIECE if len(runs) >= LONG_PIECE else min(PIECE, len(runs))
            pieces = {*range(0, len(runs) - size + 1, size), len(runs) - size}
            for at in pieces:
                for band, factor in enumerate(_FACTORS):
                    smallest = (runs[at : at + size] * factor).min()
                    values.setdefault(size, []).append((band, int(smallest), len(self.names), at))
            self.names.append(name)
            self.runs.append(runs)
            self.pieces.append(len(pieces))
        self.values = {size: self._by_band(rows) for size, rows in values.items()}

    @staticmethod
    def _by_band(rows: list[tuple[int, int, int, int]]) -> list[dict[int, list[tuple[int, int]]]]:
        bands: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(BANDS)]
        for band, value, template, at in rows:
            bands[band].setdefault(value, []).append((template, at))
        return bands

    def candidates(self, runs: np.ndarray) -> list[tuple[int, int, int]]:
        """Templates that windows share values with, and from where to where to look for each."""
        retrieved: dict[int, set[tuple[int, int]]] = {}
        for size, bands in self.values.items():
            starts = np.arange(0, len(runs), size)
            for factor, known in zip(_FACTORS, bands):
                smallest = np.minimum.reduceat(runs * factor, starts)
                windows = np.minimum(smallest, np.append(smallest[1:], smallest[-1:]))
                wanted = np.sort(np.fromiter(known, dtype=np.uint64, count=len(known)))
                places = np.minimum(np.searchsorted(wanted, windows), len(wanted) - 1)
                for window in np.flatnonzero(wanted[places] == windows):
                    for template, at in known[int(windows[window])]:
                        retrieved.setdefault(template, set()).add((int(starts[window]) - at, at))
        return [(template, *span) for template, own in sorted(retrieved.items()) for span in self._spans(template, sorted(own))]

    def _spans(self, template: int, places: list[tuple[int, int]]) -> set[tuple[int, int]]:
        """Where to look for a template, given about where it begins by each piece retrieved."""
        length = len(self.runs[template])
        if length < LONG_PIECE:
            return {(about - PIECE, about + length + 2 * PIECE) for about, _ in places}
        # Words put in or left out move the later pieces against the first.
        gap = 2 * LONG_PIECE + length // 8
        breaks = [k for k in range(1, len(places)) if places[k][0] - places[k - 1][0] > gap]
        groups = [places[i:j] for i, j in zip([0, *breaks], [*breaks, len(places)])]
        enough = [own for own in groups if 4 * len({at for _, at in own}) >= self.pieces[template]]
        return {(own[0][0] - 2 * LONG_PIECE, own[-1][0] + length + 2 * LONG_PIECE) for own in enough}


def _closest(found: dict[tuple[str, int, int], float]) -> dict[tuple[str, int, int], float]:
    """Matches without those that lie at least half inside a closer match of another license."""
    ordered = sorted(((start, end, name, share) for (name, start, end), share in found.items()))
    starts = [start for start, *_ in ordered]
    longest = max((end - start for start, end, *_ in ordered), default=0)

    def surpassed(name: str, start: int, end: int, share: float) -> bool:
        around = ordered[bisect_left(starts, start - longest) : bisect_left(starts, end)]
        return any(other != name and more > share and 2 * (min(end, b) - max(start, a)) >= end - start for a, b, other, more in around)

    return {span: share for span, share in found.items() if not surpassed(*span, share)}


def _found(texts: pa.Array, templates: Templates) -> list[list[dict]]:
    rows: list[list[dict]] = []
    for part in in_parts(texts):
        found = hashed_words(part, WORDS)
        matches: list[dict] = [{} for _ in range(len(part))]
        runs = _runs(found.hashes)
        for template, low, high in templates.candidates(runs) if len(runs) else ():
            wanted, low = templates.runs[template], max(0, low)
            for text in range(np.searchsorted(found.first, low, side="right") - 1, np.searchsorted(found.first, high)):
                if text >= len(part):
                    continue
                own = found.of(text)
                first, last = max(low, own.start), min(high, own.stop - 2)
                at = np.flatnonzero(np.isin(runs[first:last], wanted)) if last > first else ()
                if not len(at):
                    continue
                contained = len(np.unique(runs[first:last][at])) / len(np.unique(wanted))
                if contained >= CONTAINED:
                    span = (templates.names[template], int(first + at[0] - own.start), int(first + at[-1] - own.start) + 3)
                    matches[text][span] = max(contained, matches[text].get(span, 0))
        for own in matches:
            rows.append([{"license": n, "start": a, "end": b, "contained": c} for (n, a, b), c in sorted(_closest(own).items(), key=lambda x: (x[0][1], x[0]))])
    return rows


def license_matches(text: Column, notices: dict[str, list[str]] | None = None) -> Column:
    """The notices that a whole text contains: license, word range (end exclusive) and share of the template's runs.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as
    a-z. Null and empty texts contain none. Each row is searched by itself,
    repeated or not.
    """
    ship_to_workers()
    templates = Templates(notices or license_templates())
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("contained", pa.float64())]))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(_found(texts, templates), type=kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, MATCHES)(text)


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the licenses it states and where."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    found = docs.select("doc_id", license_matches(F.col("text")).alias("matches"))
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches")

"""Find license notices by conditional compression.

A block of text that repeats a license template compresses to almost nothing
once the compressor knows the template.  Each candidate block is compressed
alone and with every template as raw zstandard dictionary; the template with the
largest reduction wins and is confirmed by its exact differences in wording.
A template holds a license's customary notices and its full text.  Long lines are
searched in overlapping blocks, and a notice inside is judged without its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import read_table

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free "
        "Software Foundation, either version {1} of the License, or (at your option) any later version.")
_CC = ("Licensed under CC {0} 4.0. This work is licensed under a Creative Commons {1} 4.0 International License.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")

#: Customary notices by SPDX identifier, short forms first.
TEMPLATES = {
    "AGPL-3.0-or-later": "Licensed under the AGPL-3.0. " + _GNU.format("Affero General Public License", 3),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                  "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-2-Clause": "Released under the BSD 2-Clause License. Released under the Simplified BSD License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. " + _BSD,
    "CC-BY-4.0": _CC.format("BY", "Attribution"),
    "CC-BY-NC-4.0": _CC.format("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _CC.format("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _CC.format("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _CC.format("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _CC.format("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": "Released under CC0 1.0. To the extent possible under law, the author has waived all copyright and related or neighboring "
               "rights to this work. CC0 1.0 Universal Public Domain Dedication",
    "GPL-2.0-or-later": "Licensed under the GPL-2.0. " + _GNU.format("General Public License", 2),
    "GPL-3.0-or-later": "Licensed under the GPL-3.0. " + _GNU.format("General Public License", 3),
    "ISC": "Released under the ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
           "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1-or-later": "Licensed under the LGPL-2.1. " + _GNU.format("Lesser General Public License", 2.1),
    "LGPL-3.0-or-later": "Licensed under the LGPL-3.0. " + _GNU.format("Lesser General Public License", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "Unlicense": "Released under the Unlicense. This is free and unencumbered software released into the public domain.",
}
#: A candidate block holds one of these words.
HINTS = (r"(?i)licen[sc]e|permission|redistribut|rights reserved|public domain|creative commons|all copyright|"
         r"\bcc[ -]?(?:by|0|zero)\b|\b[al]?gpl|\bmpl\b")
#: Share of a block's compressed size that its template has to save.
LEAST_GAIN = 0.3
#: Share of a block's words that may differ from the template's wording.
MOST_CHANGED = 0.25

#: Words of a block in which a long line is searched.
BLOCK_WORDS = 24
#: Fewer words than these state a license only if they name it.
LEAST_WORDS = 8

_WORD = re.compile(r"[^\W_]+")
_NAME = re.compile(r"apache|mit|bsd|isc|mozilla|mpl|cc|cc0|creative|[al]?gpl|gnu|reserved|unlicense|unencumbered")


def full_texts() -> dict[str, str]:
    """License texts by SPDX identifier."""
    return {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in Path(__file__).with_name("license_texts").glob("*.txt")}


def _kept(words: list[str], there: list[str]) -> set[int]:
    same = SequenceMatcher(None, words, there, autojunk=False).get_matching_blocks()
    return {i for m in same for i in range(m.a, m.a + m.size)}


class Template:
    """Customary notices and full text of a license, ready for comparing."""

    def __init__(self, notices: str, text: str = ""):
        import zstandard as zstd

        data = " ".join(f"{text} {notices}".split()).encode()
        known = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        self.compressor = zstd.ZstdCompressor(level=19, dict_data=known, write_dict_id=False)
        self.notices, self.text = ([w.lower() for w in _WORD.findall(t)] for t in (notices, text))
        self.pairs = defaultdict(list)
        for i, pair in enumerate(pairwise(self.text)):
            self.pairs[pair].append(i)

    def kept(self, words: list[str]) -> set[int]:
        """Places of the words that the notices, or the most similar passage of the text, have in this order."""
        kept = _kept(words, self.notices)
        shifts = Counter((at - i) // BLOCK_WORDS for i, pair in enumerate(pairwise(words)) for at in self.pairs.get(pair, ()))
        if shifts:
            start = (max(shifts, key=shifts.get) - 1) * BLOCK_WORDS
            passage = _kept(words, self.text[max(0, start):max(0, start + 3 * BLOCK_WORDS + len(words))])
            if len(passage) >= max(LEAST_WORDS, len(kept) + 1):
                return passage
        return kept


def _size(block: str, template: Template | None = None) -> int:
    import zstandard as zstd

    compressor = template.compressor if template else zstd.ZstdCompressor(level=19)
    return len(compressor.compress(" ".join(block.split()).encode("utf-8", "replace")))


def best_template(block: str, templates: dict[str, Template]) -> tuple[str, float, list[str], int] | None:
    """Winning template, its gain, the block's words that it lacks, and the number of words in the block."""
    alone = _size(block)
    words = [w.lower() for w in _WORD.findall(block)]
    best = None
    for name, template in templates.items():
        size = _size(block, template)
        if not words or 1 - size / alone < LEAST_GAIN:
            continue
        kept = template.kept(words)
        # Similar savings are told apart by the words; each counts like some bytes.
        if len(words) - len(kept) <= MOST_CHANGED * len(words) and (best is None or (alone - size + 4 * len(kept), name) > best[:2]):
            best = alone - size + 4 * len(kept), name, 1 - size / alone, [w for i, w in enumerate(words) if i not in kept]
    return (*best[1:], len(words)) if best else None


def _densest(kept: set[int], n: int) -> tuple[int, int]:
    """Start and end of the stretch with the most kept words of which few enough are changed."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for i in range(n):
        if total <= 0:
            total, start = 0.0, i
        total += 1 if i in kept else 1 - 1 / MOST_CHANGED
        if total > best:
            best, found = total, (start, i + 1)
    return found


def notices_within(line: str, templates: dict[str, Template]) -> list[tuple[str, float, list[str], int, str]]:
    """Notices in a line, in order, each as ``best_template`` gives it and with its wording."""
    spans = [m.span() for m in _WORD.finditer(line)]
    words = [line[a:b].lower() for a, b in spans]
    if len(words) <= BLOCK_WORDS and (whole := best_template(line, templates)):
        return [(*whole, line)]
    found: list[tuple[int, int, str, set[int]]] = []  # start, end, license, places of kept words

    def search(low: int, high: int) -> None:
        goes_on = found[-1][2] if found and found[-1][1] > low else None
        if high - low < 2 or not (goes_on or re.search(HINTS, line[spans[low][0]:spans[high - 1][1]])):
            return
        best = None
        for name, template in templates.items():
            kept = template.kept(words[low:high])
            a, b = _densest(kept, high - low)
            named = any(_NAME.fullmatch(words[low + i]) for i in kept if a <= i < b)
            if b - a < 2 or (b - a < LEAST_WORDS and not named):
                continue
            notice = line[spans[low + a][0]:spans[low + b - 1][1]]
            alone, size = _size(notice), _size(notice, template)
            # Licenses share passages; a text that has begun goes on.
            # Similar savings are told apart by the words; each counts like some bytes.
            saved = alone - size + 4 * sum(a <= i < b for i in kept) + 16 * (name == goes_on)
            if 1 - size / alone >= LEAST_GAIN and (best is None or (saved, name) > best[:2]):
                best = saved, name, low + a, low + b, {low + i for i in kept if a <= i < b}
        if best:
            _, name, a, b, kept = best
            search(low, a)
            last = found[-1] if found else None
            if last and last[2] == name and a <= last[1] + 2:
                found[-1] = (min(a, last[0]), max(b, last[1]), name, last[3] | kept)
            elif not last or a >= last[1]:
                found.append((a, b, name, kept))
            elif b - a > last[1] - last[0]:
                found[-1] = (a, b, name, kept)
            search(b, high)

    for low in range(0, max(1, len(words) - BLOCK_WORDS // 2), BLOCK_WORDS // 2):
        search(low, min(low + BLOCK_WORDS, len(words)))
    out = []
    for a, b, name, kept in found:
        notice = line[spans[a][0]:spans[b - 1][1]]
        # Versions of a license may differ in a word that only one block has.
        if b - a <= 10 * BLOCK_WORDS and (whole := best_template(notice, templates)):
            out.append((*whole, notice))
            continue
        out.append((name, 1 - _size(notice, templates[name]) / _size(notice), [words[i] for i in range(a, b) if i not in kept], b - a, notice))
    return out


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """One row per license notice; a line may hold several.

    Returns ``key``, ``line`` (from 0), ``license``, ``gain``, ``changed`` (the
    notice's words that the template lacks), ``n_words`` and ``notice``.  Null and
    empty texts state none; repeated rows are reported as often as they occur.
    """
    wordings = templates or TEMPLATES
    texts = {} if templates else full_texts()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Notices repeat word for word, so each wording is judged once a task.
        judged: dict[str, list[tuple]] = {}
        known = {name: Template(notices, texts.get(name, "")) for name, notices in wordings.items()}
        for batch in batches:
            rows = []
            for k, line, block in zip(*(batch[c].to_pylist() for c in ("key", "line", "block")), strict=True):
                if block not in judged:
                    if len(judged) > 100_000:
                        judged.clear()
                    judged[block] = notices_within(block, known)
                for found in judged[block]:
                    rows.append({"key": k, "line": line, "license": found[0], "gain": found[1], "changed": found[2],
                                 "n_words": found[3], "notice": found[4]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("key", pa.int64()), ("line", pa.int32()), ("license", pa.string()), ("gain", pa.float64()),
                        ("changed", pa.list_(pa.string())), ("n_words", pa.int32()), ("notice", pa.string())])
    lines = (docs.where(F.col(text).rlike(HINTS)).select(F.col(key).cast("long").alias("key"), F.posexplode(F.split(text, "\n")).alias("line", "block"))
             .where(F.col("block").rlike(HINTS)))
    return lines.mapInArrow(scan, "key bigint, line int, license string, gain double, changed array<string>, n_words int, notice string"
                            ).withColumnRenamed("key", key)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the corpus and how their wording departs from the template."""
    return find_licenses(read_table(spark, data_dir, "documents"))

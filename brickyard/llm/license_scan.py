"""Find licence notices and whole licence texts, and say how much of which one matches, and where.

Notices and licences are templates. Their runs of three words are winnowed to a few
fingerprints, which an inverted index maps to places in the templates. A text's runs are
looked up there; enough hits on one template along one diagonal make a candidate, and a
banded alignment of the words settles it. Templates are few and fixed, so the index
travels with the tasks and the texts are read once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from brickyard.llm.crf import bare_words
from brickyard.llm.words import Words, mix, slices, split_words

# Names that notices give to licences, by SPDX identifier.
_NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
               "either version {} of the License, or (at your option) any later version")

Notice = tuple[str, str]      # the text, and the part of it that tells the licence from others


def _usual_notices() -> dict[str, list[Notice]]:
    out = {spdx: [(f"{start} the {name}.", name) for name in names for start in ("Licensed under", "This work is licensed under")]
           for spdx, names in _NAMES.items()}
    for short, name in _CREATIVE_COMMONS.items():
        out[f"CC-{short}-4.0"] = [
            (f"This work is licensed under a Creative Commons {name} 4.0 International License.", f"Creative Commons {name} 4.0"),
            (f"Licensed under CC {short} 4.0.", f"CC {short} 4.0")]
    for spdx in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0"):
        name, version = _NAMES[spdx][0].split(", version ")
        header = _GNU_HEADER.format(name, version)
        out[spdx].append((header, header[header.index(name):header.index(" of the License, or")]))
    out["MPL-2.0"].append(("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0"))
    out["MIT"] = [("Released under the MIT License.", "MIT License"),
                  ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                   "documentation files (the \"Software\"), to deal in the Software without restriction", "")]
    out["BSD"] = [("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                   "the following conditions are met", "")]
    return out


NOTICES = _usual_notices()
LICENSE_FOLDER = "/usr/share/common-licenses"      # where Debian-based systems keep whole licence texts

RUN, WINNOW = 3, 2            # every shared run of four words has a common fingerprint
BAND, BAND_SHARE = 3, 0.05    # words that an alignment may stray from its diagonal: at least, and for long templates
MOST_TEMPLATE_WORDS = 100_000
_SHORT = 64                   # words of a template whose alignments are remembered


def read_license_texts(folder: str = LICENSE_FOLDER) -> dict[str, list[Notice]]:
    """Whole licence texts by file name; links are passed over. Without that folder there are none."""
    files = sorted(Path(folder).iterdir()) if Path(folder).is_dir() else []
    return {file.name: [(file.read_text(encoding="utf-8"), "")] for file in files if file.is_file() and not file.is_symlink()}


def _runs(word: np.ndarray) -> np.ndarray:
    """A hash per run of :data:`RUN` words."""
    out = word[:max(0, len(word) - RUN + 1)]
    for k in range(1, RUN):
        out = mix(out * np.uint64(31) + word[k:k + len(out)] + np.uint64(k))
    return out


def _align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int]:
    """Most words that both have in the same order, and the first word of the text by which they are matched.

    ``shift`` is where the template's first word would stand. Only cells within ``band``
    of that diagonal are filled.
    """
    most = np.zeros(len(text) + 1, dtype=np.int32)
    for i, word in enumerate(template):
        low, high = max(0, i + shift - band), min(len(text), i + shift + band + 1)
        if low < high:
            most[low + 1:high + 1] = np.maximum.accumulate(np.maximum(most[low + 1:high + 1], most[low:high] + (text[low:high] == word)))
    return int(most.max()), int(most.argmax()) - 1


class Index:
    """Winnowed fingerprints of all templates, and the templates' words."""

    def __init__(self, notices: dict[str, list[Notice]], least: float):
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.words, self.telling = (self._hashes([t[part] for texts in notices.values() for t in texts]) for part in (0, 1))
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        if self.sizes.sum() > MOST_TEMPLATE_WORDS:
            raise ValueError(f"templates hold more than {MOST_TEMPLATE_WORDS} words")
        self.bands = np.maximum(BAND, (BAND_SHARE * self.sizes).astype(np.int64))
        # Matched words come in runs, at most one more than words are missed; each four in a row share a fingerprint.
        self.needed = np.maximum(1, ((4 * least - 3) * self.sizes - 3) // 2)
        runs, template, place = [], [], []
        for number, word in enumerate(self.words):
            found = _runs(word)
            if len(found):
                later = np.append(found[1:], found[-1])
                chosen = np.unique(np.arange(len(found)) + (later < found))
                chosen = chosen[chosen < len(found)]
                runs.append(found[chosen])
                template.append(np.full(len(chosen), number))
                place.append(chosen)
        every = np.concatenate(runs) if runs else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.keys, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        self.template, self.place = (np.concatenate(x)[order] if runs else np.empty(0, np.int64) for x in (template, place))
        self._remembered = lru_cache(maxsize=50_000)(self._match)

    @staticmethod
    def _hashes(texts: list[str]) -> list[np.ndarray]:
        words = split_words(pa.array(texts, pa.string()), lower=True)
        hashes = bare_words(words).hashes()
        return [hashes[a:b] for a, b in zip(words.first, words.first[1:])]

    def candidates(self, runs: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Rows of text, template and the word where the template would begin."""
        at = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[at] == runs)
        counts = self.first[at[hits] + 1] - self.first[at[hits]]
        hit = np.repeat(np.arange(len(hits)), counts)
        entry = self.first[at[hits]][hit] + np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts)
        template, start = self.template[entry], hits[hit] - self.place[entry]
        order = np.lexsort((start, template, text_of[hits[hit]]))
        text, template, start = text_of[hits[hit]][order], template[order], start[order]
        # Hits whose diagonals lie within twice the band of one another can belong to one alignment.
        new = np.append(True, (text[1:] != text[:-1]) | (template[1:] != template[:-1]))[:len(text)]
        line = start + np.cumsum(new) * (2 * len(runs) + 2 * MOST_TEMPLATE_WORDS)
        stop = np.searchsorted(line, line + 2 * self.bands[template], side="right")
        near = stop - np.arange(len(line))
        middle = (start + start[stop - 1]) // 2 if len(start) else start
        fits = near >= self.needed[template]
        text, template, middle, near, line = text[fits], template[fits], middle[fits], near[fits], line[fits]
        # Of windows that overlap, the one with most hits.
        group = np.cumsum(np.append(True, np.diff(line) > 2 * self.bands[template[1:]])[:len(line)])
        best = np.lexsort((-near, group))
        best = best[np.append(True, np.diff(group[best]) > 0)[:len(best)]]
        return np.stack([text[best], template[best], middle[best]], axis=1)

    def match(self, template: int, text: np.ndarray, shift: int) -> tuple[int, int, int]:
        """Matched words, and the first and last matched word of the text; none if the telling part is not there."""
        if self.sizes[template] > _SHORT:
            return self._match(template, text.tobytes(), shift)
        return self._remembered(template, text.tobytes(), shift)

    def _match(self, template: int, text: bytes, shift: int) -> tuple[int, int, int]:
        text, words, band = np.frombuffer(text, dtype=np.uint64), self.words[template], int(self.bands[template])
        n, last = _align(words, text, shift, band)
        _, back = _align(words[::-1], text[:last + 1][::-1], last + 1 - len(words) - shift, band)
        inside, telling = text[last - back:last + 1], self.telling[template]
        places = max(0, len(inside) - len(telling) + 1)
        there = np.ones(places, dtype=bool)
        for k, word in enumerate(telling):
            there &= inside[k:k + places] == word
        return (n if there.any() else 0), last - back, last


def _matches(index: Index, words: Words, least: float) -> list[tuple[int, str, float, int, int]]:
    """``(text, licence, coverage, first word, last word)``; of overlapping matches the longest stays."""
    hashes = bare_words(words).hashes()
    runs = _runs(hashes)
    if not len(runs):
        return []
    matches: dict[int, list] = {}
    for text, template, start in index.candidates(runs, words.text_of()).tolist():
        size, band = int(index.sizes[template]), int(index.bands[template])
        begin = max(int(words.first[text]), start - band)
        end = min(int(words.first[text + 1]), start + size + band)
        n, first, last = index.match(template, hashes[begin:end], start - begin)
        if n and n >= least * size:
            matches.setdefault(text, []).append((-n, -n / size, begin + first, begin + last, index.names[template]))
    found = []
    for text, ranked in matches.items():
        taken: list[tuple[int, int]] = []
        for _, coverage, first, last, name in sorted(ranked):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                found.append((text, name, -coverage, first, last))
    return sorted(found, key=lambda m: (m[0], m[3]))


def scan_licenses(documents: DataFrame, notices: dict[str, list[Notice]] | None = None, least: float = 0.8) -> DataFrame:
    """Add ``licenses`` to every document: the notices and licences found in its whole text, in order.

    Each has ``license``, ``coverage`` (share of the template's words matched in order, at
    least ``least``, itself 0.75 or more) and the character range ``start`` to ``end``. The
    telling part of a notice, such as name and version, must be there word for word. Case
    and closing marks do not count. Null and empty texts have none. An input column
    ``licenses`` is replaced; all others stay. Templates have three words or more, and
    together at most ``MOST_TEMPLATE_WORDS``. By default they are the usual notices.
    """
    documents = documents.drop("licenses")
    match = T.StructType([T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
                          T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*documents.schema.fields, T.StructField("licenses", T.ArrayType(match))])
    templates = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates, least)
        for batch in batches:
            for piece in slices(batch, "text"):
                words = split_words(piece["text"], lower=True)
                found = _matches(index, words, least) if len(index.keys) else []
                length = lambda text, byte: int(((words.data[words.text_at[text]:byte] & 0xC0) != 0x80).sum())
                rows = pa.StructArray.from_arrays(
                    [pa.array([m[1] for m in found], pa.string()), pa.array([m[2] for m in found], pa.float64()),
                     pa.array([length(m[0], words.start[m[3]]) for m in found], pa.int32()),
                     pa.array([length(m[0], words.end[m[4]]) for m in found], pa.int32())], names=match.names)
                counts = np.bincount([m[0] for m in found], minlength=piece.num_rows) if found else np.zeros(piece.num_rows, int)
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.ListArray.from_arrays(offsets, rows)], names=schema.names)

    return documents.mapInArrow(run, schema)

"""Find licence notices with a paragraph classifier, confirmed by templates.

Lines up to an empty one are a paragraph, as in a licence file with wrapped lines.  A
notice may also be one line among others, so lines count alone where they match a
licence better than their paragraph does.  A logistic regression over hashed words and
word pairs gives the chance of each licence family and of none.  It is trained on
variations of the templates and on ordinary lines of the corpus.  A fifth of the
examples is held back to set the temperature of the chances and the limit below which
a paragraph counts as of unknown family.  What the classifier finds is then compared
with the templates of the family, word by word.

Templates are the notices below and every paragraph and numbered item of the licence
texts in ``license_texts``, one file for each family that has a text of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import in_chunks, mix, word_hashes

#: Notices that name a licence, by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "mozilla": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, Version 2.0."),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "proprietary": ("All rights reserved.", "Copyright 2024 Example Corporation. All rights reserved.", "Unauthorized copying of this file, via any medium, is strictly prohibited."),
}
NONE = "none"
UNKNOWN = "unknown"
SAMPLE_TEXTS = 400
MIN_OVERLAP = 0.6
MIN_OVERLAP_UNKNOWN = 0.3
MIN_SHARE = 0.5
_MIN_WORDS = 8
_BITS = 16
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


class LicenseModel(NamedTuple):
    """Families, their weights for each hashed feature, the limit for a known family, and the templates of each."""

    families: list[str]
    weights: np.ndarray
    known_from: float
    templates: dict[str, list[str]]


class Match(NamedTuple):
    """The share of a template's words that a paragraph has in the same order, and their number."""

    overlap: float
    words: int


def paragraphs(text: str) -> list[str]:
    """Paragraphs of a licence text and the numbered or lettered items in them, each on one line.

    Copyright lines name a holder, and headings are too short to tell a licence, so both are left out.
    """
    found = []
    for block in re.split(r"\n\s*\n", text):
        items = re.split(r"\n(?=\s*(?:\d+\.|\(?[a-z]\))\s)", block)
        found += [" ".join(part.split()) for part in ([block, *items] if len(items) > 1 else items)]
    return [p for p in dict.fromkeys(found) if len(_words(p)) >= _MIN_WORDS and not p.lower().startswith("copyright")]


def license_templates() -> dict[str, list[str]]:
    """All templates by family."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("tickstream.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    return {family: [*notices, *paragraphs(texts.get(family, ""))] for family, notices in NOTICES.items()}


def _features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each line, and where each line ends."""
    words = word_hashes(pc.ascii_lower(lines))
    line = np.repeat(np.arange(len(lines)), words.counts())
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    shift = np.uint64(64 - _BITS)
    out = np.full(2 * len(words.hashes), 1 << _BITS, dtype=np.int64)
    out[::2] = words.hashes >> shift
    out[1:-1:2] = np.where(line[:-1] == line[1:], (pairs >> shift).astype(np.int64), 1 << _BITS)
    return out, 2 * words.ends


def _chances(weights: np.ndarray, lines: pa.Array) -> np.ndarray:
    """Chance of each family for each line; a line without words has equal ones."""
    ids, ends = _features(lines)
    sizes = np.diff(ends, prepend=0)
    full = np.flatnonzero(sizes)
    x = np.zeros((len(lines), weights.shape[1]))
    if len(full):
        x[full] = np.add.reduceat(weights[ids], (ends - sizes)[full], axis=0) / np.sqrt(sizes[full])[:, None]
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


@lru_cache(maxsize=4096)
def _places(template: str) -> tuple[dict[str, int], int]:
    """Where each word stands in a template, as the bits of a number, and how many words there are."""
    places, words = {}, _words(template)
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places, len(words)


def match(paragraph: list[str], template: str) -> Match:
    """Compare the words of a paragraph with a template by their longest common subsequence.

    Bit ``i`` of ``free`` is unset where a subsequence grows at word ``i`` of the
    template, so each word of the paragraph takes a few operations on whole numbers.
    """
    places, size = _places(template)
    everything = (1 << size) - 1
    free = everything
    for word in paragraph:
        if at := free & places.get(word, 0):
            free = (free + at | free - at) & everything
    return Match((size - free.bit_count()) / max(size, 1), size - free.bit_count())


def closest_template(paragraph: str, templates: list[str]) -> Match:
    """The match with the greatest overlap, and of those the longest."""
    words = _words(paragraph)
    return max(match(words, t) for t in templates)


def train(ordinary: list[str], seed: int = 5, epochs: int = 12) -> LicenseModel:
    """Learn from variations of the templates and from ``ordinary`` lines, without those that match a notice."""
    rng = np.random.default_rng(seed)
    templates = license_templates()
    families = [NONE, *templates]
    notices = [n for family in NOTICES.values() for n in family]
    lines = [(line, 0) for line in ordinary if len(line) > 400 or closest_template(line, notices).overlap < MIN_OVERLAP]
    for k, family in enumerate(templates, 1):
        for template in templates[family]:
            words = template.split()
            for _ in range(120 if template in NOTICES[family] else 12):
                kept = [w if rng.random() < 0.7 else w.strip('.,;:()"') for w in words if rng.random() < 0.95]
                around = ordinary[rng.integers(len(ordinary))].split()[: rng.integers(0, 12)] if ordinary and rng.random() < 0.3 else []
                lines.append((" ".join([*around, *kept] if rng.random() < 0.5 else [*kept, *around]), k))
    held = rng.random(len(lines)) < 0.2
    learnt = [x for x, h in zip(lines, held) if not h]
    weights = np.zeros(((1 << _BITS) + 1, len(families)))
    for epoch in range(epochs):
        order = rng.permutation(len(learnt))
        for start in range(0, len(order), 64):
            batch = [learnt[i] for i in order[start : start + 64]]
            texts = pa.array([t for t, _ in batch], type=pa.string())
            error = _chances(weights, texts)
            error[np.arange(len(batch)), [k for _, k in batch]] -= 1
            ids, ends = _features(texts)
            sizes = np.diff(ends, prepend=0)
            np.subtract.at(weights, ids, np.repeat(error / np.sqrt(np.maximum(sizes, 1))[:, None], sizes, axis=0) * 0.5 / (1 + epoch))
            weights[-1] = 0
    check = [x for x, h in zip(lines, held) if h]
    texts, truth = pa.array([t for t, _ in check], type=pa.string()), np.array([k for _, k in check])
    loss = {t: -np.log(_chances(weights * t, texts)[np.arange(len(truth)), truth] + 1e-9).mean() for t in 2.0 ** np.arange(-2, 5)}
    weights *= min(loss, key=loss.get)
    right = _chances(weights, texts)[np.arange(len(truth)), truth][truth > 0]
    return LicenseModel(families, weights.astype(np.float32), float(min(0.9, np.quantile(right, 0.02))), templates)


_SCHEMA = "doc_id long, paragraph int, family string, chance double, overlap double, text string"


class Found(NamedTuple):
    """A licence paragraph: its family, chance and match."""

    family: str
    chance: float
    match: Match


def _judged(model: LicenseModel, texts: pa.Array) -> dict[int, Found]:
    """What the classifier takes for a licence and a template confirms, by place in ``texts``."""
    chances, found = _chances(model.weights, texts), {}
    family = chances.argmax(axis=1)
    for i in np.flatnonzero(family).tolist():
        name, chance = model.families[family[i]], float(chances[i, family[i]])
        match = closest_template(texts[i].as_py(), model.templates[name])
        if match.overlap >= MIN_OVERLAP_UNKNOWN:
            found[i] = Found(name if chance >= model.known_from and match.overlap >= MIN_OVERLAP else UNKNOWN, chance, match)
    return found


def _wrapped(lines: list[str], parent: np.ndarray) -> list[tuple[int, int]]:
    """First and last line, exclusive, of every paragraph of two or more lines."""
    filled = np.array([bool(line.strip()) for line in lines], dtype=bool)
    goes_on = np.concatenate(([False], filled[1:] & filled[:-1] & (parent[1:] == parent[:-1]))) if len(lines) else filled
    starts = np.flatnonzero(~goes_on)
    return [(s, e) for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(lines)]) if e - s > 1]


def _scanned(model: LicenseModel):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", 1 << 20):
            split = pc.split_pattern(batch.column("text").fill_null(""), "\n")
            parent, lines = pc.list_parent_indices(split).to_numpy(), split.flatten().to_pylist()
            found, texts = _judged(model, split.flatten()), dict(enumerate(lines))
            blocks = _wrapped(lines, parent)
            joined = [" ".join(lines[s:e]) for s, e in blocks]
            for k, block in _judged(model, pa.array(joined, type=pa.string())).items():
                inside = [i for i in range(*blocks[k]) if i in found]
                alone = sum(found[i].match.words for i in inside if found[i].family != UNKNOWN)
                if block.family != UNKNOWN and block.match.words > alone and block.match.words >= MIN_SHARE * len(_words(joined[k])):
                    for i in inside:
                        del found[i]
                    found[blocks[k][0]], texts[blocks[k][0]] = block, joined[k]
            first, doc_ids = np.searchsorted(parent, parent), batch.column("doc_id").to_pylist()
            rows = [(doc_ids[parent[i]], int(i - first[i]), f.family, f.chance, f.match.overlap, texts[i]) for i, f in sorted(found.items())]
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=["doc_id", "paragraph", "family", "chance", "overlap", "text"])

    return scan


def fit_license_model(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LicenseModel:
    """Train with the lines of at most ``sample_texts`` whole documents, drawn by hash, as ordinary text."""
    usable = docs.where(F.col("text").isNotNull())
    share = sample_texts / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text").limit(sample_texts).collect()
    return train(sorted({line for (text,) in drawn for line in text.split("\n") if line.strip()}))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence paragraphs of ``docs`` (doc_id, text; more columns are ignored): number of the first line, family, chance, overlap, text.

    ``family`` is ``unknown`` if the classifier is unsure of it or no template of it
    has 60 % of its words in common; below 30 % the paragraph is no licence.  Null and empty texts have no paragraphs.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scanned(model), _SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence paragraphs of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licenses(docs, fit_license_model(docs))

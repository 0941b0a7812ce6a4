"""License scans: a trained paragraph classifier, confirmed against templates.

Logistic regression over hashed runs of one to three words tells licence
families apart. It learns from the notices below, with words left out or added,
and from ordinary paragraphs of the corpus as the unknown class; a temperature
set on unseen examples calibrates its probabilities. A predicted family counts
only if the paragraph also shares most of a template's word runs. Each line is
judged as a paragraph, and so are consecutive lines over which a notice is wrapped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, text_function
from sessionflow.llm.words import SEGMENT, byte_table, mixed, run_hashes, word_hashes

#: Usual notices of each licence family.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "This file is licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
}
#: Sentences that use the same words without naming a licence.
NOT_LICENSES = (
    "You need a licence to drive this car.", "The license was revoked by the court last year.",
    "All rights reserved.", "The software version 2.0 was released in May.", "Public works are free for all persons.",
    "This work is not for commercial use.", "The general asked the public for permission.",
    "The terms of the contract are met.", "A copy of the document is attached.", "Released under pressure.",
)
FAMILIES = ("unknown", *TEMPLATES)
RUN, BUCKETS = 3, 1 << 16
#: Paragraphs of the corpus that stand for the unknown class, at most, and documents they come from.
SAMPLE, SAMPLE_DOCUMENTS = 4000, 400
#: Longer texts do not go into the sample, to bound its size.
SAMPLE_BYTES = 20_000
SURE, SHARED = 0.5, 0.6
_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def run_features(text: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Word starts and ends in bytes, and per run length the hashes of the runs that begin at each word."""
    words, starts, ends = word_hashes(text.encode("utf-8", "surrogatepass"), _WORDS)
    return starts, ends, [mixed(hashes) for _, hashes in run_hashes(words, RUN)]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass
class LicenseModel:
    """Weights per bucket and family, biases, and the temperature of the probabilities."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (sums / np.sqrt(np.maximum(counts, 1))[:, None] + self.bias) / self.temperature

    def scan(self, text: str) -> list[dict]:
        """The licence notices among the paragraphs of a text, with offsets in code points."""
        data = text.encode("utf-8", "surrogatepass")
        starts, ends, runs = run_features(text)
        if not len(starts):
            return []
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        line = np.searchsorted(breaks, starts)
        begins = np.flatnonzero(np.diff(line, prepend=-1))
        sums, counts = np.zeros((len(begins), len(FAMILIES))), np.zeros(len(begins))
        for length, hashes in enumerate(runs, 1):
            whole = line[:len(hashes)] == line[length - 1:]
            for at in range(0, len(hashes), SEGMENT):
                inside = np.flatnonzero(whole[at:at + SEGMENT]) + at
                paragraph = np.searchsorted(begins, inside, "right") - 1
                values = self.weights[_buckets(hashes[inside])]
                counts += np.bincount(paragraph, minlength=len(begins))
                for k in range(len(FAMILIES)):
                    sums[:, k] += np.bincount(paragraph, values[:, k], len(begins))
        chances = softmax(self.logits(sums, counts))
        notices = []
        for k in np.flatnonzero((chances.argmax(axis=1) > 0) & (chances[:, 1:].max(axis=1) >= SURE)).tolist():
            last = begins[k + 1] - 1 if k + 1 < len(begins) else len(starts) - 1
            family = FAMILIES[int(chances[k].argmax())]
            paragraph = data[starts[begins[k]]:ends[last]].decode("utf-8", "surrogatepass")
            if template_share(paragraph, family) >= SHARED:
                notices.append((int(begins[k]), int(last), family, float(chances[k].max())))
        for first, last, family in wrapped_notices(runs, line):
            inside = np.concatenate([_buckets(hashes[first:last + 2 - n]) for n, hashes in enumerate(runs, 1)])
            chance = softmax(self.logits(self.weights[inside].sum(axis=0)[None], np.array([len(inside)])))[0]
            if FAMILIES[int(chance.argmax())] == family and chance.max() >= SURE:
                notices.append((first, last, family, float(chance.max())))
        found, done, offset = [], 0, 0
        for first, last, family, chance in united(notices):
            begin = offset + len(data[done:starts[first]].decode("utf-8", "surrogatepass"))
            end = begin + len(data[starts[first]:ends[last]].decode("utf-8", "surrogatepass"))
            found.append({"family": family, "start": begin, "end": end, "chance": chance})
            done, offset = int(ends[last]), end
        return found


def united(notices: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """Notices (first word, last word, family, chance) in order; of those that overlap, one with the likeliest family."""
    out: list[tuple[int, int, str, float]] = []
    for first, last, family, chance in sorted(notices):
        if out and first <= out[-1][1]:
            begin, end, other, best = out.pop()
            first, last = begin, max(last, end)
            family, chance = (family, chance) if chance > best else (other, best)
        out.append((first, last, family, chance))
    return out


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _runs(text: str) -> set[int]:
    return {value for hashes in run_features(text)[2][1:] for value in hashes.tolist()}


_TEMPLATE_RUNS = {family: [_runs(text) for text in texts] for family, texts in TEMPLATES.items()}


_KNOWN = np.array(sorted(set().union(*(runs for texts in _TEMPLATE_RUNS.values() for runs in texts))), np.uint64)


def wrapped_notices(runs: list[np.ndarray], line: np.ndarray) -> list[tuple[int, int, str]]:
    """Consecutive lines that together have most of a template's runs, as (first word, last word, family).

    ``line`` is each word's line number; lines without words end a notice. Of
    overlapping windows of lines, the one most like the template counts.
    """
    hits = []
    for length, hashes in enumerate(runs[1:], 2):
        at = np.flatnonzero(_KNOWN[np.minimum(np.searchsorted(_KNOWN, hashes), len(_KNOWN) - 1)] == hashes)
        hits += zip(at.tolist(), (at + length - 1).tolist(), hashes[at].tolist())
    hits.sort()
    present, found = {value for *_, value in hits}, []
    block = np.cumsum(np.diff(line, prepend=line[:1]) > 1) if hits else line
    for family, templates in _TEMPLATE_RUNS.items():
        for template in templates:
            if len(present & template) < SHARED * len(template):
                continue
            own, windows = [hit for hit in hits if hit[2] in template], []
            for k, (first, *_) in enumerate(own):
                if k and line[own[k - 1][0]] == line[first]:
                    continue
                seen = set()
                for n in range(k, len(own)):
                    _, last, value = own[n]
                    if block[last] != block[first] or last - first > len(template) + RUN:
                        break
                    seen.add(value)
                    if len(seen) >= SHARED * len(template):
                        windows.append((2 * len(seen) / (len(template) + 2 * (last - first) + 1), first, last))
            taken: list[tuple[int, int]] = []
            for _, first, last in sorted(windows, key=lambda w: (-w[0], w[1])):
                begin, end = np.searchsorted(line, line[first]), np.searchsorted(line, line[last], "right") - 1
                if all(end < a or b < begin for a, b in taken):
                    taken.append((int(begin), int(end)))
                    if line[first] != line[last]:
                        found.append((int(begin), int(end), family))
    return found


def template_share(paragraph: str, family: str) -> float:
    """The largest share of a template's runs of two and three words that the paragraph has."""
    runs = _runs(paragraph)
    return max(len(runs & template) / len(template) for template in _TEMPLATE_RUNS[family])


def examples(ordinary: list[str], copies: int = 40) -> tuple[list[str], np.ndarray]:
    """Notices with words of ordinary paragraphs around them or single words left out, and unknown paragraphs."""
    random = np.random.default_rng(11)
    filler = [word for text in ordinary[:500] for word in text.split()[:20]] or ["and", "the"]
    texts, labels = [*NOT_LICENSES, *ordinary], [0] * (len(NOT_LICENSES) + len(ordinary))
    for family, templates in TEMPLATES.items():
        for template in templates:
            for copy in range(copies):
                words = template.split()
                if copy and len(words) > 6:
                    del words[int(random.integers(len(words)))]
                around = random.choice(filler, 2 * int(random.integers(0, 6)) if copy else 0).tolist()
                texts.append(" ".join([*around[::2], *words, *around[1::2]]))
                labels.append(FAMILIES.index(family))
    return texts, np.array(labels)


def train_licenses(ordinary: list[str], steps: int = 150) -> LicenseModel:
    """Fit the classifier; a fifth of the examples only sets the temperature."""
    texts, labels = examples(ordinary)
    rows = [np.concatenate([_buckets(h) for h in run_features(text)[2]] or [np.zeros(0, np.int64)]) for text in texts]
    held = np.arange(len(texts)) % 5 == 0
    model = LicenseModel(np.zeros((BUCKETS, len(FAMILIES))), np.zeros(len(FAMILIES)))

    def summed(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(rows[k]) for k in chosen])
        return np.concatenate([rows[k] for k in chosen]), np.repeat(np.arange(len(chosen)), lengths), lengths, labels[chosen]

    flat, row, lengths, marks = summed(np.flatnonzero(~held))
    used, flat = np.unique(flat, return_inverse=True)
    weights, scale = np.zeros((len(used), len(FAMILIES))), 1 / np.sqrt(np.maximum(lengths, 1))
    balance = (len(marks) / (len(FAMILIES) * np.maximum(np.bincount(marks, minlength=len(FAMILIES)), 1)))[marks]
    for _ in range(steps):
        sums = np.stack([np.bincount(row, weights[flat, k], len(marks)) for k in range(len(FAMILIES))], axis=1)
        error = (softmax(sums * scale[:, None] + model.bias) - np.eye(len(FAMILIES))[marks]) * balance[:, None]
        back = error * scale[:, None] / len(marks)
        weights -= 20 * np.stack([np.bincount(flat, back[row, k], len(used)) for k in range(len(FAMILIES))], axis=1)
        weights *= 0.999
        model.bias -= 0.5 * error.mean(axis=0)
    model.weights[used] = weights
    flat, row, lengths, marks = summed(np.flatnonzero(held))
    sums = np.stack([np.bincount(row, model.weights[flat, k], len(marks)) for k in range(len(FAMILIES))], axis=1)
    raw = model.logits(sums, lengths)
    loss = {t: -np.log(softmax(raw / t)[np.arange(len(marks)), marks] + 1e-12).mean() for t in (0.25, 0.5, 1.0, 2.0, 4.0)}
    model.temperature = min(loss, key=loss.get)
    return model


def ordinary_paragraphs(documents: DataFrame, text: str = "text") -> list[str]:
    """A bounded sample of paragraphs without the word stem "licen", from texts with the smallest hashes."""
    chosen = documents.select(F.col(quoted(text)).alias("text")).where(
        F.octet_length("text").between(1, SAMPLE_BYTES))
    rows = chosen.orderBy(F.xxhash64("text")).limit(SAMPLE_DOCUMENTS).collect()
    found = [line for row in rows for line in row["text"].split("\n") if line.strip() and "licen" not in line.lower()]
    return sorted(set(found))[:SAMPLE]


def license_report(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``n_licenses``, ``families`` and ``licenses``.

    ``licenses`` lists the lines, or groups of lines, that are licence notices as (family,
    start, end, chance), with offsets in code points of the whole text;
    ``families`` are their distinct families in order. Null and empty texts
    have none. Repeated rows give repeated rows, other columns are left out.
    """
    model = documents.sparkSession.sparkContext.broadcast(train_licenses(ordinary_paragraphs(documents, text)))
    kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("chance", pa.float64())]))
    scan = text_function(lambda texts: pa.array([model.value.scan(t or "") for t in texts], kind),
                         "array<struct<family string, start bigint, end bigint, chance double>>")
    found = documents.select(F.col(quoted(id)), scan(F.col(quoted(text))).alias("licenses"))
    return found.select(F.col(quoted(id)), F.size("licenses").cast("long").alias("n_licenses"),
                        F.array_sort(F.array_distinct("licenses.family")).alias("families"), "licenses")

"""Find license notices in documents and name their family.

A multinomial logistic regression on word n-grams reads every line of every
text, and then the paragraphs that wrapped lines form: where neighbouring lines
together hold enough of a template, they are judged as one.  It learns from the notices in ``TEMPLATES``, varied by leaving
out and adding words, and from ordinary paragraphs of the corpus as the
unknown class.  A paragraph is reported when its family's probability passes a
threshold set on examples the model has not seen, and when enough of the
family's closest template stands in it.

At most ``MAX_ORDINARY`` documents, chosen by a hash of their id, give as many
ordinary paragraphs at most.  Only n-grams of notices carry weight, so the fitted
model is a small table and all texts are scored where they are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, sliced
from courtline.llm.words import to_bytes

# Usual short notices and the paragraphs of full license texts by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
               "file except in compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed under the "
               "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
               "either express or implied.",
               "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
            "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
            "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "bsd": ["Released under the BSD License.", "Use of this source code is governed by a BSD-style "
            "license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided "
            "with the distribution.",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
            "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
            "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
            "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
            "General Public License for more details.",
            "The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 "
                         "International License."],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
MAX_ORDINARY = 2_000
VARIANTS = 60
SHARE_OF_TEMPLATE = 0.6
_UNKNOWN = "unknown"
_PUNCTUATION = bytes(32 if chr(b) in "!\"#$%&'()*,/:;<=>?@[\\]^_`{|}~-" else b for b in range(256))


def paragraphs(text: str | None) -> list[list[bytes]]:
    """Lower-cased words of each line, without punctuation."""
    plain = to_bytes(text).lower().translate(_PUNCTUATION).replace(b". ", b" ").replace(b".\n", b"\n")
    return [line.rstrip(b". ").split() for line in plain.split(b"\n")]


def ngrams(words: list[bytes]) -> set[bytes]:
    """Single words and pairs, with the paragraph's edges as words."""
    return {*words, *map(b" ".join, zip([b"<", *words], [*words, b">"]))}


class NoticeModel:
    """Softmax regression over the n-grams of license notices."""

    def __init__(self, ordinary: list[list[bytes]], seed: int = 5):
        random = np.random.default_rng(seed)
        filler = [w for words in ordinary[:200] for w in words] or [b"the"]
        self.families = [*TEMPLATES, _UNKNOWN]
        self.templates = {f: [ngrams(paragraphs(t)[0]) for t in texts] for f, texts in TEMPLATES.items()}
        examples = []
        for label, texts in enumerate(TEMPLATES.values()):
            for nth in range(VARIANTS):
                words = paragraphs(texts[nth % len(texts)])[0]
                if nth >= len(texts):
                    words = [w for w in words if random.random() > 0.05]
                    extra = [filler[i] for i in random.integers(0, len(filler), random.integers(0, 4))]
                    words = words + extra if random.random() < 0.5 else extra + words
                examples.append((ngrams(words), label))
        known = sorted(set().union(*(g for grams in self.templates.values() for g in grams)))
        self.column = {gram: i for i, gram in enumerate(known)}
        examples += [(ngrams(words), len(TEMPLATES)) for words in ordinary]
        x = np.zeros((len(examples), len(known) + 1), np.float32)
        for row, (grams, _) in enumerate(examples):
            x[row, [self.column[g] for g in grams if g in self.column]] = 1
        x[:, -1] = 1
        y = np.eye(len(self.families), dtype=np.float32)[[label for _, label in examples]]
        held = np.arange(len(y)) % 5 == 4
        self.weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
        balance = (1 / y.sum(0).clip(1))[y.argmax(1)][~held, None]
        for _ in range(300):
            error = (self._softmax(x[~held] @ self.weights) - y[~held]) * balance
            self.weights -= 1.0 * (x[~held].T @ error / y.shape[1] + 1e-4 * self.weights)
        license_share = 1 - self._softmax(x[held] @ self.weights)[:, -1]
        is_notice = y[held, -1] == 0
        ordinary_top = license_share[~is_notice].max(initial=0)
        self.threshold = float(max(0.5, (ordinary_top + np.quantile(license_share[is_notice], 0.02)) / 2))

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        raised = np.exp(scores - scores.max(-1, keepdims=True))
        return raised / raised.sum(-1, keepdims=True)

    def classify(self, words: list[bytes]) -> tuple[str, float, float] | None:
        """Family, probability and share of the closest template; None if unknown."""
        if self.column.keys().isdisjoint(words):
            return None
        grams = ngrams(words)
        columns = [self.column[g] for g in grams if g in self.column]
        p = self._softmax(self.weights[columns].sum(0) + self.weights[-1])
        best = int(p[:-1].argmax())
        if 1 - p[-1] < self.threshold:
            return None
        family = self.families[best]
        share = max(len(grams & t) / len(t) for t in self.templates[family])
        return (family, float(p[best]), share) if share >= SHARE_OF_TEMPLATE else None

    def notices(self, lines: list[list[bytes]]) -> list[tuple[int, str, float, float]]:
        """First line, family, probability and template share of each notice of a text."""
        found, open_ = [], []
        for nth, words in enumerate([*lines, []]):
            hit = self.classify(words) if words else None
            if hit:
                found.append((nth, *hit))
            if words and not hit:
                open_.append(nth)
            elif open_:
                found += self._wrapped(lines, open_)
                open_ = []
        return sorted(found)

    def _wrapped(self, lines: list[list[bytes]], run: list[int]) -> list[tuple[int, str, float, float]]:
        """Notices that stand in several of the neighbouring lines ``run``."""
        if len(run) < 2:
            return []
        known = [self.column.keys() & ngrams(lines[nth]) for nth in run]
        joints = [self.column.keys() & {lines[a][-1] + b" " + lines[b][0]} for a, b in zip(run, run[1:])]
        held, stretches = set().union(*known, *joints), []
        for template in (t for templates in self.templates.values() for t in templates):
            enough = SHARE_OF_TEMPLATE * len(template)
            if len(held & template) < enough:
                continue
            # Every shortest stretch of lines that holds enough of the template.
            counts, start = Counter(), 0
            for end in range(len(run)):
                counts.update(known[end] & template)
                if end > start:
                    counts.update(joints[end - 1] & template)
                while len(counts) >= enough:
                    size = sum(len(lines[nth]) for nth in run[start:end + 1])
                    stretches.append((size - len(template) / 2, start, end + 1))
                    counts -= Counter(known[start] & template)
                    if start < end:
                        counts -= Counter(joints[start] & template)
                    start += 1
        found, free = [], [True] * len(run)
        for _, start, end in sorted(stretches):
            if not all(free[start:end]):
                continue
            # Further lines belong to the notice while most of their words do.
            while start and free[start - 1] and 2 * len(known[start - 1]) > len(ngrams(lines[run[start - 1]])):
                start -= 1
            while end < len(run) and free[end] and 2 * len(known[end]) > len(ngrams(lines[run[end]])):
                end += 1
            hit = self.classify([word for nth in run[start:end] for word in lines[nth]])
            if hit:
                found.append((run[start], *hit))
                free[start:end] = [False] * (end - start)
        return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices in ``docs`` (``doc_id``, ``text``), one row for each.

    Returns ``doc_id``, ``paragraph`` (its first line, counted from 0), ``family``,
    ``probability`` and ``template_share``.  Null and empty texts have none.
    Repeated rows are scanned like any other; where two families are equally
    likely, the first in ``TEMPLATES`` counts.
    """
    sample = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(MAX_ORDINARY)
    texts = docs.join(F.broadcast(sample), "doc_id").select("text").limit(MAX_ORDINARY).toPandas()["text"]
    templates = {b" ".join(paragraphs(t)[0]) for texts_ in TEMPLATES.values() for t in texts_}
    ordinary = [words for text in texts for words in paragraphs(text)
                if words and not any(t in b" ".join(words) for t in templates)]
    chosen = np.random.default_rng(3).permutation(len(ordinary))[:MAX_ORDINARY]
    ordinary = [ordinary[i] for i in chosen]
    shared = docs.sparkSession.sparkContext.broadcast(NoticeModel(ordinary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in sliced(batches):
            found = [(row, nth, *hit) for row, text in enumerate(batch.column(1).to_pylist())
                     for nth, *hit in model.notices(paragraphs(text))]
            row, nth, family, p, share = map(list, zip(*found)) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(nth, pa.int32()),
                 pa.array(family, pa.string()), pa.array(p, pa.float64()), pa.array(share, pa.float64())],
                ["doc_id", "paragraph", "family", "probability", "template_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, paragraph int, family string, probability double, template_share double")


def scan_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(corpus_table(spark, root, "documents"))

"""Find licence texts and notices in documents by Dice coefficient.

A document's lines, and its text as a whole, are normalised and compared with
licence templates by their sets of word bigrams. The coefficient is twice the
number of shared bigrams over the sum of both sets' sizes, so a template is only
tried on passages of a similar size. So that line breaks and surrounding text do
not matter, stretches of as many words as a template has are compared as well,
wherever enough of its bigrams lie that close together. Texts without any of a few words that no match
can do without are not taken apart at all. Everything is done with SQL functions, and
templates are literals of the plan. Only matches are shuffled, to report none twice.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus

THRESHOLD = 0.8

# Usual notices and short licence texts, by SPDX licence identifier. The full texts of the Apache,
# GNU and Mozilla licences are found by the notice that each of them quotes.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, '
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions: The above copyright notice and this "
            "permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the "
                     "LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain "
                     "the above copyright notice, this list of conditions and the following disclaimer. 2. "
                     "Redistributions in binary form must reproduce the above copyright notice, this list of "
                     "conditions and the following disclaimer in the documentation and/or other materials provided "
                     "with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain "
                     "the above copyright notice, this list of conditions and the following disclaimer. 2. "
                     "Redistributions in binary form must reproduce the above copyright notice, this list of "
                     "conditions and the following disclaimer in the documentation and/or other materials provided "
                     "with the distribution. 3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of "
                          "the GNU Lesser General Public License as published by the Free Software Foundation; either "
                          "version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU Lesser General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU Affero General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
                "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
]


def template_words(text: str) -> list[str]:
    """Words of a template, normalised as passages are."""
    return re.sub(r"[^\w]|_", " ", text.lower()).split()


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template."""
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(templates: list[list[str]], threshold: float) -> list[str]:
    """A few words, of which every passage that reaches the threshold contains one.

    A match shares at least ``threshold / (2 - threshold)`` of a template's
    bigrams. So it can't avoid a set of bigrams larger than the rest.
    """
    left = {number: set(grams) for number, grams in enumerate(templates)}
    need = {number: len(grams) - math.ceil(_size_bounds(len(grams), threshold)[0] - 1e-9) + 1
            for number, grams in enumerate(templates)}
    chosen: list[str] = []
    while any(n > 0 for n in need.values()):
        gains: Counter[str] = Counter()
        for number, grams in left.items():
            covered = Counter(w for g in grams for w in set(g.split()))
            gains.update({w: min(n, need[number]) for w, n in covered.items() if need[number] > 0})
        # Long words are rare in other texts.
        chosen.append(max(gains, key=lambda w: (len(w) > 5, gains[w], len(w), w)))
        for number, grams in left.items():
            met = {g for g in grams if chosen[-1] in g.split()}
            need[number] -= len(met)
            grams -= met
    return [w for w in chosen if not any(v != w and v in w for v in chosen)]


def _once(value: Column) -> Column:
    """The same value as a generated column, which the optimizer does not copy into later expressions."""
    return F.explode(F.array(value))


def _words(passage: Column) -> Column:
    """Letters and digits in lower case; all else parts words."""
    return F.split(F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _size_bounds(size: int, threshold: float) -> tuple[float, float]:
    """How many bigrams a set may have to reach the threshold against one of ``size``."""
    return size * threshold / (2 - threshold), size * (2 - threshold) / threshold


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _stretches(told: DataFrame, known: list[tuple[str, list[str]]], lengths: list[int], threshold: float) -> DataFrame:
    """Matches anywhere in the running text, with their first and last lines.

    Where matches overlap, the one with the most bigrams of its template counts.
    """
    lines = F.split("text", "\n")
    placed = F.flatten(F.transform(lines, lambda line, i: F.transform(
        F.filter(_words(line), lambda w: w != ""), lambda w: F.struct(w.alias("word"), (i + 1).alias("line")))))
    words = told.select("doc_id", "text", _once(placed).alias("words")).filter(F.size("words") > 1)
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a.word, b.word))
    grams = words.withColumn("grams", _once(F.slice(pairs, 1, F.size("words") - 1)))
    every = sorted({g for _, own in known for g in own})
    hits = F.filter(F.sequence(F.lit(1), F.size("grams")), lambda i: F.element_at("grams", i).isin(every))
    near = grams.withColumn("hits", _once(hits))

    def matches(name: str, own: list[str], length: int) -> Column:
        # From the first bigram to the last one in a stretch of the template's length.
        need, reach = math.ceil(_size_bounds(len(own), threshold)[0] - 1e-9), length - 2

        def judged(first: Column, last: Column) -> Column:
            return _bound(F.array_distinct(F.slice("grams", first, last - first + 1)), lambda found: _bound(
                F.size(F.array_intersect(found, F.array(*map(F.lit, own)))), lambda shared: F.struct(
                    (-shared).alias("shared"), (-2.0 * shared / (F.size(found) + len(own))).alias("away"),
                    F.lit(name).alias("licence"), first.alias("first"), last.alias("last"))))

        def around(at: Column) -> Column:
            starts = F.filter(at, lambda p, k: F.get(at, k + (need - 1)) <= p + reach)
            return F.transform(starts, lambda p: _bound(
                F.array_max(F.filter(at, lambda q: q <= p + reach)), lambda last: judged(p, last)))

        return _bound(F.filter("hits", lambda i: F.element_at("grams", i).isin(own)), around)

    found = F.filter(F.flatten(F.array(*(matches(*k, n) for k, n in zip(known, lengths, strict=True)))), lambda m: m.away <= -threshold)
    near = near.withColumn("found", _once(F.array_sort(found))).filter(F.size("found") > 0)
    apart = F.aggregate("found", F.slice("found", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["first"] <= m["last"]) & (m["first"] <= k["last"])), kept)
        .otherwise(F.concat(kept, F.array(m))))
    # A bigram's second word is one further on.
    return (near.select("doc_id", "text", "words", F.explode(apart).alias("m"))
            .select("doc_id", F.element_at("words", F.col("m.first")).line.alias("line"),
                    F.element_at("words", F.col("m.last") + 1).line.alias("end"), F.col("m.licence").alias("licence"),
                    (-F.col("m.away")).alias("dice"), "text")
            .withColumn("passage", F.concat_ws("\n", F.slice(lines, F.col("line"), F.col("end") - F.col("line") + 1)))
            .drop("text"))


def licence_passages(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                     threshold: float = THRESHOLD) -> DataFrame:
    """Every passage that matches a licence template, with its best match.

    Returns doc_id, line (from 1; 0 for the text as a whole), licence, dice and
    passage. A match within a line or across lines has the number of its first line,
    and all its lines as the passage, unless they match by themselves. Of equally good templates the first in the alphabet wins. Null and
    empty texts, and passages or templates of fewer than two words, match
    nothing. Repeated lines and repeated rows are all reported. Other columns
    are ignored.
    """
    usable = [(name, text) for name, text in (TEMPLATES if templates is None else templates) if template_bigrams(text)]
    known = [(name, template_bigrams(text)) for name, text in usable]
    bounds = [_size_bounds(len(grams), threshold) for _, grams in known]
    # Repeated bigrams shrink a set, so only a lower bound holds for the number of words.
    least = min((low for low, _ in bounds), default=0)

    telling = [F.contains("lower", F.lit(w)) for w in telling_words([grams for _, grams in known], threshold)]
    told = (docs.select("doc_id", "text", _once(F.lower("text")).alias("lower"))
            .filter(reduce(or_, telling, F.lit(False))))
    lines = F.split("text", "\n")
    passages = told.select("doc_id", F.posexplode(F.concat(F.array("text"), F.when(F.size(lines) > 1, lines)
                                                           .otherwise(F.array().cast("array<string>"))))
                           .alias("line", "passage"))
    words = passages.withColumn("words", _once(_words(F.col("passage")))).filter(F.size("words") > least)
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    # The last word has no successor; its pair is cut off.
    grams = F.array_distinct(F.slice(pairs, 1, F.size("words") - 1))
    sets = words.select("doc_id", "line", "passage", _once(grams).alias("grams"))

    size, best = F.size("grams"), []
    for (name, own), (low, high) in zip(known, bounds, strict=True):
        shared = F.size(F.array_intersect("grams", F.array(*map(F.lit, own))))
        dice = F.when(size.between(low, high), 2.0 * shared / (size + len(own)))
        best.append(F.when(dice >= threshold, F.struct((-dice).alias("away"), F.lit(name).alias("licence"))))
    none = F.lit(None).cast("struct<away: double, licence: string>")
    whole = (sets.withColumn("best", _once(F.array_min(F.array(none, *best)))).filter("best IS NOT NULL")
             .select("doc_id", "line", F.col("best.licence").alias("licence"), (-F.col("best.away")).alias("dice"), "passage"))
    if not known:
        return whole
    covered = F.expr("m.doc_id <=> w.doc_id AND (w.line = 0 OR w.line BETWEEN m.line AND m.end) AND "
                     "(w.licence = m.licence OR w.dice >= m.dice AND (w.line = 0 OR m.line = m.end))")
    more = _stretches(told, known, [len(template_words(text)) for _, text in usable], threshold).alias("m").join(whole.alias("w"), covered, "left_anti")
    return whole.union(more.select(*whole.columns))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return licence_passages(corpus(spark, folder))

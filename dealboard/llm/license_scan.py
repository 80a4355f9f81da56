"""Finds licence notices in texts, paragraph by paragraph.

A logistic regression on word n-grams, trained on the templates below, names the licence
family of a paragraph, ``unknown`` for a notice of any other licence, or ``none``. Its
probabilities are calibrated on notices that it has not learned; a notice whose family is not
sure enough is ``unknown`` too. A prediction counts only if the paragraph also resembles a
template of that family. Scoring is column expressions alone: nothing is shuffled and no
Python runs on the data.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.llm.quality_ledger import let

NONE, UNKNOWN = "none", "unknown"
# Usual notices of each family, one per line. ``none`` has sentences that only sound similar.
TEMPLATES = {
    "mit": """
MIT
Released under the MIT License.
This project is licensed under the terms of the MIT license.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
""",
    "apache": """
Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
SPDX-License-Identifier: Apache-2.0
Apache License 2.0
""",
    "gpl": """
This work is licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
Released under the GPL license, version 2 or later.
Licensed under the GPL.
GPL-3.0
GPL-2.0-or-later
""",
    "lgpl": """
Licensed under the GNU Lesser General Public License, version 2.1.
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
Released under the LGPL, version 3 or later.
LGPL-3.0
""",
    "agpl": """
Licensed under the GNU Affero General Public License, version 3.
Released under the AGPL, version 3.
AGPL-3.0
""",
    "bsd": """
Released under the BSD 3-Clause License.
Redistribution and use in source and binary forms, with or without modification, are permitted
Use of this source code is governed by a BSD-style license.
BSD-2-Clause
This module is under the BSD license.
""",
    "mozilla": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
Licensed under the Mozilla Public License, version 2.0.
""",
    "creative-commons": """
Licensed under CC BY 4.0.
Licensed under CC BY-SA 4.0.
Our articles are available under CC BY 3.0.
Released under CC0 1.0, public domain dedication.
This work is licensed under a Creative Commons Attribution 4.0 International License.
""",
    "creative-commons-noncommercial": """
Licensed under CC BY-NC 4.0.
Licensed under CC BY-NC-SA 4.0.
Our articles are available under CC BY-NC-ND 3.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
""",
    "all-rights-reserved": """
Copyright 2024 The Company. All rights reserved.
All rights reserved. No part of this publication may be reproduced without prior written permission.
""",
    UNKNOWN: """
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.
Distributed under the Boost Software License, Version 1.0.
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
Released under the ISC License.
Released under the Python License.
Available under the terms of the Perl License.
Licensed under the Sun License.
This software is provided 'as-is', without any express or implied warranty.
Licensed under the European Union Public Licence, version 1.2.
This library is licensed under the Artistic License 2.0.
Use of this software is subject to the terms of the vendor's license agreement.
Distributed under the Python Software Foundation License.
This project is licensed under the Boost License.
Distributed under the Eclipse Public License, version 1.0.
Licensed under the Perl Artistic License.
The guide is covered by the Sun Documentation License.
""",
    NONE: """
This is it.
This
Released under the
Available under the
Er kam mit dem Hund und ging mit der Katze.
The first version of the work was made available in the spring.
Use of the room is free for any person with a ticket.
This is the source of the river, and this is the code of the door.
You need a driving license to rent a car here.
The city issued a new license to the bar under the bridge.
Copyright law protects the work of authors.
The general public was free to use the library.
He asked for permission to leave the work early.
The hunting license was released in version two of the form.
The terms of the contract are under review.
She was released under the conditions of the court order.
Entry to the park is subject to the rules of the city.
Membership of the club is subject to the terms of the yearly agreement.
The food was distributed under the eyes of the police.
The team worked under difficult terms, and the agreement was signed late.
You may use the pool under the supervision of a teacher.
The public release of the film is planned for the summer, without any warranty of success.
A new version of the song was released without written permission of the band.
The software was developed by a small company in the city.
The source of the money is unknown.
All copies of the book were sold, and the copyright was never sold.
The driver had no license on the day of the accident.
He was released under the eyes of the family and accepted the terms of the court.
""",
}
# Words that tell nothing alone. An n-gram counts only if it has another word.
COMMON_WORDS = set(
    "a all an and any are as at be by can for from have in is it may must no not of on or our that the their these this to"
    " under use was we were will with without you your".split()
)


def _tells(gram: str) -> list[str]:
    """The words of an n-gram that are neither common nor numbers. Without any, it isn't used."""
    return [word for word in gram.split() if word not in COMMON_WORDS and not word.isdigit()]


# Notices to calibrate on. None of them is learned.
HELD_OUT = {
    "mit": """
Distributed under the MIT license.
The code is available under the MIT License (MIT).
This package is MIT licensed.
""",
    "apache": """
Released under the Apache License 2.0.
Apache-2.0
You may obtain a copy of the Apache License at the address below.
""",
    "gpl": """
Distributed under the GPL, version 3.
You may copy it under the terms of the GNU General Public License.
GPL-2.0
""",
    "lgpl": """
This library is distributed under the LGPL.
You may link to it under the GNU Lesser General Public License.
""",
    "agpl": """
The server is licensed under the AGPL.
""",
    "bsd": """
BSD-3-Clause
Distributed under the BSD license.
The parser is available under a 2-clause BSD license.
""",
    "mozilla": """
Released under the Mozilla Public License 2.0.
""",
    "creative-commons": """
The text is available under CC BY-SA 4.0.
Photos are shared under a Creative Commons Attribution license.
""",
    "creative-commons-noncommercial": """
The text is available under CC BY-NC 4.0.
""",
    "all-rights-reserved": """
Copyright 2019 Example Press. All rights reserved.
All rights reserved by the publisher.
""",
    UNKNOWN: """
Licensed under the Zope Public License, version 2.1.
Released under the zlib License.
Distributed under the Microsoft Public License.
This project is licensed under the PostgreSQL License.
Licensed under the Open Software License 3.0.
Available under the Common Development and Distribution License.
This font is licensed under the SIL Open Font License, Version 1.1.
The manual is covered by the GNU Free Documentation License.
Released under the Unlicense.
Licensed under the Academic Free License, version 3.0.
""",
    NONE: """
The driver lost the license after the accident.
The work was released in the summer.
All people have the right to a free library.
Visitors may redistribute the seats in the hall.
The general met the public in the new library.
He copied the terms of the other company.
The apache tribe lived in the south.
""",
}
NOT_WORD = "[^a-z0-9]+"
MIN_LIKENESS = 0.35


def _grams(text: str) -> set[str]:
    words = [w for w in re.split(NOT_WORD, text.lower()) if w]
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


@functools.cache
def train(steps: int = 3000, penalty: float = 3e-4) -> tuple[tuple[str, ...], dict[str, list[float]], list[float], float]:
    """Families, weights of each n-gram by family, intercepts, and the least probability of a sure family.

    Each notice is also learned without its last words, as paragraphs are often cut short. A row
    without any n-gram stands for all other text and belongs to ``none``. After gradient descent, the
    weights are scaled to give HELD_OUT the highest likelihood, and the least probability is the one
    that gets most of it right.
    """
    families = tuple(TEMPLATES)
    examples = [(set(), NONE)] * 10
    for family, notices in TEMPLATES.items():
        for notice in notices.strip().split("\n"):
            words = notice.split()
            examples += [(_grams(notice), family), (_grams(" ".join(words[: -(-len(words) * 3 // 4)])), family)]
    names = sorted(gram for gram in set().union(*(grams for grams, _ in examples)) if _tells(gram))

    def vectors(texts: list[set[str]]) -> np.ndarray:
        rows = np.array([[name in grams for name in names] for grams in texts], dtype=float)
        return rows / np.maximum(1, np.sqrt(rows.sum(axis=1, keepdims=True)))

    wanted = np.array([[family == f for f in families] for _, family in examples], dtype=float)
    # The second pass learns from the n-grams alone that the first gave a weight.
    for _ in range(2):
        rows = vectors([grams for grams, _ in examples])
        weights, intercepts = np.zeros((len(names), len(families))), np.zeros(len(families))
        for _ in range(steps):
            scores = np.exp(rows @ weights + intercepts)
            miss = scores / scores.sum(axis=1, keepdims=True) - wanted
            weights -= 2.0 * rows.T @ miss / len(rows)
            weights = np.sign(weights) * np.maximum(0, np.abs(weights) - 2.0 * penalty)
            intercepts -= 2.0 * miss.mean(axis=0)
        last, names = names, [name for name, row in zip(names, weights) if row.any()]
    names = last

    unseen = [(_grams(notice), families.index(f)) for f, own in HELD_OUT.items() for notice in own.strip().split("\n")]
    truth = np.array([at for _, at in unseen])
    scores = vectors([grams for grams, _ in unseen]) @ weights + intercepts

    def probabilities(scale: float) -> np.ndarray:
        odds = np.exp(scale * (scores - scores.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    scale = max(np.geomspace(0.1, 10, 101), key=lambda k: np.log(probabilities(k)[range(len(truth)), truth]).sum())
    best, sure = probabilities(scale).argmax(axis=1), probabilities(scale).max(axis=1)
    decide = lambda least: np.where((sure >= least) | (best == families.index(NONE)), best, families.index(UNKNOWN))
    least = max(np.linspace(0, 0.95, 20), key=lambda p: (decide(p) == truth).sum())
    return families, dict(zip(names, (scale * weights).round(4).tolist())), (scale * intercepts).round(4).tolist(), float(least)


@functools.cache
def telling_words() -> tuple[str, ...]:
    """Words of which every paragraph that the classifier accepts has at least one.

    The score of a family over ``none`` is at most the root of the summed squares of its positive weights.
    Words are taken, the weightiest first, until those left can't outweigh the intercept of ``none``.
    """
    families, weights, intercepts, _ = train()
    none = families.index(NONE)
    table = np.array([*weights.values()])
    squares = np.maximum(0, table - table[:, [none]]) ** 2
    missing = np.maximum(0, intercepts[none] - np.array(intercepts)) ** 2
    missing[none] = np.inf
    members = {}
    for row, gram in enumerate(weights):
        for word in _tells(gram):
            members.setdefault(word, []).append(row)
    taken = []
    while (over := squares.sum(axis=0) >= missing).any() and members:
        word = max(members, key=lambda w: squares[members[w]][:, over].sum())
        taken.append(word)
        squares[members.pop(word)] = 0
    return tuple(taken)


def _literal_array(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def classify(paragraph: Column) -> Column:
    """Struct of a paragraph's most probable ``family``, its ``probability`` and ``likeness``.

    ``likeness`` is the largest share of words and n-grams that the paragraph has in common with a
    template of the family, of those in the shorter of both. A template of one word must be like the
    whole paragraph, as "mit" is also a common word in German.
    """
    families, weights, intercepts, least = train()
    known = _literal_array(list(weights), "string")
    table = F.map_from_arrays(known, F.array(*(_literal_array(w, "double") for w in weights.values())))
    words = F.array_remove(F.split(F.lower(paragraph), NOT_WORD), "")
    following = lambda w, n: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - n, F.lit(0))), lambda x, i: F.array_join(F.slice(w, i + 1, n + 1), " ")
    )
    grams = let(words, lambda w: F.array_distinct(F.concat(w, following(w, 1), following(w, 2))))

    def judge(own: Column) -> Column:
        used = F.array_intersect(own, known)
        scale = F.greatest(F.sqrt(F.size(used)), F.lit(1.0))
        sums = F.aggregate(
            used, _literal_array([0.0] * len(families), "double"),
            lambda total, gram: F.zip_with(total, F.element_at(table, gram), lambda a, b: a + b),
        )
        odds = F.zip_with(sums, _literal_array(intercepts, "double"), lambda s, i: F.exp(s / scale + i))
        whole = lambda o: F.aggregate(o, F.lit(0.0), lambda a, b: a + b)
        best = let(odds, lambda o: F.struct((F.array_max(o) / whole(o)).alias("p"), F.array_position(o, F.array_max(o)).alias("at")))
        shared = {}
        for family, notices in TEMPLATES.items():
            near = [
                F.size(F.array_intersect(own, _literal_array(sorted(_grams(n)), "string")))
                / (F.least(F.size(own), F.lit(len(_grams(n)))) if len(_grams(n)) > 1 else F.size(own))
                for n in notices.strip().split("\n")
            ]
            if family != NONE:
                shared[families.index(family) + 1] = F.array_max(F.array(*near))
        return let(
            best,
            lambda b: F.struct(
                F.when((b["p"] < least) & (b["at"] != families.index(NONE) + 1), UNKNOWN)
                .otherwise(F.element_at(_literal_array(list(families), "string"), b["at"].cast("int")))
                .alias("family"),
                b["p"].alias("probability"),
                # Only the family's own templates are compared.
                F.coalesce(*(F.when(b["at"] == at, near) for at, near in shared.items()), F.lit(0.0)).alias("likeness"),
            ),
        )

    return let(grams, judge)


def find_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", every_line: bool = False
) -> DataFrame:
    """One row per document with its ``notices``, an array of line number, family and both scores.

    Paragraphs are lines, and all of them are read; those without any telling word can't be notices.
    ``licenses`` lists the families found. Null and empty texts have none; repeated rows get a row each.
    ``every_line`` also scores lines without a telling word, for the same result at a higher cost.
    """
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n")
    numbered = F.transform(lines, lambda line, i: F.struct((i + 1).alias("line"), line.alias("text")))
    telling = f"(?<![a-z0-9])(?:{'|'.join(telling_words())})(?![a-z0-9])"
    candidates = numbered if every_line else F.filter(numbered, lambda x: F.lower(x["text"]).rlike(telling))
    judged = F.transform(candidates, lambda x: F.struct(x["line"].alias("line"), classify(x["text"]).alias("found")))
    sure = F.filter(
        judged,
        lambda x: (x["found"]["family"] != NONE) & (x["found"]["likeness"] >= MIN_LIKENESS),
    )
    flat = F.transform(
        sure,
        lambda x: F.struct(
            x["line"].alias("line"), *(x["found"][n].alias(n) for n in ("family", "probability", "likeness"))
        ),
    )
    notices = docs.select(F.col(id_column).alias("doc_id"), flat.alias("notices"))
    return notices.select("doc_id", F.array_distinct("notices.family").alias("licenses"), "notices")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

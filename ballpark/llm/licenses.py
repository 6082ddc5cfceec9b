"""Licence notices in documents, found by similarity to templates.

A passage is compared with a template by the Dice coefficient of their sets of word pairs,
twice the common pairs over the sum of both sizes. Two sets can only be similar if their
sizes are, so that a passage meets just the templates whose sizes allow it. Texts without
any of a few words, one of which every similar passage must have, are passed over early.

Passages are lines, paragraphs, and runs of words that lie as a template does when one of
its telling pairs of words is put on the same pair in the text. So a notice is found among
other text and across lines, with or without comment marks.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met: 1. Redistributions of source code must retain the "
             "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
             "binary form must reproduce the above copyright notice, this list of conditions and the following "
             "disclaimer in the documentation and/or other materials provided with the distribution.")
#: Usual wordings of notices by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation; either version "
                "2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation, either version "
                "3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_TERMS),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_TERMS + " 3. Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software without specific prior "
                     "written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def words_and_breaks(text: Column) -> Column:
    """Lower-case words and numbers, and a line feed for each end of a line."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.split(F.regexp_replace(plain, "\n", " \n "), " +"), lambda word: word != "")


def pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    last = F.size(words) - 1
    return F.array_distinct(F.zip_with(F.slice(words, 1, last), F.slice(words, 2, last),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _template_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _template_pairs(text: str) -> list[str]:
    words = _template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def telling_words(known: list[tuple[str, list[str]]], similarity: float) -> list[str]:
    """Words and pairs of words of which every passage that is similar to a template has at least one: so
    many of the template's pairs hold them that it can't be similar without."""
    missing = []  # for each template its pairs, and how many must be covered
    for _, pair in known:
        least = next(c for c in range(len(pair) + 1) if 2 * c >= similarity * (len(pair) + c) - 1e-9)
        missing.append((set(pair), len(pair) - least + 1))
    words: list[str] = []
    while rest := [pair for pair, needed in missing
                   if pair and sum(any(w in p for w in words) for p in pair) < needed]:
        open_pairs = [p for pair in rest for p in pair if not any(w in p for w in words)]
        gain = {word: (sum(word in p for p in open_pairs), word)  # a pair where words are short
                for p in open_pairs for word in [w for w in p.split() if len(w) > 4] or [p]}
        words.append(max(gain, key=gain.get))
    return words


def _anchors(texts: list[str], telling: list[str]) -> dict[str, set[tuple[int, int]]]:
    """The templates' pairs that hold a telling word, each with the numbers of words before
    it and from it on in the templates."""
    found: dict[str, set[tuple[int, int]]] = {}
    for words in map(_template_words, texts):
        for i, pair in enumerate(map(" ".join, zip(words, words[1:], strict=False))):
            if any(word in pair for word in telling):
                found.setdefault(pair, set()).add((i, len(words) - i))
    return found


def _between(places: Column) -> Column:
    """The stretches from each place to the next."""
    return F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                      lambda a, b: F.struct(a.alias("start"), b.alias("stop")))


def _passages(texts: DataFrame, anchors: dict[str, set[tuple[int, int]]]) -> DataFrame:
    """``texts`` (row, doc_id, tokens) with a row for each passage: start, stop and words."""
    first_words = sorted({pair.split()[0] for pair in anchors})
    by_pair = F.create_map(*(x for pair, places in sorted(anchors.items()) for x in (
        F.lit(pair), F.array(*(F.struct(F.lit(before).alias("before"), F.lit(after).alias("after"))
                               for before, after in sorted(places))))))
    breaks = F.filter(F.transform("tokens", lambda token, i: F.when(token == "\n", i)), lambda i: i.isNotNull())
    texts = (texts.withColumn("words", F.filter("tokens", lambda token: token != "\n"))
             # A break's place among the words is its own less the breaks before it.
             .withColumn("lines", F.concat(F.array(F.lit(0)), F.transform(breaks, lambda i, n: i - n),
                                           F.array(F.size("words"))))
             .withColumn("spots", F.filter(F.transform("words", lambda word, i: F.when(
                 word.isin(first_words), F.struct(i.alias("at"), F.concat_ws(" ", word, F.get("words", i + 1))
                                                  .alias("pair")))), lambda spot: spot["pair"].isin(list(anchors))))
             .where(F.size("spots") > 0))
    # Between paragraphs is a line without words.
    ends = F.array_distinct(F.concat(F.array(F.lit(0)), F.filter(
        "lines", lambda at, n: (n > 0) & (F.get("lines", n - 1) == at)), F.array(F.size("words"))))
    whole = F.filter(F.concat(_between(F.col("lines")), _between(ends)), lambda part: F.exists(
        "spots", lambda spot: (spot["at"] >= part["start"]) & (spot["at"] < part["stop"])))
    placed = F.array_distinct(F.flatten(F.transform("spots", lambda spot: F.transform(
        F.element_at(by_pair, spot["pair"]), lambda place: F.struct(
            F.greatest(spot["at"] - place["before"], F.lit(0)).alias("start"),
            F.least(spot["at"] + place["after"], F.size("words")).alias("stop"))))))
    return (texts.select("row", "doc_id", "words", F.explode(F.array_distinct(F.concat(whole, placed))).alias("part"))
            .select("row", "doc_id", "part.*", F.slice("words", F.col("part.start") + 1, F.col("part.stop")
                                                       - F.col("part.start")).alias("words")))


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                    similarity: float = 0.8) -> DataFrame:
    """For each document with notices and each licence in them: doc_id, license, notices
    (similar passages that don't overlap) and dice (the highest coefficient).

    Of overlapping passages and of templates those with the most pairs in common count, then
    the most similar, then the first by name. Texts that are null, empty or without notices
    give no rows.
    """
    templates = templates or TEMPLATES
    known = [(name, _template_pairs(text)) for name, text in templates]
    ratio = similarity / (2 - similarity)  # the smallest ratio of two sizes
    by_size = [(size, name, pair) for name, pair in known
               for size in range(1, int(len(pair) / ratio + 1e-9) + 1) if size >= len(pair) * ratio - 1e-9]
    by_size = documents.sparkSession.createDataFrame(
        by_size, "size int, license string, template array<string>")  # as small as the templates
    telling = telling_words(known, similarity)
    tests = [F.col("text").rlike("(?i)" + word.replace(" ", r"[^\p{L}\p{N}]+")) if " " in word
             else F.lower("text").contains(word) for word in telling]

    texts = documents.where(reduce(lambda a, b: a | b, tests, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words_and_breaks(F.col("text")).alias("tokens"))
    passages = (_passages(texts, _anchors([text for _, text in templates], telling)).where(F.size("words") > 1)
                .select("row", "doc_id", "start", "stop", pairs(F.col("words")).alias("own"))
                .withColumn("size", F.size("own")))
    similar = (passages.join(F.broadcast(by_size), "size")
               .withColumn("common", F.size(F.array_intersect("own", "template")))
               .withColumn("dice", 2 * F.col("common") / (F.col("size") + F.size("template")))
               .where(F.col("dice") >= similarity))
    best_first = F.sort_array(F.collect_list(F.struct(
        (-F.col("common")).alias("less"), (-F.col("dice")).alias("far"), "license", "start", "stop")))
    found = similar.groupBy("row", "doc_id").agg(best_first.alias("found"))
    apart = F.aggregate("found", F.slice("found", 1, 0), lambda taken, one: F.when(
        F.exists(taken, lambda other: (other["start"] < one["stop"]) & (one["start"] < other["stop"])), taken)
        .otherwise(F.concat(taken, F.array(one))))
    return (found.select("doc_id", F.explode(apart).alias("notice"))
            .groupBy("doc_id", F.col("notice.license").alias("license"))
            .agg(F.count("*").alias("notices"), F.max(-F.col("notice.far")).alias("dice")))


def scanned_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents by licence."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))

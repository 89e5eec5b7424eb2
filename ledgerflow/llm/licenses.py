"""Finds licence texts in documents by comparing their lines, paragraphs and runs of words with templates.

A passage and a template are compared by the Dice coefficient of their sets of word pairs. Sizes alone bound
the coefficient from above, so only templates of a fitting size are compared, and only passages that share
enough word pairs with the templates as a whole. Notices inside longer lines are found by windows of each
template's length that slide over the words of the text; only those that start with a word pair of a template
and hold enough of them are compared. Everything is a column expression on the document's row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence names and the wording of their notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("All-Rights-Reserved", "All rights reserved."),
]


BETWEEN_WORDS = "[^\\p{L}\\p{N}]+"
# Stands for a notice already found; a word of no template.
FOUND = " \ua66e "


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(passage: Column) -> Column:
    """The words in lower case and without punctuation."""
    return F.filter(F.split(F.lower(passage), BETWEEN_WORDS), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """Distinct pairs of neighbouring words; one word forms none."""
    return bind(words, lambda w: F.when(F.size(w) > 1, F.array_distinct(F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x)))).otherwise(
        F.array().cast("array<string>")))


def word_pairs(passage: Column) -> Column:
    return pairs_of(words_of(passage))


def notices_within(text: Column, templates: list[tuple[str, list[str], int]], threshold: float) -> Column:
    """Notices among the words of the text, wherever they start and end. Where several overlap the closest counts,
    then the longest. ``templates`` lists names, word pairs and numbers of words."""
    first, second = (sorted({p.split(" ")[k] for _, pairs, _ in templates for p in pairs}) for k in (0, 1))

    def fitting(words: Column, hits: Column, name: str, pairs: list[str], length: int) -> Column:
        # The window has to hold this many of the template's pairs, so as many hits follow within its length.
        least = math.ceil(threshold / (2 - threshold) * len(pairs) - 1e-9)
        starts = F.filter(hits, lambda at, i: F.get(hits, i + (least - 1)) < at + (length - 1))
        scored = F.transform(starts, lambda at: bind(F.slice(words, at + 1, length), lambda window: bind(pairs_of(window), lambda own: F.struct(
            F.lit(name).alias("license"), (2 * F.size(F.array_intersect(own, F.lit(pairs))) / (F.size(own) + len(pairs))).alias("dice"),
            at.alias("at"), F.lit(length).alias("length"), window.alias("window")))))
        return F.filter(scored, lambda m: m["dice"] >= threshold)

    def search(words: Column) -> Column:
        places = F.when(F.size(words) > 1, F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        hits = F.filter(places, lambda i: F.get(words, i).isin(first) & F.get(words, i + 1).isin(second))
        return bind(hits, lambda h: F.concat(*[fitting(words, h, *template) for template in templates]))

    def apart(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda m: F.struct(
            (-m["dice"]).alias("far"), (-m["length"]).alias("short"), m["license"].alias("license"), m["at"].alias("at"), m["window"].alias("window"))))
        overlap = lambda a, b: (a["at"] < b["at"] - b["short"]) & (b["at"] < a["at"] - a["short"])
        return F.aggregate(ranked, F.filter(ranked, lambda m: F.lit(False)), lambda kept, m: F.when(
            F.exists(kept, lambda k: overlap(k, m)), kept).otherwise(F.concat(kept, F.array(m))))

    as_written = lambda window: F.coalesce(
        F.regexp_substr(text, F.concat(F.lit("(?iu)"), F.array_join(window, BETWEEN_WORDS))), F.array_join(window, " "))
    return F.array_distinct(F.transform(bind(bind(words_of(text), search), apart), lambda m: F.struct(
        m["license"].alias("license"), (-m["far"]).alias("dice"), as_written(m["window"]).alias("passage"))))


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``licenses``: the notices found, each with its licence, Dice coefficient and passage.

    Passages are the lines of a text, its paragraphs (parts between blank lines), and runs of words in what
    these leave. Of several templates that fit a passage the closest counts, ties by name. One row per input row, with an empty list where
    nothing is found, as in NULL and empty texts. Other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    spark = documents.sparkSession
    read = [(name, list(pairs), length) for name, pairs, length in spark.createDataFrame(templates or [("", "")], "name string, notice string")
             .select("name", word_pairs(F.col("notice")), F.size(words_of(F.col("notice")))).collect() if pairs]
    known = [(name, pairs) for name, pairs, _ in read]
    none = F.array().cast("array<struct<license:string,dice:double,passage:string>>")
    if not known:
        return documents.select(F.col("doc_id").cast("bigint"), none.alias("licenses"))
    sizes = [len(pairs) for _, pairs in known]
    # Dice = 2 * shared / (a + b) with shared <= min(a, b): beyond this ratio of sizes it stays below the threshold.
    ratio = threshold / (2 - threshold)
    vocabulary = F.lit(sorted({p for _, pairs in known for p in pairs}))

    def closest(found: Column) -> Column:
        """The best template for a passage, as a one-row list, or nothing."""
        size = F.size(found["pairs"])
        scores = [F.when(size.between(ratio * len(pairs), len(pairs) / ratio),
                         2 * F.size(F.array_intersect(found["pairs"], F.lit(pairs))) / (size + len(pairs))) for _, pairs in known]
        rows = F.array(*[F.struct(F.coalesce(score, F.lit(0.0)).alias("dice"), F.lit(name).alias("license")) for score, (name, _) in zip(scores, known)])
        best = F.array_sort(rows, lambda a, b: F.when(a["dice"] > b["dice"], -1).when(a["dice"] < b["dice"], 1)
                            .when(a["license"] < b["license"], -1).when(a["license"] > b["license"], 1).otherwise(0))[0]
        return F.struct(best["license"].alias("license"), best["dice"].alias("dice"), found["passage"].alias("passage"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    passages = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, "\n[ \\t\\r]*\n")))
    # A word pair takes at least four characters with its spaces; shorter or far longer passages can't fit.
    longest = max(sizes) / ratio
    likely = F.filter(passages, lambda p: (F.length(p) > 2) & (F.size(F.split(p, " ", int(2 * longest) + 3)) <= 2 * longest + 2))
    paired = F.transform(likely, lambda p: F.struct(p.alias("passage"), word_pairs(p).alias("pairs")))
    fitting = F.filter(paired, lambda p: F.size(p["pairs"]).between(ratio * min(sizes), longest)
                       & (F.size(F.array_intersect(p["pairs"], vocabulary)) >= ratio * F.size(p["pairs"])))
    whole = F.filter(F.transform(fitting, closest), lambda m: m["dice"] >= threshold)

    def with_inner(found: Column) -> Column:
        rest = F.aggregate(found, text, lambda left, m: F.replace(left, m["passage"], F.lit(FOUND)))
        return F.concat(found, bind(rest, lambda left: notices_within(left, read, threshold)))

    return documents.select(F.col("doc_id").cast("bigint"), bind(whole, with_inner).alias("licenses"))

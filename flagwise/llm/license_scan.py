"""Licence notices in texts, by the Dice coefficient of word pairs between templates and windows of the text."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.columns import bind, lines

# Usual wordings of notices and standard headers, and the sentence by which a full licence text is known.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "MIT": "Released under the MIT License",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "GPL-1.0": "This work is licensed under the GNU General Public License, version 1",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "GPL-2.0 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "LGPL-3.0 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "LGPL-2.1 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "AGPL-3.0 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "GPL-3.0 text": "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    "GPL-2.0 text": "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.",
    "Apache-2.0 text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC-BY-4.0 long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0 long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0 long": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-4.0 long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-SA-4.0 long": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0 long": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "All rights reserved": "All rights reserved",
}

# Licences of one family differ in a word or a number. Pairs of words that set them apart have to occur as they are:
# the version, the kind of GNU licence, and the terms of a Creative Commons licence.
TERMS = "affero|lesser|noncommercial|sharealike|noderivatives|nc|sa|nd"
TELLS_APART = re.compile(rf"(version|v|by|attribution|{TERMS}) \d+|\d+ [1-9]\d*|gnu \w+|({TERMS}) \w+|\w+ ({TERMS})")
UNKNOWN = "unknown"


def template_pairs(text: str) -> list[str]:
    w = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(w, w[1:], strict=False)})


def telling_words(known: list[tuple[list[str], int]]) -> list[str]:
    """Words, long ones first, of which every window that matches a template has at least one.

    ``known`` has the pairs of each template, and how many of them a match needs.
    """
    chosen: set[str] = set()
    for pairs, least in known:
        for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
            if sum(chosen.isdisjoint(p.split()) for p in pairs) < least:
                break
            chosen.add(word)
    return sorted(chosen)


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, least_score: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compare windows of every text with the templates, which must be few, across line breaks; no shuffle.

    Returns one row per input row: ``doc_id``, ``license`` and ``score`` of the best notice (null without one), and
    ``notices``, all windows that match: score, licence, line where it begins. Of windows that overlap, the best
    counts. Equal scores go to the name that sorts last. A notice that is close to a template but differs in what sets
    licences apart, such as the version, is ``unknown``. Null and empty texts have no notice; texts may be of any length,
    other columns are ignored, and an empty table gives an empty one.
    """
    # A score of s needs sizes within a factor of (2 - s) / s, and as large a part of the template's pairs.
    factor = (2 - least_score) / least_score
    known = [(name, pairs, math.ceil(len(pairs) / factor - 1e-9), int(len(pairs) * factor + 1e-9)) for name, pairs in ((n, template_pairs(t)) for n, t in templates.items())]
    table = F.array(*(
        F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(least).alias("least"), F.lit(reach).alias("reach"),
                 F.array(*(F.lit(i + 1) for i, p in enumerate(pairs) if TELLS_APART.fullmatch(p))).cast("array<int>").alias("decisive"))
        for name, pairs, least, reach in known
    ))
    every_pair = sorted({p for _, pairs, _, _ in known for p in pairs})
    telling = "|".join(telling_words([(pairs, least) for _, pairs, least, _ in known]))

    def words_of(line: Column, number: Column) -> Column:
        plain = F.split(F.regexp_replace(F.lower(line), "[^a-z0-9]+", " "), " ")
        return F.transform(F.filter(plain, lambda w: w != ""), lambda w: F.struct(w.alias("word"), number.alias("line")))

    def known_pairs(ws: Column) -> Column:
        pair = lambda w, i: F.struct(i.alias("at"), F.concat_ws(" ", w["word"], F.get(ws, i + 1)["word"]).alias("pair"), w["line"].alias("line"))
        return F.filter(F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - 1, F.lit(0))), pair), lambda p: p["pair"].isin(every_pair))

    def windows(hits: Column, t: Column) -> Column:
        """For each place where a window may begin, the one that matches best."""
        size = F.size(t["pairs"])

        def best(mine: Column, h: Column, k: Column) -> Column:
            def scored(end: Column) -> Column:
                pairs = F.transform(F.slice(mine, k + 1, end - k + 1), lambda x: x["pair"].cast("int"))
                common, last = F.size(F.array_distinct(pairs)), F.get(mine, end)["at"]
                known = F.size(F.array_except(t["decisive"], pairs)) == 0
                return F.struct(
                    (2 * common / (last - h["at"] + 1 + size)).alias("score"), F.when(known, t["license"]).otherwise(UNKNOWN).alias("license"),
                    h["line"].alias("line"), h["at"].alias("first"), last.alias("last"),
                )

            nearest = k + t["least"] - 1
            ends = F.sequence(nearest, F.greatest(nearest, F.least(k + t["reach"], F.size(mine)) - 1))
            return F.when(F.get(mine, nearest)["at"] - h["at"] < t["reach"], F.array_max(F.transform(ends, scored)))

        numbered = F.transform(hits, lambda h: F.struct(h["at"].alias("at"), F.array_position(t["pairs"], h["pair"]).alias("pair"), h["line"].alias("line")))
        found = bind(F.filter(numbered, lambda h: h["pair"] > 0), lambda mine: F.transform(mine, lambda h, k: best(mine, h, k)))
        return F.filter(found, lambda c: c["score"] >= least_score)

    def apart(found: Column) -> Column:
        free = lambda kept, c: ~F.exists(kept, lambda k: (k["first"] <= c["last"]) & (c["first"] <= k["last"]))
        add = lambda kept, c: F.when(free(kept, c), F.concat(kept, F.array(c))).otherwise(kept)
        return F.aggregate(F.sort_array(found, asc=False), F.filter(found, lambda c: F.lit(False)), add)

    # Most texts have no telling word, and are spared the rest.
    text = F.when(F.lower("text").rlike(telling), F.col("text"))
    hits = bind(F.flatten(F.transform(lines(text), words_of)), known_pairs)
    found = bind(hits, lambda h: F.flatten(F.transform(table, lambda t: windows(h, t))))
    by_place = lambda kept: F.array_sort(F.transform(kept, lambda c: F.struct(c["first"].alias("first"), c.alias("c"))))
    notices = F.transform(by_place(bind(found, apart)), lambda p: F.struct(*(p["c"][k].alias(k) for k in ("score", "license", "line"))))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    top = lambda n: F.struct(F.array_max(n).alias("top"), n.alias("notices"))
    return rows.select("doc_id", bind(notices, top).alias("found")).select(
        "doc_id", F.col("found.top.license").alias("license"), F.col("found.top.score").alias("score"), "found.notices"
    )

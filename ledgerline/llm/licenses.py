"""License scan of a file tree: tags, notices, full texts and inheritance.

An SPDX tag names its license exactly.  Else the lines and paragraphs of every
file are compared with short notices by TF-IDF cosine, and comment headers and
licence files as a whole also with full license texts.  Document frequencies of
the template terms come from all files; any other word weighs as the rarest.
Names and years of copyright holders do not count.  A file without a license of
its own takes that of the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import materialize

# Short notices by which files declare their license.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL", "GNU Affero General Public License"),
    ("Proprietary", "All rights reserved."),
]
_GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
for _name, _kind, _version in _GNU:
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_kind} Public License, version {_version}."),
        (_name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License
            as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."""),
    ]
# Titles of licence files, which tell apart texts that are otherwise almost equal.
TITLES = [
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
FULL_TEXTS = Path(__file__).with_name("license_texts")
# Which match counts when a file has several: the reservation of rights stands beside many free licenses.
_RESERVED, _NOTICE, _FULL, _TAG = range(4)
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(?!NONE|NOASSERTION)(\(*[a-z0-9][a-z0-9.+-]*\)*(?: +(?:AND|OR|WITH) +\(*[a-z0-9][a-z0-9.+-]*\)*)*)"
LONGEST_NOTICE = 60  # words; longer templates are full texts
_BLANK_LINE = r"\n[\x00-\x09\x0B-/:-@\[-`{-\x7F]*+\n"  # also lines of comment signs only
_BLOCK_COMMENT = r'(?s)^\s*(/\*.*?\*/|<!--.*?-->|""".*?""")'
_AFTER_COMMENTS = r"(?ms)^(?![ \t]*(?:#|//|--|;|%|$)).*"
_HOLDER = r"(?i)(?:\bcopyright\s*(?:\(c\)|©|(?=\d{4}))|©)[^\n]*?(?=\b(?:all rights|licen[sc]ed|released|permission|this)\b|\n|$)"
_BREAKS = r"[\x00-/:-@\[-`{-\x7F]+"  # ASCII characters that are neither letters nor digits


def _terms(text: str) -> list[str]:
    return [t for t in re.split(_BREAKS, text.lower()) if t]


def _idf(files: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Weights of the template terms from all files, and that of any other word."""
    own = F.array_intersect(F.split(F.lower("text"), _BREAKS), F.split(F.lit(" ".join(vocabulary)), " "))
    counts = {r.term: r.n for r in files.select(F.explode(F.array_append(own, F.lit(""))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = max(counts.values(), default=0)
    weight = lambda n: math.log((1 + total) / (1 + n)) + 1
    return {t: weight(counts.get(t, 0)) for t in vocabulary}, weight(0)


def _tagged(files: DataFrame) -> DataFrame:
    """Licenses that SPDX tags name, without the suffixes on later versions."""
    tag = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?i)-only\b|-or-later\b|\+", "")
    return files.where(F.contains(F.lower("text"), F.lit("spdx-license-identifier"))).select("file", tag.alias("license")).where("license <> ''").select(
        "file", "license", F.lit(1.0).alias("score"), F.lit(_TAG).alias("rank"), F.lit(0).alias("line"), F.lit(0).alias("template"))


def own_licenses(files: DataFrame, templates: list[tuple[int, str, str]], threshold: float) -> DataFrame:
    """The license of each file that names or holds one: ``file``, ``license``, ``score``.

    ``templates`` are (rank, license, text); those of full texts are compared with whole headers and licence files only.
    """
    idf, rarest = _idf(files, sorted({t for *_, text in templates for t in _terms(text)}))
    weights, anchors = [], set()
    for number, (rank, name, text) in enumerate(templates):
        terms = _terms(text)
        raw = {t: terms.count(t) * idf[t] for t in set(terms)}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        short = len(terms) <= LONGEST_NOTICE
        left = 1.0
        for term, w in sorted(raw.items(), key=lambda x: (-x[1], x[0])):
            # Text that lacks all the heaviest terms cannot reach the threshold.
            if short and left >= threshold**2 - 1e-9:
                anchors.add(term)
                left -= (w / norm) ** 2
            weights += [(number, rank, name, term, w / norm, whole) for whole in ([False, True] if short else [True])]
    spark = files.sparkSession
    table = F.broadcast(spark.createDataFrame(weights, "template int, rank int, license string, term string, share double, whole boolean"))
    scale = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    several = F.filter(F.split("text", _BLANK_LINE), lambda part: F.contains(part, F.lit("\n")))
    parts = files.select("file", F.posexplode(F.concat(F.split("text", "\n"), several)).alias("line", "unit"), F.lit(False).alias("whole")).where(
        F.arrays_overlap(F.split(F.lower("unit"), _BREAKS), F.array(*map(F.lit, sorted(anchors)))))
    headers = F.array(F.regexp_extract("text", _BLOCK_COMMENT, 1), F.regexp_replace("text", _AFTER_COMMENTS, ""), F.when(F.col("path").rlike(LICENSE_FILE), F.col("text")))
    wholes = files.select("file", F.posexplode(headers).alias("line", "unit"), F.lit(True).alias("whole")).where("unit <> ''")
    terms = F.split(F.lower(F.regexp_replace("unit", _HOLDER, " ")), _BREAKS)
    unit = ["file", "whole", "line"]
    counted = parts.unionByName(wholes).select(*unit, F.explode(terms).alias("term")).where("term <> ''").groupBy(*unit, "term").agg(F.count(F.lit(1)).alias("n"))
    weighed = counted.join(scale, "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(rarest)))
    norms = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    vectors = weighed.groupBy(*unit).agg(norms.alias("norm"), F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "weight"))).alias("v"))
    scores = vectors.select(*unit, "norm", F.inline("v")).join(table, ["term", "whole"]).groupBy(*unit, "norm", "template", "rank", "license").agg(
        (F.sum(F.col("weight") * F.col("share")) / F.first("norm")).alias("score")).where(F.col("score") >= threshold)
    best = F.max_by(F.struct("license", "score"), F.struct("rank", "score", -F.col("line"), -F.col("template")))
    return scores.select("file", "license", "score", "rank", "line", "template").unionByName(_tagged(files)).groupBy("file").agg(best.alias("best")).select("file", "best.*")


def all_templates() -> list[tuple[int, str, str]]:
    """Notices, titles and full texts as (rank, license, text)."""
    notices = [(_RESERVED if name == "Proprietary" else _NOTICE, name, text) for name, text in TEMPLATES]
    return notices + [(_FULL, *title) for title in TITLES] + [(_FULL, path.stem, path.read_text("utf-8")) for path in sorted(FULL_TEXTS.glob("*.txt"))]


def scan_licenses(files: DataFrame, id_col: str = "doc_id", threshold: float = 0.8, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Return id, ``path``, ``license``, ``score`` and ``found`` of every file.

    ``found`` is ``own`` for a license in the file itself, ``inherited`` for
    that of the nearest ancestor directory with a licence file, else null.
    Null texts are empty; files without a path inherit nothing.  The input has
    an id, ``path`` (parts joined by ``/``) and ``text``.
    """
    named = files.select(F.col(id_col).alias("file"), "path", F.coalesce("text", F.lit("")).alias("text"))
    own = materialize(own_licenses(named, [(_NOTICE, *t) for t in templates] if templates else all_templates(), threshold))
    placed = named.select("file", "path", F.regexp_replace("path", r"[^/]*$", "").alias("directory"))
    roots = placed.where(F.col("path").rlike(LICENSE_FILE)).join(own, "file").groupBy("directory").agg(F.max_by("license", F.struct("score", "license")).alias("inherited"))
    # Every directory asks each of its ancestors once, however many files it holds.
    directories = placed.where("directory is not null").select("directory").distinct()
    parts = F.split("directory", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts) - 1))
    above = directories.select("directory", depth.alias("depth")).select(F.col("directory").alias("below"), "depth", F.concat(
        F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"), F.when(F.col("depth") > 0, "/").otherwise("")).alias("directory"))
    nearest = above.join(roots, "directory").groupBy("below").agg(F.max_by("inherited", "depth").alias("inherited")).withColumnRenamed("below", "directory")
    return placed.join(own, "file", "left").join(nearest, "directory", "left").select(
        F.col("file").alias(id_col), "path", F.coalesce("license", "inherited").alias("license"), "score",
        F.when(F.col("license").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("found"))

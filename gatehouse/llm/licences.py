"""Licence scan: notices and licence texts by TF-IDF cosine, the rest by the nearest licence file.

A file's licence is the one its own notice, header or text states.  Files without a notice take the
licence of the nearest folder above them that holds a recognised licence file.  All
steps are DataFrame operations.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.config import materialize

#: Short notices of common licences, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause Simplified License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause New or Revised License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "ISC": "Released under the ISC License.",
    "CC0-1.0": "Dedicated to the public domain under the CC0 1.0 license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

_GNU = {"GPL-2.0": ("", "2", "June 1991"), "GPL-3.0": ("", "3", "29 June 2007"),
        "LGPL-2.1": ("Lesser ", "2.1", "February 1999"), "LGPL-3.0": ("Lesser ", "3", "29 June 2007"),
        "AGPL-3.0": ("Affero ", "3", "19 November 2007")}
_CC = {"CC-BY-4.0": "", "CC-BY-SA-4.0": "-ShareAlike", "CC-BY-NC-4.0": "-NonCommercial"}


def licence_texts() -> dict[str, str]:
    """Full texts of common licences, by SPDX identifier."""
    return {entry.name.removesuffix(".txt"): entry.read_text("utf-8")
            for entry in resources("gatehouse.llm").joinpath("licence_texts").iterdir()
            if entry.name.endswith(".txt")}


def _passages(texts: dict[str, str]) -> list[tuple[str, str, str]]:
    """(licence, opening, passage): what headers and licence texts hold over several lines.

    The opening is a pattern for the passage's first words.
    """
    found = [(name, opening, texts[name]) for name, opening in (
        ("MIT", "permission is hereby granted free of charge"), ("ISC", "permission to use copy modify"),
        ("BSD-2-Clause", "redistribution and use in source"), ("BSD-3-Clause", "redistribution and use in source"))]
    for name, (kind, version, date) in _GNU.items():
        found += [(name, "free software you can redistribute",
                   f"free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General "
                   f"Public License as published by the Free Software Foundation; either version {version} of the "
                   "License, or (at your option) any later version."),
                  (name, "gnu (?:lesser |affero )?general public license version",
                   f"GNU {kind}General Public License Version {version}, {date}")]
    found += [(name, "creative commons attribution",
               f"Creative Commons Attribution{kind} 4.0 International Public License") for name, kind in _CC.items()]
    return found + [
        ("Apache-2.0", "licensed under the apache license",
         "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
         "compliance with the License. You may obtain a copy of the License at"),
        ("MPL-2.0", "this source code form is subject",
         "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
         "was not distributed with this file, You can obtain one at")]


#: Every notice, and every line that can come close to one, has such a word.
NOTICE_WORD = r"(?i)licen[cs]|public domain"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)[^/]*$"
#: The words around one that names a licence; as long as a notice, however long the line.
NOTICE = (r"(?i)\b(?:\w{1,40}\W{1,8}){0,6}\w{0,40}(?:licen[cs]|public domain)\w{0,10}"
          r"(?:\W{1,8}\w{1,40}){0,11}")
LONG_LINE = 120
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
LEAST_COSINE = 0.75


def _terms(text: Column) -> Column:
    """Words and version numbers in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _weights(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Inverse document frequency of each term of the templates over all documents."""
    spark = documents.sparkSession
    total = documents.agg(F.count("*").alias("documents"))
    carried = documents.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    # As many rows as the templates have terms.
    return (spark.createDataFrame([(term,) for term in vocabulary], "term string")
            .join(F.broadcast(carried), "term", "left").join(F.broadcast(total), F.lit(True))
            .select("term", (F.log((F.col("documents") + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1).alias("idf")))


def scan_licences(files: DataFrame, id_column: str = "doc_id", path_column: str = "path",
                  text_column: str = "text", notices: dict[str, str] | None = None,
                  least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Each file's ``licence``, where it comes from and how close its notice is.

    Every line of a text that names a licence is compared with the ``notices``, of a long
    line the words around the name.  Passages that open like a standard header or a short
    licence are compared with these over all their lines, and licence files as a whole with
    full licence texts.  The closest one at ``least_cosine`` or above counts, ties going to the first name.
    ``origin`` is ``notice`` or ``inherited``, ``declared_in`` the path of the file that states the
    licence, ``cosine`` its closeness.  Where a folder has several licence files, the closest notice
    counts, then the first path.  All four are null for a file without a licence.

    A missing text holds no notice, a file without a path inherits nothing.
    Repeated rows each get their result; an empty table gives an empty one.
    """
    notices = notices or NOTICES
    spark = files.sparkSession
    texts = licence_texts()
    passages = _passages(texts)
    templates = [("notice", name, text) for name, text in notices.items()]
    templates += [("passage", name, text) for name, _, text in passages]
    templates += [("text", name, text) for name, text in texts.items()]
    # A term's weight in long texts grows with the logarithm of its count, lest common words decide.
    grown = F.when(F.col("kind") == "notice", F.col("n")).otherwise(1 + F.log("n"))
    counted = [(kind, number, name, term, count) for number, (kind, name, text) in enumerate(templates)
               for term, count in Counter(re.findall(TERM, text.lower())).items()]
    vocabulary = sorted({term for *_, term, _ in counted})
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lengths_of: dict[str, int] = {}
    for _, opening, passage in passages:
        lengths_of[opening] = max(lengths_of.get(opening, 0), len(passage))
    openings = {opening.replace(" ", r"\W+"): length for opening, length in lengths_of.items()}
    lines = F.filter(F.split(text, "[\r\n]+"), lambda line: line.rlike(NOTICE_WORD))
    near = F.flatten(F.transform(lines, lambda line: F.when(F.length(line) <= LONG_LINE, F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(NOTICE), F.lit(0)))))
    opened = F.when(text.rlike("(?i)" + "|".join(openings)), F.flatten(F.array(*[
        F.regexp_extract_all(text, F.lit(f"(?is){opening}.{{0,{length}}}"), F.lit(0))
        for opening, length in openings.items()]))).otherwise(F.array().cast("array<string>"))
    whole = F.when(F.col(path_column).cast("string").rlike(LICENCE_FILE), F.array(text)).otherwise(
        F.array().cast("array<string>"))

    def pieces(kind: str, of: Column) -> Column:
        return F.transform(of, lambda piece: F.struct(F.lit(kind).alias("kind"), piece.alias("text")))

    read = materialize(files.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.col(path_column).cast("string").alias("path"),
        F.array_intersect(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), F.lit(vocabulary)).alias("terms"),
        F.concat(pieces("notice", near), pieces("passage", opened), pieces("text", whole)).alias("lines")))

    weights = materialize(_weights(read, vocabulary))
    templates = materialize(spark.createDataFrame(
        counted, "kind string, template int, licence string, term string, n int").join(F.broadcast(weights), "term")
        .select("kind", "template", "licence", "term", "idf", (grown * F.col("idf")).alias("weight")))
    sizes = templates.groupBy("template", "licence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    lines = (read.where(F.size("lines") > 0).select("row", F.posexplode("lines").alias("line", "piece"))
             .select("row", "line", "piece.kind", F.explode(_terms(F.col("piece.text"))).alias("term"))
             .groupBy("row", "line", "kind", "term").agg(F.count("*").alias("n"))
             .join(F.broadcast(templates.select("kind", "term", "idf").distinct()), ["kind", "term"])
             .select("row", "line", "kind", "term", (grown * F.col("idf")).alias("own")))
    lengths = lines.groupBy("row", "line").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("length"))
    cosines = (lines.join(F.broadcast(templates.drop("idf", "licence")), ["kind", "term"])
               .groupBy("row", "line", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
               .join(lengths, ["row", "line"]).join(F.broadcast(sizes), "template")
               .withColumn("cosine", F.round(F.col("product") / F.col("length") / F.col("size"), 6))
               .where(F.col("cosine") >= least_cosine))
    stated = cosines.groupBy("row").agg(F.min(F.struct(
        (-F.col("cosine")).alias("order"), "licence", "cosine")).alias("best")).select(
        "row", "best.licence", "best.cosine")
    known = read.select("row", "id", "path", F.regexp_replace("path", "/?[^/]*$", "").alias("folder")).join(
        stated, "row", "left")

    folders = (known.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
               .groupBy("folder").agg(F.min(F.struct((-F.col("cosine")).alias("order"), "path", "licence", "cosine"))
                                      .alias("stated")))
    steps = F.split("folder", "/")
    above = (known.where(F.col("licence").isNull() & F.col("folder").isNotNull()).select("folder").distinct()
             .select(F.col("folder").alias("below"), F.explode(F.transform(
                 F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
                     n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("folder")))).alias("step"))
             .select("below", "step.*"))
    nearest = (above.join(folders, "folder").groupBy("below")
               .agg(F.max_by("stated", "depth").alias("inherited")).withColumnRenamed("below", "folder"))
    return known.join(nearest, "folder", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.coalesce("licence", "inherited.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("inherited.path")).alias("declared_in"),
        F.coalesce("cosine", "inherited.cosine").alias("cosine"))

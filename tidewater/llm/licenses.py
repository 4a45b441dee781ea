"""Licences of source files: headers and licence files matched by TF-IDF cosine, then inherited down the folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import whole_text

LEAST_SIMILARITY = 0.6
# Lines and paragraphs without one of these words are no licence notices and are not compared.
NOTICE = r"(?i)licen[sc]e|copyright|public domain|spdx"
# The tag that names a licence by its identifier.
TAG = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+])"
# A line without letters and digits ends a paragraph, also inside a comment.
BETWEEN_PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*(?=\n)"
# Files that speak for their folder and all folders below it.
LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([.\-_].*)?$"

# Short notices as projects write them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The paragraphs of standard file headers and licence texts that tell them from others.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
    "your option) any later version.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}


def notice_templates(spark: SparkSession) -> DataFrame:
    """The notices and headers above as templates: license, text."""
    return spark.createDataFrame([*NOTICES.items(), *HEADERS.items()], "license string, text string")


def _terms(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))
    return F.filter(words, lambda x: x != "")


def _weighted(texts: DataFrame, keys: list[str], idf: DataFrame, unknown: Column) -> DataFrame:
    """TF-IDF weights of unit length: keys, term, weight."""
    counts = texts.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").count()
    weights = counts.join(idf, "term", "left").withColumn("weight", F.col("count") * F.coalesce("idf", unknown))
    length = weights.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weights.join(length, keys).select(*keys, "term", (F.col("weight") / F.col("length")).alias("weight"))


def _notices(path: Column, text: Column) -> Column:
    """What a file is compared by: its lines, its paragraphs, and the whole text of a licence file."""
    text = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    whole = F.when(F.element_at(F.split(path, "/"), -1).rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(text, "\n"), F.split(text, BETWEEN_PARAGRAPHS), whole)
    return F.array_distinct(F.filter(parts, lambda x: x.rlike(NOTICE)))


def match_notices(files: DataFrame, templates: DataFrame) -> DataFrame:
    """The template most like a notice in each file: path, license, similarity.

    Every line and paragraph that mentions a licence is compared, and licence
    files also as a whole. A licence named by an SPDX tag counts as fully
    similar. Between equally similar templates the first in alphabetical order
    wins. Files without a notice as similar as LEAST_SIMILARITY are left out.
    """
    templates = templates.select("license", whole_text().alias("text")).where("license is not null").distinct()
    templates = templates.withColumn("template", F.sha2("text", 256))
    terms = templates.select("license", "template", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    seen = terms.groupBy("term").agg(F.count("*").alias("seen"))
    total = templates.count()
    idf = seen.select("term", (F.log((1 + F.lit(total)) / (1 + F.col("seen"))) + 1).alias("idf"))
    unknown = F.log(F.lit(1.0 + total)) + 1
    known = _weighted(templates, ["license", "template"], idf, unknown).withColumnRenamed("weight", "expected")

    marked = files.where(F.col("text").rlike(NOTICE))
    # Equal notices are compared once.
    notices = marked.select("path", F.explode(_notices(F.col("path"), F.col("text"))).alias("text"))
    notices = notices.withColumn("notice", F.sha2("text", 256))
    distinct = notices.groupBy("notice").agg(F.first("text").alias("text"))
    similar = (
        _weighted(distinct, ["notice"], idf, unknown)
        .join(known, "term")
        .groupBy("notice", "license", "template")
        .agg(F.sum(F.col("weight") * F.col("expected")).alias("similarity"))
        .where(F.col("similarity") >= LEAST_SIMILARITY)
    )
    rank = F.struct(-F.round("similarity", 9), "license")
    best = similar.groupBy("notice").agg(F.min_by(F.struct("license", "similarity"), rank).alias("best"))
    found = notices.select("path", "notice").join(best, "notice").select("path", "best.*")
    tagged = marked.select("path", F.regexp_extract("text", TAG, 1).alias("license"), F.lit(1.0).alias("similarity"))
    # A tag is exact, so it goes before any text that is merely alike.
    found = found.withColumn("tagged", F.lit(1)).union(tagged.where("license != ''").withColumn("tagged", F.lit(0)))
    rank = F.struct("tagged", -F.round("similarity", 9), "license")
    return found.groupBy("path").agg(F.min_by(F.struct("license", "similarity"), rank).alias("best")).select("path", "best.*")


def find_licenses(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """The licence of every file: path, license, similarity, declared_in.

    `files` has the columns path and text; `templates` license and text. A
    notice in the file itself counts first. Other files take the licence of the
    nearest folder above them that has a licence file with a recognised text,
    which `declared_in` names; of several in one folder, the first by name. The
    rest have a null licence.

    Null texts count as empty. Rows that repeat a path are one file with all
    their texts, and give one row; so do rows without a path, which have no
    licence.
    """
    templates = notice_templates(files.sparkSession) if templates is None else templates
    files = files.select(F.col("path").cast("string").alias("path"), whole_text().alias("text"))
    own = match_notices(files.where("path is not null"), templates)
    folder_of = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    declared = (
        own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
        .groupBy(folder_of(F.col("path")).alias("folder"))
        .agg(F.min(F.struct("path", "license", "similarity")).alias("declared"))
    )
    paths = files.select("path").distinct()
    parts = F.split(folder_of(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        paths.join(own, "path", "left_anti")
        .select("path", F.explode(F.array_distinct(above)).alias("folder"))
        .join(declared, "folder")
        .groupBy("path")
        .agg(F.max_by("declared", F.length("folder")).alias("declared"))
    )
    return (
        paths.join(own, "path", "left")
        .join(nearest, "path", "left")
        .select(
            "path",
            F.coalesce("license", "declared.license").alias("license"),
            F.coalesce("similarity", "declared.similarity").alias("similarity"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("declared.path")).alias("declared_in"),
        )
    )

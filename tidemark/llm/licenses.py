"""Finding the licence of every file of a source tree.

Licence notices are compared with known wordings by the cosine of their sparse TF-IDF vectors.  In
an ordinary file each line that could be a notice is compared; a licence file is compared whole.
Files without a notice of their own inherit the licence of the nearest directory above them that
has a licence file, found by joining paths.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.written import written

#: Wordings by SPDX identifier: short notices, file headers, and the telling part of whole licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
LEAST_COSINE = 0.6
#: A line without any of these is no notice.
CUE = r"(?i)licen[cs]e|copyright|spdx|permission is hereby|redistribution and use"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.\w+)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?=\s|$)"), lambda term: term != "")


def _parent(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def matched_notices(notices: DataFrame) -> DataFrame:
    """``notice``, ``license`` and ``cosine`` of the distinct texts in ``notices`` that match a wording.

    ``notices`` has ``notice`` and ``files``, how many files hold it.  Terms are weighted by how
    rare they are over all those files and the wordings themselves.
    """
    spark = notices.sparkSession
    wordings = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "wording int, license string, notice string")
    counted = lambda df, *keys: df.select(*keys, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("times"))
    held = written(counted(notices, "notice", "files"), "notice-terms")
    known = counted(wordings, "wording", "license")
    spread = (
        held.select("term", "files").union(known.select("term", F.lit(1).cast("long")))
        .groupBy("term").agg(F.sum("files").alias("files"))
    )
    total = notices.agg((F.coalesce(F.sum("files"), F.lit(0)) + len(TEMPLATES)).alias("total")).scalar()
    weights = spread.select("term", F.log1p(total / F.col("files")).alias("rarity"))

    def vectors(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        weighted = df.join(weights, "term").withColumn("weight", F.col("times") * F.col("rarity"))
        return weighted, weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))

    texts, text_norms = vectors(held, "notice")
    models, model_norms = vectors(known, "wording")
    models = models.join(model_norms, "wording").select("term", "license", "wording", (F.col("weight") / F.col("norm")).alias("unit"))
    products = (
        texts.join(F.broadcast(models), "term")  # as many rows as the wordings have terms
        .groupBy("notice", "license", "wording").agg(F.sum(F.col("weight") * F.col("unit")).alias("product"))
        .join(text_norms, "notice").withColumn("cosine", F.col("product") / F.col("norm"))
    )
    best = F.max_by("license", F.struct("cosine", "license")).alias("license")
    return products.where(F.col("cosine") >= LEAST_COSINE).groupBy("notice").agg(best, F.max("cosine").alias("cosine"))


def file_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``source`` of every row of ``files`` (``path``, ``text``).

    ``source`` is the path that states the licence: the file's own, or that of the licence file
    inherited from; where there is none, all three are null.  Of several notices in a file the
    closest match counts, of equally close ones the last by name.  A null path has no directory
    above it, a null text no notice; repeated rows stay, and rows that share a path keep to their own text.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(CUE))
    parts = F.when(F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)), F.array(text)).otherwise(F.array_distinct(lines))
    version = F.xxhash64(text).alias("version")
    found = written(files.select("path", version, F.explode(parts).alias("notice")), "notices")
    matched = written(matched_notices(found.groupBy("notice").agg(F.count("*").alias("files"))), "matched-notices")
    own = found.join(matched, "notice").groupBy("path", "version").agg(
        F.max_by("license", F.struct("cosine", "license")).alias("license"), F.max("cosine").alias("cosine")
    )
    own = written(own, "stated-licences")

    stated = own.where(name.rlike(LICENCE_FILE)).groupBy(_parent(F.col("path")).alias("above")).agg(
        F.max(F.struct("cosine", "license", "path")).alias("given")
    )
    folders = files.select(_parent(F.col("path")).alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda depth: F.array_join(F.slice(steps, F.lit(1), depth), "/"))
    nearest = (
        folders.select("folder", F.posexplode(F.array_distinct(above)).alias("depth", "above")).join(stated, "above")
        .groupBy("folder").agg(F.max_by("given", "depth").alias("given"))
    )
    # Written, so that the join below shuffles both sides and can split a folder with very many files.
    nearest = written(nearest, "inherited-licences")
    own = own.withColumnsRenamed({"path": "own_path", "version": "own_version"})
    same_file = F.col("path").eqNullSafe(F.col("own_path")) & (F.col("version") == F.col("own_version"))
    return (
        files.select("path", version, _parent(F.col("path")).alias("folder"))
        .join(own, same_file, "left").join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("license", "given.license").alias("license"),
            F.coalesce("cosine", "given.cosine").alias("cosine"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("source"),
        )
    )

"""Licences of files, from their own notices or from the nearest directory above.

Lines that could be a licence notice are compared with short templates by the
cosine of sparse TF-IDF vectors; word frequencies are counted over the notices
of all files. A licence file (``LICENSE``, ``COPYING``) also speaks for its
directory, and a file without a notice of its own takes the licence of its
nearest ancestor directory that has one, found by joins on paths.

Everything is built from DataFrame functions. Each distinct notice is compared
once, however many files repeat it, and directories are resolved before their
files are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved

LEAST_SIMILARITY = 0.6

# Usual notices by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See LICENSE file in the project root."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD license."),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD license."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("EPL-2.0", "Made available under the terms of the Eclipse Public License 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("Proprietary", "Copyright. All rights reserved."),
)

_NOTICE = r"(?i)\blicen[cs]e|\bcopyright\b|all rights reserved|public domain|creative commons|\bCC0\b"
_LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)[^/]*$"


def _terms(line: Column) -> Column:
    """Distinct lower-case words; dots and hyphens inside a word stay, as in ``by-nc`` and ``2.0``."""
    words = F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]+(?:[.\-+][\p{L}\p{N}]+)*"), F.lit(0))
    return F.array_distinct(words)


def _templates(spark: SparkSession) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).alias("licence"), F.lit(t).alias("template")) for k, t in TEMPLATES])
    return spark.range(1).select(F.explode(rows).alias("t")).select("t.*")


def match_notices(notices: DataFrame) -> DataFrame:
    """``line``, ``licence`` and ``similarity`` of the distinct lines that match a template.

    ``notices`` has ``line`` and ``n``, the number of its occurrences. Equal
    similarities are settled by the licence's name.
    """
    spark = notices.sparkSession
    weights = notices.select(F.explode(_terms(F.col("line"))).alias("term"), "n").groupBy("term").agg(
        F.sum("n").alias("lines")
    )
    total = notices.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    templates = _templates(spark).select("licence", "template", F.explode(_terms(F.col("template"))).alias("term"))
    # The templates are a fixed list and the total is one row.
    idf = F.log((F.col("total") + 1) / (F.coalesce("lines", F.lit(0)) + 1)) + 1
    weighted = (
        templates.join(weights, "term", "left")
        .join(F.broadcast(total))
        .select("licence", "template", "term", idf.alias("idf"))
    )
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("template_norm"))
    vectors = saved(weighted.join(norms, "template"), "licence-templates")

    lines = notices.select("line", F.explode(_terms(F.col("line"))).alias("term"))
    own = (
        lines.join(weights, "term")
        .join(F.broadcast(total))
        .groupBy("line")
        .agg(F.sqrt(F.sum(idf * idf)).alias("norm"))
    )
    shared = (
        lines.join(F.broadcast(vectors), "term")
        .groupBy("line", "licence", "template")
        .agg(F.sum(F.col("idf") * F.col("idf")).alias("dot"), F.first("template_norm").alias("template_norm"))
    )
    cosine = F.col("dot") / (F.col("norm") * F.col("template_norm"))
    best = shared.join(own, "line").groupBy("line").agg(
        F.max(F.struct(F.round(cosine, 6).alias("similarity"), "licence")).alias("best")
    )
    return best.where(F.col("best.similarity") >= LEAST_SIMILARITY).select(
        "line", "best.licence", "best.similarity"
    )


def _directories(path: Column) -> Column:
    """A file's ancestor directories with their depth, the root being empty."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("directory")),
    )


def scan_licences(files: DataFrame) -> DataFrame:
    """Licence of every file of ``files``, which has ``path`` and ``text``.

    Returns ``path``; ``own_licence`` and its ``similarity``, null without a
    matching notice; ``licence``, the file's own or else the inherited one; and
    ``inherited_from``, the directory that it comes from. Rows that repeat a
    path are one file. Rows with a null path are left out; a null or empty text
    has no notice. Of several notices the most similar one counts.
    """
    named = files.where("path is not null")
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), r"\R"), lambda x: x.rlike(_NOTICE)
    )
    noted = saved(named.select("path", F.explode(lines).alias("line")).distinct(), "licence-notices")
    known = saved(match_notices(noted.groupBy("line").agg(F.count(F.lit(1)).alias("n"))), "licence-lines")
    own = saved(
        noted.join(known, "line")
        .groupBy("path")
        .agg(F.max(F.struct("similarity", "licence")).alias("own")),
        "file-licences",
    )

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    speaking = (
        own.where(F.col("path").rlike(_LICENCE_FILE))
        .groupBy(folder.alias("directory"))
        .agg(F.max("own").alias("top"))
        .select("directory", F.col("top.licence").alias("inherited"))
    )
    paths = named.select("path", folder.alias("folder")).distinct()
    above = (
        paths.select("folder").distinct()
        .select("folder", F.explode(_directories(F.concat("folder", F.lit("/")))).alias("d"))
        .select("folder", "d.*")
        .join(speaking, "directory")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "directory", "inherited")).alias("nearest"))
    )
    joined = paths.join(own, "path", "left").join(saved(above, "directory-licences"), "folder", "left")
    own_licence = F.col("own.licence")
    return joined.select(
        "path",
        own_licence.alias("own_licence"),
        F.col("own.similarity").alias("similarity"),
        F.coalesce(own_licence, F.col("nearest.inherited")).alias("licence"),
        F.when(own_licence.isNull(), F.col("nearest.directory")).alias("inherited_from"),
    )

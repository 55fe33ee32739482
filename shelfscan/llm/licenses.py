"""Licences of files: from their own licence statements, or from the nearest directory that has a licence file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.steps import saved

#: Usual wordings of licence statements.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms is permitted under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_NO_WARRANTY = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of "
                "the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"), "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"), "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"), "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
#: Usual headers of source files, and titles.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
                   'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
                   "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Apache License Version 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"), ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"), ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("ISC", "ISC License"), ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((key, (_GNU + more).format(name=name, version=version)) for key, (name, version, _) in _GNU_LICENSES.items() for more in ("", _NO_WARRANTY)),
    *((key, f"GNU {name} Version {version}{day}") for key, (name, version, date) in _GNU_LICENSES.items() for day in ("", f", {date}")),
]
#: Titles without a version, which allow any.  They count only where nothing in the file names one.
UNVERSIONED = {"AGPL-1.0-or-later": "GNU Affero General Public License", "GPL-1.0-or-later": "GNU General Public License",
               "LGPL-2.0-or-later": "GNU Lesser General Public License"}
#: Least cosine between a piece of a file and a wording or header, and between it and a full licence text.
#: Any two long texts share their common words, so full texts need more.
LIKENESS, FULL_LIKENESS = 0.7, 0.83
#: Licence of licence files that are like no template.
UNKNOWN = "unknown"
_STATEMENT = r"(?i)licen[sc]e|copyright"
_LICENSE_FILE = "^(LICEN[CS]E|COPYING)"
_COMMENTS = r"(?m)(?:^[ \t]*(?:#|//|--|;|%|\*|dnl\b|rem\b)[^\n]*(?:\n|\z))++|(?s:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\")"
_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?: +(?:AND|OR|WITH) +\(*[\w.+:-]+\)*)*)"


def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of common licences."""
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda term: term != "")


def template_weights(spark: SparkSession, templates: list[tuple[str, str, float]]) -> DataFrame:
    """TF-IDF weights of the terms of each template (licence, text, least likeness), scaled to length 1; and each term's ``idf``."""
    rows = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, license string, text string, least double")
    keys = ["template", "license", "least"]
    terms = rows.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = terms.groupBy("term").agg((F.lit(1.0) + F.log(F.lit(float(len(templates))) / F.count(F.lit(1)))).alias("idf"))
    weighted = terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, "template").select(*keys, "term", "idf", (F.col("weight") / F.col("norm")).alias("weight"))


def _pieces() -> Column:
    """What is compared of a file: lines, paragraphs and comment blocks that speak of a licence, and a licence file as a whole."""
    text = F.regexp_replace("text", r"\r\n?", "\n")
    parts = F.concat(F.split(text, r"\n+"), F.split(text, r"\n[^\p{L}\p{N}]*\n"), F.regexp_extract_all(text, F.lit(_COMMENTS), F.lit(0)))
    spoken = F.when(F.col("text").rlike(_STATEMENT), F.filter(parts, lambda part: part.rlike(_STATEMENT))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.when(_is_license_file(), F.concat(spoken, F.array(text))).otherwise(spoken))


def _is_license_file() -> Column:
    return F.regexp_extract("path", "[^/]*$", 0).rlike(_LICENSE_FILE)


def own_licenses(files: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """The best matching licence of the statements in each file: ``path``, ``license``, ``likeness``."""
    known = [(*t, LIKENESS) for t in (templates or TEMPLATES).items()]
    if not templates:
        known += [(*t, LIKENESS) for t in [*HEADERS, *UNVERSIONED.items()]] + [(*t, FULL_LIKENESS) for t in full_texts()]
    weights = saved(template_weights(files.sparkSession, known))
    unknown = 1.0 + F.log(F.lit(float(len(known))))  # a term of no template counts as the rarest kind
    files = files.where("text is not null")
    pieces = saved(files.where(F.col("text").rlike(_STATEMENT) | _is_license_file()).select(
        "path", F.explode(_pieces()).alias("piece")).withColumn("key", F.sha2("piece", 256)))
    # Equal pieces are compared once, however many files have them.
    terms = pieces.groupBy("key").agg(F.first("piece").alias("piece")).select("key", F.explode(_terms(F.col("piece"))).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = weights.select("term", "idf").distinct()
    own = terms.join(F.broadcast(idf), "term", "left").withColumn("own", F.col("tf") * F.coalesce("idf", unknown)).drop("idf")
    vectors = own.groupBy("key").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    likeness = own.join(F.broadcast(weights), "term").groupBy("key", "template", "license", "least").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    alike = likeness.join(vectors, "key").withColumn("likeness", F.col("dot") / F.col("norm")).where("likeness >= least")
    best = alike.groupBy("key").agg(F.max_by(
        F.struct((~F.col("license").isin(*UNVERSIONED)).alias("versioned"), "likeness", "license"), F.struct("likeness", "license")).alias("best"))
    tags = files.select("path", F.explode(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1))).alias("tag")).select(
        "path", F.struct(F.lit(True).alias("versioned"), F.lit(2.0).alias("likeness"), F.col("tag").alias("license")).alias("best"))
    found = pieces.select("path", "key").join(best, "key").select("path", "best").union(tags).groupBy("path").agg(F.max("best").alias("best"))
    return found.select("path", "best.license", F.least("best.likeness", F.lit(1.0)).alias("likeness"))


def file_licenses(files: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per file: ``path``, ``license``, ``likeness`` and ``found_in``, the path or directory that it comes from.

    An SPDX tag names the licence.  Otherwise lines, paragraphs and comment blocks that
    speak of a licence, and licence files (LICENSE, LICENCE or COPYING, with any ending)
    as wholes, are compared with usual wordings, headers and full texts, or with the
    given ``templates`` only, by the cosine of their TF-IDF vectors.  A licence file like
    none of them is ``unknown``.

    A file without a statement has the licence of the nearest directory above it with a
    licence file; of several there, the commonest that is known.  Files without either,
    and with a null path, have nulls.  Rows that repeat a path count as one file.  Other
    columns are ignored.
    """
    files = files.select("path", "text")
    named = files.where("path is not null")
    own = saved(own_licenses(named, templates))  # it is needed five times below
    unread = named.where(_is_license_file()).select("path").distinct().join(own, "path", "left_anti")
    own = own.union(unread.select("path", F.lit(UNKNOWN), F.lit(None).cast("double")))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = own.where(_is_license_file()).groupBy(folder.alias("above"), "license").count().groupBy("above").agg(
        F.max(F.struct(F.col("license") != UNKNOWN, "count", "license")).getField("license").alias("inherited"))
    # Directories look upwards, not files: there are fewer, and none is hot.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above").groupBy("folder").agg(
        F.max_by(F.struct("above", "inherited"), F.length("above")).alias("nearest"))
    found = files.select("path", folder.alias("folder")).distinct().join(own, "path", "left").join(nearest, "folder", "left")
    return found.select(
        "path", F.coalesce("license", "nearest.inherited").alias("license"), "likeness",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("found_in"))

"""Find the licence of every file: its own, or that of the nearest folder above it.

Files are compared with full licence texts, with the headers that licences ask for in source
files, and with short statements that name a licence. Shared phrases show where in a file such
a template would lie; the passage of the template's length there is compared with it by the
cosine of their TF-IDF vectors, so line breaks and comment marks play no part. How rare a word
is is counted over all files.

A file named like a licence applies to its folder and all folders below it, up to the next such
file, also if its licence is not known: those folders then inherit nothing. Files without a
licence of their own inherit it through a join on their folders' paths.

Defined results for odd input: null and empty texts have no licence of their own; a null
path inherits nothing; if a folder has several licence files, the best match counts, then
the first name; repeated paths are judged alike; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import pathlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package, written

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}"
        "General Public License as published by the Free Software Foundation, either version {1} of the License, or "
        "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU {0}General Public License for more details.")
# Headers for source files, by SPDX identifier, as the licences word them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
     "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
     "either express or implied. See the License for the specific language governing permissions and limitations "
     "under the License."),
    ("GPL-2.0", _GNU.format("", "2")), ("GPL-3.0", _GNU.format("", "3")),
    ("LGPL-2.1", _GNU.format("Lesser ", "2.1")), ("LGPL-3.0", _GNU.format("Lesser ", "3")),
    ("AGPL-3.0", _GNU.format("Affero ", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
     "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Names by which a short statement refers to a licence.
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"), ("MIT", "MIT License"), ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("CC0-1.0", "CC0 1.0"),
    ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    *((f"CC-{k}-4.0", f"CC {k} 4.0") for k in _CC),
    *((f"CC-{k}-4.0", f"Creative Commons {v} 4.0 International License") for k, v in _CC.items()),
)
TEXTS = pathlib.Path(__file__).parent / "licence_texts"
MIN_COSINE = 0.75
# Least share of a template's phrases that a file must hold to be compared with it.
MIN_PHRASES = 0.1
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_WORD = re.compile(WORD)
# Every template holds one of these.
_HINTS = ("licens", "permission", "permitted", "under")


def terms(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def templates() -> list[tuple[str, list[str], frozenset[str]]]:
    """(licence, words, words that a passage must hold) of all texts, headers and statements."""
    found = [(p.stem, terms(p.read_text()), frozenset()) for p in sorted(TEXTS.glob("*.txt"))]
    found += [(name, terms(text), frozenset()) for name, text in TEMPLATES]
    for name, title in NAMES:
        telling = frozenset(terms(title)) - {"license", "version", "international"}
        found += [(name, terms(f"{start} {title}"), telling) for start in ("under the", "licensed under")]
    for name in dict.fromkeys(name for name, *_ in found):
        for end in ("", "-only", "-or-later") if "GPL" in name else ("",):
            words = terms(f"SPDX-License-Identifier: {name}{end}")
            found.append((name, words, frozenset(words)))
    return found


def _phrases(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(min(3, len(words)))))


def _passages(known: list[tuple[str, list[str], frozenset[str]]]):
    """The passages of each file that may be a template: (path, mark, passages).

    Files with the same passages have the same mark.
    """
    places = defaultdict(list)
    for i, (_, words, _) in enumerate(known):
        for at, phrase in enumerate(_phrases(words)):
            places[phrase].append((i, at))

    def passages(text: str) -> list[dict]:
        text = text.lower()
        if not any(hint in text for hint in _HINTS):
            return []
        words, starts = _WORD.findall(text), defaultdict(Counter)
        for size in (2, 3):
            for at, phrase in enumerate(zip(*(words[i:] for i in range(size)))):
                for i, offset in places.get(phrase, ()):
                    starts[i][at - offset] += 1
        found = []
        for i, votes in sorted(starts.items()):
            _, template, telling = known[i]
            if votes.total() < MIN_PHRASES * len(template):
                continue
            most = max(votes.values())
            for start in sorted(s for s, n in votes.items() if n == most):
                passage = words[max(start, 0):start + len(template)]
                if telling.issubset(passage):
                    found.append({"template": i, "words": " ".join(passage)})
                    break
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("template", pa.int32()), ("words", pa.string())]))
        for batch in batches:
            found = [passages(v.as_py()) if v.is_valid else [] for v in batch.column(1)]
            marks = [hashlib.md5(repr(f).encode()).hexdigest() if f else None for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.string()), pa.array(found, kind)], ["path", "mark", "passages"])
    return find


def _recognised(spark: SparkSession, files: DataFrame, found: DataFrame, known: list) -> DataFrame:
    """(mark, own, cosine): the template that lies closest to one of the mark's passages."""
    words = written(spark, found.where("mark IS NOT NULL").select("mark", "passages").distinct()
                    .select("mark", F.inline("passages"))
                    .select("mark", "template", F.explode(F.split("words", " ")).alias("word"))
                    .groupBy("mark", "template", "word").agg(F.count("*").alias("n")))
    wanted = spark.createDataFrame(
        [(i, w, n) for i, (_, text, _) in enumerate(known) for w, n in Counter(text).items()],
        "template int, word string, n long")
    names = spark.createDataFrame([(i, name, len(text)) for i, (name, text, _) in enumerate(known)],
                                  "template int, name string, length int")
    counts = (files.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word")).groupBy("word").agg(F.count("*").alias("files")))
    rarity = F.log((1 + F.lit(found.count())) / (1 + F.coalesce("files", F.lit(0)))) + 1
    weights = written(spark, words.select("word").union(wanted.select("word")).distinct()
                      .join(counts, "word", "left").select("word", rarity.alias("weight")))
    vectors = written(spark, wanted.join(weights, "word").select(
        "template", "word", (F.col("n") * F.col("weight")).alias("y")))
    sizes = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("y") ** 2)).alias("size")).join(names, "template")
    x = F.col("n") * F.col("weight")
    close = (words.join(weights, "word").join(vectors, ["template", "word"], "left").groupBy("mark", "template")
             .agg(F.sum(x * F.col("y")).alias("shared"), F.sqrt(F.sum(x ** 2)).alias("norm")).join(sizes, "template")
             .withColumn("cosine", F.col("shared") / (F.col("norm") * F.col("size"))).where(F.col("cosine") >= MIN_COSINE))
    # Among equally close templates a whole text says more than a statement within it.
    best = F.max(F.struct(F.round("cosine", 2), "length", "cosine", "name"))
    return written(spark, close.groupBy("mark").agg(best.alias("best")).select(
        "mark", F.col("best.name").alias("own"), "best.cosine"))


def scan_licenses(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(path, license, cosine, inherited_from) of every file of ``files`` (path, text)."""
    ship_package(spark)
    known = templates()
    found = written(spark, files.select("path", "text").mapInArrow(
        _passages(known), "path string, mark string, passages array<struct<template int, words string>>"))
    own = (found.select("path", "mark").join(_recognised(spark, files, found, known), "mark", "left")
           .select("path", "own", F.coalesce("cosine", F.lit(0.0)).alias("cosine")))
    folder, name = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1), F.regexp_extract("path", r"(?s)([^/]*)$", 1)
    placed = own.withColumn("folder", folder)
    licensed = (placed.where(name.rlike(LICENCE_FILE)).groupBy("folder")
                .agg(F.min_by("own", F.struct(-F.col("cosine"), "path")).alias("passed_on"))
                .withColumnRenamed("folder", "above"))
    # Folders are few beside files: look up the nearest licence once for each folder.
    parts = F.split("folder", "/")
    above = (placed.where("path IS NOT NULL").select("folder").distinct()
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
             .withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")))
    nearest = (above.join(licensed, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "above", "passed_on")).alias("near")))
    return placed.join(nearest, "folder", "left").select(
        "path", F.coalesce("own", "near.passed_on").alias("license"), "cosine",
        F.when(F.col("own").isNull() & F.col("near.passed_on").isNotNull(), F.col("near.above")).alias("inherited_from"))

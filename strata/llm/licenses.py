"""Find the licence of every file from its notices, or from the licence file of a directory above it.

Whole licence files and whole comment headers are compared with full licence
texts and standard headers, and single lines that speak of a licence with
known notices, by the cosine of their TF-IDF vectors. A whole text that fits
counts before any line of it. Files without a notice of their own take the
licence of the nearest directory above them that has a licence file. All
steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored, with_row_key

#: Full licence texts, in files named by SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by the "
        "Free Software Foundation; either version {1} of the License, or (at your option) any later version. This program is distributed "
        "in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS "
        "FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.")
#: Standard headers of several lines.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
                  "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
                  'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
                  "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
                  "limitations under the License.",
    "GPL-2.0": _GNU.format("General Public License", "2"),
    "GPL-3.0": _GNU.format("General Public License", "3"),
    "LGPL-2.1": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
               "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}

#: Notices by SPDX identifier, as they are usually put in file headers.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Licensed under CC BY-NC 4.0"],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2",
                "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This program is licensed under the GNU General Public License, version 3",
                "SPDX-License-Identifier: GPL-3.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
}
#: A line of which a part matches this is compared with the notices.
MARKS = r"(?i)licen[cs]e|redistribution and use"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
MIN_COSINE = 0.6
#: The same for whole texts, which share many ordinary words.
MIN_TEXT_COSINE = 0.85
#: Lines that may stand in a comment at the top of a file.
COMMENT = r"^\s*(#|//|/\*|\*|--|;|%|\.\.|$)"


def _words(column: str):
    return F.explode(F.regexp_extract_all(F.lower(column), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0)))


def _attribution_texts() -> dict[str, str]:
    """Texts to compare with two Creative Commons licences: that of the ShareAlike licence without or with other conditions."""
    shared = (TEXTS / "CC-BY-SA-4.0.txt").read_text().replace("Attribution-ShareAlike", "Attribution")
    plain = "\n\n".join(x for x in re.split(r"\n\s*\n", shared) if "ShareAlike" not in x and "BY-SA" not in x)
    limited = plain.replace("Attribution 4.0", "Attribution-NonCommercial 4.0") + (
        "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. "
        + "Share the Licensed Material for NonCommercial purposes only. " * 4)
    return {"CC-BY-4.0": plain, "CC-BY-NC-4.0": limited}


def full_texts() -> list[tuple[str, str]]:
    """Licence and text of all full licence texts, then of all standard headers."""
    return [*[(p.stem, p.read_text()) for p in sorted(TEXTS.glob("*.txt"))], *_attribution_texts().items(), *HEADERS.items()]


def match_texts(texts: DataFrame, known: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """The licence of each distinct ``line`` that is like a ``known`` text, as ``id`` (its digest), ``license`` and ``cosine``.

    Rare words weigh more; how rare a word is comes from all distinct lines
    and the known texts. Equal cosines are decided by the licence's name.
    """
    known = texts.sparkSession.createDataFrame(known, "license string, line string")
    texts = stored(texts.select("line").distinct().withColumn("license", F.lit(None).cast("string")).unionByName(known)
                   .select("license", F.sha2("line", 256).alias("id"), "line"), "notices")
    counts = texts.select("license", "id", _words("line").alias("word")).groupBy("license", "id", "word").agg(F.count("*").alias("n"))
    rarity = counts.groupBy("word").agg(F.count("*").alias("found"))
    weighed = stored(counts.join(rarity, "word").select(
        "license", "id", "word", (F.col("n") * (1 + F.log((1 + F.lit(texts.count())) / (1 + F.col("found"))))).alias("weight")), "weights")
    norms = weighed.groupBy("license", "id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    own = weighed.where("license is null").drop("license")
    # the known texts are a fixed list
    notice = F.broadcast(weighed.where("license is not null").join(norms, ["license", "id"]).select(
        "license", F.col("id").alias("notice"), "word", (F.col("weight") / F.col("norm")).alias("share")))
    shared = own.join(notice, "word").groupBy("id", "license", "notice").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    cosine = shared.join(norms.where("license is null").select("id", "norm"), "id").withColumn("cosine", F.col("product") / F.col("norm"))
    best = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license")).alias("best")
    return (cosine.where(F.col("cosine") >= min_cosine).groupBy("id").agg(best)
            .select("id", "best.license", (-F.col("best.order")).alias("cosine")))


def _header(text: str):
    """The comment at the top of a file; null if there is none."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(COMMENT)), True)
    leading = F.array_join(F.when(code > 0, F.slice(lines, F.lit(1), (code - 1).cast("int"))).otherwise(lines), "\n")
    start = F.ltrim(text)
    return F.nullif(F.when(start.startswith("/*"), F.substring_index(text, "*/", 1))
                    .when(start.startswith("<!--"), F.substring_index(text, "-->", 1)).otherwise(leading), F.lit(""))


def file_licenses(files: DataFrame, path: str = "path", text: str = "text", key: str | None = None,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of each row of ``files``.

    Returns the column ``key`` if one is named, ``path``, ``license``, ``cosine`` and ``origin``: ``notice`` if
    the whole licence file or header is like a known text, or else a line like
    a known notice (the most similar one counts),
    ``directory`` if the licence is that of the nearest directory on the
    path with a licence file, else null. Whole texts are searched. A null
    text has no notice and a null path no directory; rows with an equal path
    are files of their own, each with its own notice. Other columns are ignored.
    """
    keys = [F.col(key).alias("key")] if key else []
    rows = with_row_key(files.select(*keys, F.col(path).alias("path"), F.col(text).alias("text")), "row")
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    marked = rows.where(F.col("text").rlike(MARKS))
    lines = marked.select("row", "path", F.lit(1).alias("part"), F.explode(F.filter(F.split("text", "\n"), lambda x: x.rlike(MARKS))).alias("line"))
    whole = marked.select("row", "path", F.lit(0).alias("part"), F.when(name.rlike(LICENCE_FILE), F.col("text")).otherwise(_header("text")).alias("line"))
    found = stored(lines.union(whole.where("line is not null")).withColumn("line", F.btrim("line")), "marked")
    matches = (match_texts(found.where("part = 1"), [(k, t) for k, texts in NOTICES.items() for t in texts], min_cosine).withColumn("part", F.lit(1))
               .union(match_texts(found.where("part = 0"), full_texts(), MIN_TEXT_COSINE).withColumn("part", F.lit(0))))
    best = F.min(F.struct("part", (-F.col("cosine")).alias("order"), "license")).alias("best")
    noticed = stored(found.select("row", "path", "part", F.sha2("line", 256).alias("id")).join(stored(matches, "matches"), ["id", "part"])
                     .groupBy("row").agg(F.first("path").alias("path"), best), "noticed")
    owners = (noticed.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.min("best")["license"].alias("license")))
    noticed = noticed.select("row", "best.license", (-F.col("best.order")).alias("cosine"))
    folders = rows.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    nearest = (folders.select("folder", F.posexplode(above).alias("depth", "above")).join(stored(owners, "owners"), "above")
               .groupBy("folder").agg(F.max_by("license", "depth").alias("inherited")))
    return (rows.select("row", *(["key"] if key else []), "path", folder.alias("folder"))
            .join(noticed, "row", "left").join(stored(nearest, "folders"), "folder", "left")
            .select(*([F.col("key").alias(key)] if key else []), "path", F.coalesce("license", "inherited").alias("license"), "cosine",
                    F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("origin")))

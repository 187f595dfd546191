"""Find the licence of every file in a tree: notices in its text, or its directory's.

Lines of a text are compared with licence templates by the cosine of sparse TF-IDF
vectors; document frequencies are counted over all files.  A file without a notice
takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Usual one-line notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
_TERM = re.compile(r"[a-z0-9]+(?:[.\-][a-z0-9]+)*")


def terms_of(line: str) -> Counter:
    return Counter(_TERM.findall(line.lower()))


def document_frequencies(texts: DataFrame, templates: dict[str, str]) -> tuple[int, dict[str, int]]:
    """Number of texts, and of those that hold each term of the templates."""
    known = sorted(set().union(*map(terms_of, templates.values())))
    terms = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^a-z0-9.\-]+")
    # A term can end a sentence: count it without the mark too.
    bare = F.transform(terms, lambda t: F.rtrim(t, F.lit(".-")))
    found = texts.select(F.array_intersect(bare, F.array(*map(F.lit, known))).alias("terms"))
    row = found.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.array_contains("terms", t)).alias(f"t{i}") for i, t in enumerate(known)]).head()
    return row["n"], {t: row[f"t{i}"] for i, t in enumerate(known)}


def notice_finder(n: int, frequency: dict[str, int], templates: dict[str, str], least: float):
    """Column function from a text to its best notice (licence, score), null if none reaches ``least``."""
    idf = {t: math.log((n + 1) / (f + 1)) + 1 for t, f in frequency.items()}
    rare = math.log(n + 1) + 1  # of terms that no template has

    def vector(line: str) -> dict[str, float]:
        return {t: c * idf.get(t, rare) for t, c in terms_of(line).items()}

    def length(v: dict[str, float]) -> float:
        return math.sqrt(sum(x * x for x in v.values()))

    known = {name: vector(text) for name, text in templates.items()}
    # Without its heaviest terms no line reaches the threshold: they tell which lines to read.
    heavy = set()
    for v in known.values():
        left, whole = length(v) ** 2, length(v) ** 2
        for term in sorted(v, key=lambda t: (-v[t], t)):
            if left < least ** 2 * whole:
                break
            heavy.add(term)
            left -= v[term] ** 2
    trigger = re.compile("|".join(map(re.escape, sorted(heavy, key=lambda t: (-len(t), t)))))

    def best(text: str | None) -> tuple[str | None, float | None]:
        found: tuple[float, str] = (0.0, "")
        text = (text or "").lower()
        at = 0
        while hit := trigger.search(text, at):
            start, end = text.rfind("\n", 0, hit.start()) + 1, text.find("\n", hit.end())
            end = len(text) if end < 0 else end
            line = vector(text[start:end])
            for name, v in known.items():
                if dot := sum(x * line.get(t, 0) for t, x in v.items()):
                    found = max(found, (dot / length(v) / length(line), name))
            at = end + 1
        return (found[1], found[0]) if found[0] >= least else (None, None)

    @F.pandas_udf("licence string, score double")
    def notice(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in texts], columns=["licence", "score"])

    return notice


def scan_licences(files: DataFrame, templates: dict[str, str] | None = None,
                  least: float = 0.7) -> DataFrame:
    """``path, licence, score, origin, licence_file`` and ``doc_id`` of every file.

    ``files`` needs ``doc_id``, ``path`` and ``text``.  ``origin`` is ``notice`` for a
    file's own notice, ``directory`` for one taken from ``licence_file``, else null, as
    are null paths' directories.  Of several licence files in a directory the first by
    path counts.  Null and empty texts have no notice.
    """
    templates = templates or TEMPLATES
    n, frequency = document_frequencies(files, templates)
    notice = notice_finder(n, frequency, templates, least)
    read = files.select("doc_id", "path", notice(F.col("text").cast("string")).alias("own")) \
        .select("doc_id", "path", "own.licence", "own.score").checkpoint()
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    read = read.withColumn("folder", folder)
    first = Window.partitionBy("folder").orderBy("path", "licence")
    given = read.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE)) \
        .withColumn("place", F.row_number().over(first)).where("place = 1") \
        .select(F.col("folder").alias("above"), F.col("licence").alias("given"), F.col("path").alias("licence_file"))
    # Every folder once, with all folders above it; the longest that has a licence file is nearest.
    folders = read.where("folder IS NOT NULL").select("folder").distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))).alias("above")).distinct()
    nearest = above.join(given, "above").groupBy("folder").agg(
        F.max_by(F.struct("given", "licence_file"), F.length("above")).alias("near"))
    out = read.join(nearest, "folder", "left")
    own = F.col("licence").isNotNull()
    return out.select(
        "doc_id", "path", F.coalesce("licence", "near.given").alias("licence"), "score",
        F.when(own, "notice").when(F.col("near").isNotNull(), "directory").alias("origin"),
        F.when(~own, F.col("near.licence_file")).alias("licence_file"))

"""Licence scans by canonical digest: whole texts looked up among known licence texts.

Two copies of a licence differ in case, punctuation, line breaks, the copyright line and a few
spellings.  Normalising these away and hashing what is left makes equal licences equal digests, so a
scan is a hash join with the digests of the known texts in ``licence_texts/``.  Licences are
often stated in a single line of a longer text; each line is looked up in the same way.

All of it runs as built-in functions and joins.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "licence_texts"
#: Spellings that count as the same, the second taken for the first.
SPELLINGS = (("licence", "license"), ("organisation", "organization"), ("whilst", "while"), ("non infringement", "noninfringement"), ("https ", "http "))
#: What follows the word copyright in the running text of licences, where a line may begin with it.
NO_HOLDER = (
    r"(and|are|also|disclaimer|doctrines|holder|if|interest|law|licen[cs]e|like|line|notice|of|on|or|owner|ownership|patent|permission"
    r"|resulting|statement|those|treaty|the( software| library|$))s?\b"
)
#: A line that names a holder or reserves all rights; a line of running text that happens to begin with the word stays.
COPYRIGHT_LINE = (
    rf"(?m)^[^a-z0-9\n(©]*((copyright +(\(c\)|©|<|\d{{4}}|(?!{NO_HOLDER})\p{{L}})|\(c\)|©)[^\n]*|all rights reserved[^\p{{L}}\p{{N}}\n]*)$"
)
#: Where the terms end in texts that go on with advice on how to apply them.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Names that notices use, besides the identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Apache-2.0": [
        "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", 'Apache License, Version 2.0 (the "License")',
        'Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    ],
    "Artistic-1.0-Perl": [],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
} | {
    f"{short}-{version}": [f"GNU {name} License{v}{version.removesuffix('.0')}{end}" for v in (", version ", " v") for end in ("", " or later", ", or (at your option) any later version")]
    + [f"{short}v{version.removesuffix('.0')}", f"{short}-{version}-only", f"{short}-{version}-or-later"]
    for short, name, versions in (("GPL", "General Public", "1.0 2.0 3.0"), ("LGPL", "Lesser General Public", "2.1 3.0"), ("LGPL", "Library General Public", "2.0"))
    for version in versions.split()
}
SUBJECTS = ("", "This project is ", "This work is ", "This software is ", "This program is ", "This file is ")
VERBS = ("Licensed under ", "Released under ", "Distributed under ")


def canonical(text: Column) -> Column:
    """``text`` in lower case without copyright lines, with letters and digits only.

    One blank is left between words and one line break between lines with words.
    """
    bare = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    lines = F.regexp_replace(F.regexp_replace(bare, r"[^\p{L}\p{N}\n]+", " "), r" *\n[ \n]*", "\n")
    return reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), SPELLINGS, F.trim(lines, F.lit(" \n")))


def digest(words: Column) -> Column:
    """Digest of a canonical text, wherever its lines break."""
    return F.sha2(F.translate(words, "\n", " "), 256)


def notices() -> list[tuple[str, str]]:
    """licence and text of the usual one-line notices."""
    openings = [*map("".join, product(SUBJECTS, VERBS, ("", "the "))), "SPDX-License-Identifier: ", "License: "]
    return [(licence, opening + name) for licence, names in NAMES.items() for name in (licence, *names) for opening in openings]


def forms(licence: str, text: str) -> list[str]:
    """``text`` as it is passed on: with its title, another or none, and with or without what follows the terms."""
    title, _, body = text.strip().partition("\n")
    if not body:
        return [text]
    whole = [text, body, f"The {title}\n{body}", f"The {title} ({licence})\n{body}"]
    return whole + [t[: t.index(TERMS_END) + len(TERMS_END)] for t in whole if TERMS_END in t]


def known_licences(spark: SparkSession, folder: Path = TEXTS) -> DataFrame:
    """licence and digest of each known text and notice.

    A text's file is named for the licence; a word after it, as in ``.notice``, tells several texts of one licence apart.
    """
    files = [(re.sub(r"\.[a-z]+$", "", p.stem), p.read_text(encoding="utf-8")) for p in sorted(folder.glob("*.txt"))]
    rows = [(licence, form) for licence, text in files for form in forms(licence, text)] + notices()
    texts = spark.createDataFrame(rows, "licence string, text string")
    return texts.select("licence", digest(canonical(F.col("text"))).alias("digest")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text): doc_id, whole_text and stated.

    ``whole_text`` is the licence that the entire text is, or null; ``stated`` lists in ascending
    order the licences that single lines of the text are.  A null or empty text has neither.  Rows come
    out as often as they go in; other columns are left out.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    words = rows.select("doc_id", "text_key", canonical(F.col("text")).alias("words"))
    # Line 0 is the whole text.
    units = words.select("doc_id", "text_key", F.posexplode(F.concat(F.array("words"), F.split("words", "\n"))).alias("line", "words"))
    found = units.select("doc_id", "text_key", "line", digest(F.col("words")).alias("digest")).join(F.broadcast(known), "digest")
    per_row = found.groupBy("doc_id", "text_key").agg(
        F.min(F.when(F.col("line") == 0, F.col("licence"))).alias("whole_text"),
        F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("licence")))).alias("stated"),
    )
    left, right = rows.drop("text").alias("l"), per_row.alias("r")
    same = F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("l.text_key") == F.col("r.text_key"))
    nothing = F.array().cast("array<string>")
    return left.join(right, same, "left").select("l.doc_id", "whole_text", F.coalesce("stated", nothing).alias("stated"))

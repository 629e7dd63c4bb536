"""Licence scan: canonical digests of entire texts, joined to those of known licences.

Texts are normalised with DataFrame functions alone: lower case, no copyright statements, one spelling
for words with several, and letters and digits separated by single spaces. Two texts that differ
only in such ways have one digest. Whole documents are looked up, and so is every line that speaks
of a licence, as notices are mostly one line of a longer document. Longer texts lie in the folder
licenses, named by their SPDX identifier, and are known with and without title and appendix.

Null texts count as empty; empty texts have a digest but no licence. Documents with an equal
doc_id share their notices.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license", "sub-license": "sublicense", "sub license": "sublicense", "non-commercial": "noncommercial",
    "non-infringement": "noninfringement", "acknowledgement": "acknowledgment", "organisation": "organization",
    "analyse": "analyze", "favour": "favor", "fulfil ": "fulfill ", "labour": "labor", "per cent": "percent", "copyright owner": "copyright holder",
    "https:": "http:", "&": "and",
}
_MARK = r"(?:copyright (?:\(c\)|©|[0-9]{4})|\(c\) [0-9]{4}|©|all rights reserved)"
_GRANT = (r"(?:(?:this|the) [^\n.]{1,60} is )?(?:licen[cs]ed|released|distributed) under|permission (?:is hereby|to use)|redistribution and use"
          r"|spdx-licen[cs]e-identifier")
#: Lines that only state a copyright; statements before a grant on the same line; statements in other lines, up to the end of the sentence.
COPYRIGHTS = (rf"(?m)^(?![^\n]*(?:{_GRANT}))[^\n]{{0,100}}{_MARK}[^\n]{{0,100}}$", rf"{_MARK}[^\n]{{0,200}}?(?={_GRANT})", rf"(?m){_MARK}[^\n]*?(?=[.;] |$)")

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Licence texts and notices by SPDX identifier.
KNOWN = [
    ("MIT", f"""MIT License

{_MIT_GRANT}, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

{_MIT_WARRANTY}"""),
    ("MIT-0", f"MIT No Attribution\n\n{_MIT_GRANT}.\n\n{_MIT_WARRANTY}"),
    ("ISC", f"""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

{_ISC_WARRANTY}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

{_ISC_WARRANTY}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *((name, f"SPDX-License-Identifier: {name}") for name in ("MIT", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "CC-BY-4.0", "CC0-1.0")),
]


def canonical(text: Column) -> Column:
    """The normalised form that digests are taken of."""
    out = F.lower(text)
    for statement in COPYRIGHTS:
        out = F.regexp_replace(out, statement, "")
    for spelling, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def forms(text: str) -> list[str]:
    """A licence text as people copy it: with and without title, appendix and numbers of conditions."""
    out = [text.strip()]
    while "\n\n" in out[-1]:
        title, rest = re.split(r"\n\s*\n", out[-1], maxsplit=1)
        if len(title) > 200 or title.rstrip().endswith((".", ":")):
            break
        out.append(rest.strip())
    if text.startswith("MIT License"):
        out += [f"{title}\n\n{out[1]}" for title in ("The MIT License", "The MIT License (MIT)")]
    end = "END OF TERMS AND CONDITIONS"
    out += [x[: x.index(end) + len(end)] for x in out if end in x]
    return out + [re.sub(r"(?m)^[0-9]\. ", "* ", x) for x in out if text.startswith("BSD")]


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of all known licences and notices, in every form."""
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return [(name, form) for name, text in [*KNOWN, *((f.stem, f.read_text("utf-8")) for f in files)] for form in forms(text)]


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest and license of known texts, one row for each distinct digest."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in known or known_texts()))
    table = spark.range(1).select(F.explode(rows).alias("k")).select(digest(F.col("k.text")).alias("digest"), "k.license")
    return table.groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, digest, license (of the entire text, or null) and notices (licences of its lines) for every row.

    `known` has a row for each licence text, so its size doesn't follow the documents; Spark joins
    it by broadcast or by shuffle as its size demands.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    whole = texts.select("doc_id", digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    lines = texts.filter(F.lower("text").rlike("licen[cs]e")).select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.filter(F.lower("line").rlike("licen[cs]e")).select("doc_id", digest(F.col("line")).alias("digest"))
    notices = lines.join(known, "digest").groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    none = F.array().cast("array<string>")
    return whole.join(notices, "doc_id", "left").select("doc_id", "digest", "license", F.coalesce("notices", none).alias("notices"))


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up all documents and their notices among known licences."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_digests(spark))

"""Known licence texts and notices in documents, looked up by digests of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import keyed_texts, table

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: SPDX name and text, of whole licences and of the notices that stand in for them.
KNOWN = [
    ("MIT", MIT_TERMS),
    ("MIT", "MIT License\n" + MIT_TERMS),
    ("MIT", "The MIT License (MIT)\n" + MIT_TERMS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + ISC_DISCLAIMER),
    ("0BSD", ISC_GRANT + ".\n" + ISC_DISCLAIMER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]
#: Full texts of further licences, each in a file named after it.
TEXTS = Path(__file__).parent / "license_texts"
#: Headings that copies of a text without one often have.
TITLES = {"BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License"), "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License")}
#: What ends the terms of some; instructions for use follow, which copies often leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Spellings that count as the same word, the second standing for both.
SPELLINGS = [("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("creative commons", "cc"), ("https:", "http:")]


def canonical_line(line: Column) -> Column:
    """Words of a line in lower case and one spelling, without punctuation; empty for a copyright line."""
    line = F.lower(line)
    for other, one in SPELLINGS:
        line = F.replace(line, F.lit(other), F.lit(one))
    line = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
    return F.when(line.rlike(r"^copyright( c)? ([0-9]{4}|by) ?|^c [0-9]{4} |^all rights reserved$"), "").otherwise(line)


def canonical_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, r"\r\n|[\n\r]"), canonical_line), lambda x: x != "")


def known_licenses(spark: SparkSession) -> DataFrame:
    """license, text of each known licence and notice; a licence with instructions for use also without them."""
    full = [(f.stem, f.read_text("utf-8")) for f in sorted(TEXTS.glob("*.txt"))]
    terms = [(name, text[:text.index(END_OF_TERMS)] + end) for name, text in full if END_OF_TERMS in text for end in ("", END_OF_TERMS)]
    titled = [(name, f"{title}\n{text}") for name, text in full for title in TITLES.get(name, ())]
    return spark.createDataFrame([*KNOWN, *full, *terms, *titled], "license string, text string")


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Documents that are a known licence text as a whole, or have one on a line.

    ``licenses`` has license and text.  Gives doc_id, license, part ('document' or 'line') and lines, the number of
    lines that state it, a row per document, licence and part.  Case, punctuation, white space, copyright lines and
    the spellings above don't matter.  Null, empty and blank texts match nothing on either side; repeated rows with
    one doc_id count together; other columns are ignored.
    """
    digest = F.sha2(F.array_join("lines", " "), 256)
    known = (licenses.select("license", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines")).where("size(lines) > 0")
             .select("license", digest.alias("digest")).distinct())
    lines = keyed_texts(docs).select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(F.array_join("lines", " ")), "lines")).alias("at", "part_text"))
    part = F.when(F.col("at") == 0, "document").otherwise("line")
    return (parts.select("doc_id", part.alias("part"), F.sha2("part_text", 256).alias("digest")).join(known, "digest")
            .groupBy("doc_id", "license", "part").agg(F.count("*").alias("lines")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents are or state."""
    return find_licenses(table(spark, data_dir, "documents"), known_licenses(spark))

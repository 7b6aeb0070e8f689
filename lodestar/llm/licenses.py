"""Licence scans by canonical digest.

A text and every line of it are brought to one canonical form, so that case,
punctuation, line breaks, copyright lines and equivalent spellings don't matter,
and their digests are joined to those of known licences and notices. The long
licences are kept as published in ``license_texts``, one file per identifier.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.session import materialize

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: (identifier, text) of short licences and of the one-line notices that stand for them.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("proprietary", "All rights reserved."),
]

#: (pattern, replacement) of equivalent spellings, applied after case and punctuation are gone.
SPELLINGS = [
    (r"\blicence", "license"), (r"\b(released|distributed|available|published) under\b", "licensed under"),
    (r"\bthis (work|project|software|text) is licensed\b", "licensed"), (r"\bversion (?=\d)|\bv(?=\d)", ""),
    (r"\b(\d+) 0\b", "$1"), (r"\bcreative commons attribution\b", "cc by"), (r"\bnoncommercial\b", "nc"),
    (r"\bsharealike\b", "sa"), (r"\bgnu gpl\b", "gnu general public license"), (r"\blicensed under the\b", "licensed under"),
    (r"\bhttps\b", "http"), (r"\b[123] (?=redistributions of|redistributions in|neither the name)", ""),
    (r"\bneither the name of .{1,100}? nor the names of its\b", "neither the name of the copyright holder nor the names of its"),
    (r"\bcopyright owner\b", "copyright holder"), (r"\bsub license\b", "sublicense"), (r"\bnon infringement\b", "noninfringement"),
]
#: Every known text holds one of these in any spelling ("under" stays whatever verb stands before it), so texts and lines
#: without them need no digest.
MARKS = ("licen", "under", "rights", "permission", "redistribution")
#: Where a copyright line goes on after its holder with terms that count.
TERMS = (r"\ball rights reserved\b|\b(?:this \w+ is )?(?:licen[sc]ed|released|distributed|available|published) under\b"
         r"|\bpermission (?:is hereby|to use)\b|\bredistribution and use\b")
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\n]*(?:copyright *(?:\(c\)|©)"
                  r"|(?:copyright|©|\(c\))[^\n]*?(?:\d{4}|[\[<{](?:yyyy|year)[\]>}]))"
                  rf"[^\n]*?(?={TERMS}|$)")
#: Titles and reserved rights ahead of a short licence's first words, in canonical form.
HEADING = (r"^(?:(?:(?:the )?(?:(?:mit|expat|isc|(?:new |revised |modified |simplified )?bsd|bsd [23] clause|[23] clause bsd)"
           r"(?: new or revised| new| revised| modified| simplified)?) license(?: mit| expat| isc)?|all rights reserved) )+"
           r"(?=permission (?:is hereby|to use)|redistribution and use)")
TERMS_END = "END OF TERMS AND CONDITIONS"  # what follows is advice on applying the licence, often left out


def canonical(text: Column) -> Column:
    """Lower case without copyright claims, licence titles and punctuation, equivalent spellings made one, words apart by
    one space."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in SPELLINGS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.regexp_replace(F.trim(F.regexp_replace(out, " +", " ")), HEADING, "")


def known_licenses() -> list[tuple[str, str]]:
    """(identifier, text) of every known licence and notice; long licences also without the advice after their terms."""
    out = list(KNOWN)
    for file in sorted(files("lodestar.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        out.append((name, text))
        if TERMS_END in text:
            out.append((name, text[:text.index(TERMS_END)] + TERMS_END))
            out.append((name, text[:text.index(TERMS_END)]))
    return out


def may_match(text: Column, marks: tuple[str, ...]) -> Column:
    """Whether a text holds one of the marks, in any case; no marks let every text pass."""
    found = [F.lower(text).contains(mark) for mark in marks]
    return reduce(or_, found) if found else F.lit(True)


def license_scan(df: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id",
                 marks: tuple[str, ...] = MARKS) -> DataFrame:
    """``license`` of the entire text and ``notices``, the sorted licences named by entire lines, per key.

    ``known`` has (license, text) rows; it is a curated list of a few hundred texts at
    most and is broadcast; each of its texts must hold one of ``marks``. Null and empty texts match nothing; rows with equal keys
    are reported together.
    """
    digests = (known.select("license", F.sha2(canonical(F.col("text")), 256).alias("_digest"))
               .groupBy("_digest").agg(F.min("license").alias("_license")))
    pieces = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col(text).alias("piece"))),
                      F.transform(F.split(text, "\n"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("piece"))))
    found = (df.filter(may_match(F.col(text), marks)).select(F.col(key), F.explode(pieces).alias("_p"))
             .filter(may_match(F.col("_p.piece"), marks))
             .select(key, "_p.whole", F.sha2(canonical(F.col("_p.piece")), 256).alias("_digest"))
             .join(F.broadcast(digests), "_digest"))
    found = materialize(found.groupBy(key).agg(F.min(F.when(F.col("whole"), F.col("_license"))).alias("license"),
                                               F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("_license"))))
                                               .alias("notices")), "licenses").withColumnRenamed(key, "_key")
    return (df.select(key).distinct().join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
            .select(key, "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of every document."""
    return license_scan(texts.documents(spark, base_dir),
                        spark.createDataFrame(known_licenses(), "license string, text string"))

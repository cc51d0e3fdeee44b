"""Licence notices in texts, by the Dice coefficient over word pairs.

Every line, every block of lines between blank ones and the whole text are normalised and
compared with licence templates, and so are windows of a template's length around its rarer
words, as notices also stand inside other text: twice the number of shared word pairs over the sum of both
numbers. Two sets can only reach the threshold if their sizes are close, so size bounds
leave few templates to compare. A part must also hold the first number of the notice, which
tells its version. Parts without any of the templates' rarer words are passed
over first, which loses none. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices as they stand in files, and the shortest wording that names a licence, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ),
    ("MIT", "MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    ),
    ("GPL-3.0", "GNU General Public License, version 3"),
    (
        "GPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    ),
    (
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
        WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
        USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
    (
        "BSD-3-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
        WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
        USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    (
        "GPL-2.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    ),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    (
        "LGPL-2.1-or-later",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option)
        any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General
        Public License for more details.""",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    (
        "LGPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General
        Public License for more details.""",
    ),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    (
        "AGPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General
        Public License for more details.""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC0-1.0", "CC0 1.0"),
]
# The tag that names the licence of a source file.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES})]

#: Words of many notices and texts, which tell little about a licence.
COMMON_WORDS = {"general", "identifier", "international", "license", "licensed", "public", "version"}


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between their runs."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word stands for itself."""
    n = F.size(words)
    pairs = F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.when(n > 1, pairs).otherwise(words))


def marking_words(pairs: list[str], least: float) -> list[str]:
    """Words of which every text that reaches the threshold has at least one.

    Such a text lacks at most a share of 1 - least of the template's pairs, so the words of
    any larger share will do. Long words, which are rare, are taken first, and common ones last.
    """
    words = sorted({w for p in pairs for w in p.split(" ")}, key=lambda w: (w in COMMON_WORDS or len(w) < 3, -len(w), w))
    for n in range(1, len(words) + 1):
        if sum(any(w in words[:n] for w in p.split(" ")) for p in pairs) > (1 - least) * len(pairs):
            return words[:n]
    return words


def window_places(words: list[str], marks: list[str]) -> list[tuple[str, int, int]]:
    """``(word, words before it, words in all)`` for every marking word's first place in a notice."""
    return [(w, words.index(w), len(words)) for w in marks]


def windows(words: Column, places: list[tuple[str, int, int]]) -> Column:
    """The parts of the words where a notice would stand if a marking word is in its place.

    An SPDX tag that goes on with "or later" names another licence than the tag without it.
    """
    by_word: dict[str, list[Column]] = {}
    for word, before, length in places:
        by_word.setdefault(word, []).append(F.struct(F.lit(before).alias("before"), F.lit(length).alias("length")))
    marks = F.array(*map(F.lit, by_word))
    spans = F.create_map(*[x for word, own in by_word.items() for x in (F.lit(word), F.array(*own))])

    def part(at: Column, span: Column) -> tuple[Column, Column]:
        begin = at - span["before"]
        return F.greatest(begin, F.lit(0)) + 1, span["length"] + F.least(begin, F.lit(0))

    def cut_short(all_words: Column, at: Column, span: Column) -> Column:
        first, length = part(at, span)
        tag = F.coalesce(F.get(all_words, first - 1) == "spdx", F.lit(False))
        return tag & (F.slice(all_words, first + length, 2) == F.array(F.lit("or"), F.lit("later")))

    def around(all_words: Column) -> Column:
        numbered = F.transform(all_words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
        return F.flatten(F.transform(F.filter(numbered, lambda x: F.array_contains(marks, x["word"])), lambda x: F.transform(
            F.filter(F.element_at(spans, x["word"]), lambda s: ~cut_short(all_words, x["at"], s)),
            lambda s: F.slice(all_words, *part(x["at"], s)),
        )))

    return F.array_distinct(F.flatten(F.transform(F.array(words), around)))


def find_licenses(docs: DataFrame, threshold: float = 0.9, text: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The documents without their text, with ``licenses``: what notices each one holds.

    licenses has a struct for each distinct licence and part, and for the best window of a
    licence that no part matches as well: its ``license``, the greatest
    ``dice`` of its templates with the part, and the ``words`` of the part; ordered, and empty
    if there are none. The template with the greatest coefficient wins, then the smaller
    name. An input column ``licenses`` is replaced. Null and empty texts hold no notice,
    repeated rows each have their own row, an empty table gives an empty table.
    """
    spark = docs.sparkSession
    # A list of constants: it doesn't grow with the documents.
    known = (
        spark.createDataFrame(templates, "license string, notice string")
        .select("license", F.split(normalised(F.col("notice")), " ").alias("words"))
        .withColumn("pairs", word_pairs(F.col("words")))
        .collect()
    )
    least = threshold / (2 - threshold)
    whole = F.col(f"`{text}`").cast("string")
    parts = F.array_distinct(F.concat(F.split(whole, r"\n"), F.split(whole, r"\n[ \t\r]*\n"), F.array(whole)))
    places = sorted({p for t in known for p in window_places(t.words, marking_words(t.pairs, least))})
    marks = F.array(*map(F.lit, sorted({word for word, _, _ in places})))

    notices = F.array(*[F.struct(
        F.lit(t.license).alias("license"),
        F.array(*map(F.lit, t.pairs)).alias("pairs"),
        F.lit(next((w for w in t.words if any(c.isdigit() for c in w)), None)).cast("string").alias("number"),
    ) for t in known])

    def best(part: Column) -> Column:
        size = F.size(part["pairs"])
        near = F.filter(notices, lambda t: (size >= least * F.size(t["pairs"])) & (size <= F.size(t["pairs"]) / least))
        versions = F.filter(near, lambda t: t["number"].isNull() | F.array_contains(F.split(F.array_join(part["pairs"], " "), " "), t["number"]))
        return F.array_min(F.transform(versions, lambda t: F.struct(
            (-2 * F.size(F.array_intersect(part["pairs"], t["pairs"])) / (size + F.size(t["pairs"]))).alias("order"),
            t["license"].alias("license"), part["words"].alias("words"),
        )))

    def matches(texts: Column) -> Column:
        sized = F.transform(texts, lambda x: F.struct(word_pairs(x).alias("pairs"), F.size(x).alias("words")))
        return F.filter(F.transform(sized, best), lambda x: x["order"] <= -threshold)

    texts = F.filter(F.transform(parts, lambda x: F.split(normalised(x), " ")), lambda x: F.arrays_overlap(x, marks))
    inside = matches(windows(F.split(normalised(whole), " "), places))
    # Several windows lie around one notice: of each licence the best counts, if no part matches as well.
    found = F.flatten(F.transform(F.array(F.struct(matches(texts).alias("parts"), inside.alias("inside"))), lambda m: F.concat(
        m["parts"],
        F.filter(m["inside"], lambda x: ~F.exists(m["parts"], lambda y: (y["license"] == x["license"]) & (y["order"] <= x["order"]))
                 & ~F.exists(m["inside"], lambda y: (y["license"] == x["license"]) & (y < x))),
    )))
    licenses = F.array_sort(F.array_distinct(F.transform(found, lambda x: F.struct(
        x["license"].alias("license"), F.round(-x["order"], 6).alias("dice"), x["words"].alias("words")
    ))))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "licenses")]
    return docs.select(*rest, F.coalesce(licenses, F.array().cast("array<struct<license:string,dice:double,words:int>>")).alias("licenses"))

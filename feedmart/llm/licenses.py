"""Licence scan: known licence sentences in their order, in DataFrame operations only.

A text is cut into sentences, which are normalised: lower case, and anything
but letters and digits is one blank. Sentences known from licence texts and
notices are replaced by their identifiers; all others are dropped. As titles and
copyright lines often lack a stop, a known sentence may also be some whole lines
of a longer one. What is left
is a short sequence, in which ordered rules are looked for: a rule is the
sequence of sentences that makes up a licence. Longer rules come first, and
what they match is not matched again, so a full licence text isn't also taken
for one that shares its first sentences.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of common licence texts and notices, by identifier; any words may stand for what is in <>
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-copies": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of <the copyright holder> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-developed": "This product includes software developed by <the organization>.",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-liability": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-license": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "apache-licensor": "\"Licensor\" shall mean the copyright owner or entity authorized by the copyright owner that is granting the License.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-2": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "lgpl21-version": "either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "gpl-hope": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc0": "This work is dedicated to the public domain under CC0 1.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-title": "Mozilla Public License Version 2.0",
    "reserved": "All rights reserved.",
    "spdx": "SPDX-License-Identifier:",
}

# Licences that a tag names by its identifier
TAGGED = ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
          "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0", "EPL-2.0", "BSL-1.0", "Zlib", "Unlicense", "CC0-1.0")
SENTENCES |= {f"tag-{name}": name for name in TAGGED}

# Licences as ordered sentences
RULES = (
    ("MIT", ("mit-grant", "mit-copies", "mit-as-is", "mit-liability")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-developed", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice-2", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-title", "apache-license", "apache-licensor", "apache-notice-2", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-title", "apache-license", "apache-licensor")),
    ("Apache-2.0", ("apache-license", "apache-licensor")),
    ("Zlib", ("zlib-as-is", "zlib-liability", "zlib-grant")),
    ("LGPL-2.1-or-later", ("lgpl-redistribute", "lgpl21-version", "gpl-hope")),
    ("LGPL-3.0-or-later", ("lgpl3-redistribute", "gpl-hope")),
    ("AGPL-3.0-or-later", ("agpl3-redistribute", "gpl-hope")),
    ("GPL-2.0-only", ("gpl2-only", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl3-redistribute", "gpl-hope")),
    ("GPL-2.0-or-later", ("gpl-redistribute", "gpl2-version", "gpl-hope")),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-grant",)),
    ("Apache-2.0", ("apache-notice-2",)),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-or-later", ("gpl3-redistribute",)),
    ("GPL-2.0-or-later", ("gpl-redistribute", "gpl2-version")),
    ("LGPL-2.1-or-later", ("lgpl-redistribute", "lgpl21-version")),
    ("LGPL-3.0-or-later", ("lgpl3-redistribute",)),
    ("AGPL-3.0-or-later", ("agpl3-redistribute",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("Apache-2.0", ("apache-title",)),
    ("BSL-1.0", ("boost-notice",)),
    ("BSL-1.0", ("boost-title",)),
    ("MPL-2.0", ("mpl-title",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl",)),
    ("All-Rights-Reserved", ("reserved",)),
    *((name, ("spdx", f"tag-{name}")) for name in TAGGED),
)

SENTENCE_END = r"""(?<![.;:])[.;:]++["')\]]*+\s+|(?<![!?])[!?]\s+|\n\s*\n"""
"""A stop before white space, or an empty line; a single line break may lie inside a sentence."""


def _plain(sentence: str) -> str:
    """A known sentence as `normalised` leaves it, without its free parts."""
    return re.sub(r"[\W_]+", " ", re.sub("<.*?>", "", sentence.lower())).strip()


def _wrapped(sentence: str) -> str:
    """A pattern for a known sentence, or a part of one, over one or more lines."""
    return _plain(sentence).replace(" ", "[ \n]")


FREE = "|".join(f"(?<![^\n])({_wrapped(before)})" + (f"(?:[ \n][^ \n]++){{1,20}}?(?=[ \n]{_wrapped(after)})" if _plain(after) else "(?:[ \n][^ \n]++){1,20}$")
                for before, after in (re.split("<.*?>", s) for s in SENTENCES.values() if "<" in s))
"""The start of a known sentence with a free part of up to 20 words, which stands before the rest or at the end."""


KEPT = "".join(f"${k}" for k in range(1, re.compile(FREE).groups + 1))

KNOWN = "(?<![^\n])(?:" + "|".join(sorted({_wrapped(s) for s in SENTENCES.values()}, key=lambda s: (-len(s), s))) + ")(?![^\n])"
"""Any known sentence, over one or more whole lines of `normalised` text; longer ones first."""


def normalised(sentence: Column) -> Column:
    """Lower case, with one blank for anything but letters and digits, or one line break if there is any in it."""
    return F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}\n]+", " "), r"^ | $| ?\n[ \n]*", "\n")


def sentence_ids(text: Column) -> Column:
    """The known sentences of a text in order, as `identifier@number ` with the number that each has in the text."""
    known = F.create_map(*(F.lit(x) for name, sentence in SENTENCES.items() for x in (_plain(sentence), name)))
    named = F.transform(F.split(text, SENTENCE_END), lambda s, k: F.array_join(F.transform(
        F.regexp_extract_all(F.regexp_replace(normalised(s), FREE, KEPT), F.lit(KNOWN), F.lit(0)),
        lambda found: F.concat(F.element_at(known, F.translate(found, "\n", " ")), F.lit("@"), k.cast("string"), F.lit(" "))), ""))
    return F.array_join(named, "")


def matches(ids: Column) -> Column:
    """(license, first_sentence, last_sentence) of each rule's matches in `sentence_ids`, longer rules first."""
    found = "array<struct<license: string, first_sentence: int, last_sentence: int>>"
    rules = F.array(*(F.struct(F.lit(name).alias("license"), F.lit("".join(f"{re.escape(s)}@[0-9]+ " for s in sentences)).alias("pattern"))
                      for name, sentences in sorted(RULES, key=lambda r: -len(r[1]))))

    def apply(state: Column, rule: Column) -> Column:
        hits = F.regexp_extract_all(state["left"], rule["pattern"], F.lit(0))
        spans = F.transform(hits, lambda m: F.struct(
            rule["license"].alias("license"), F.regexp_extract(m, "@([0-9]+) ", 1).cast("int").alias("first_sentence"),
            F.regexp_extract(m, "@([0-9]+) $", 1).cast("int").alias("last_sentence")))
        return F.struct(F.regexp_replace(state["left"], rule["pattern"], F.lit("/ ")).alias("left"), F.concat(state["found"], spans).alias("found"))

    start = F.struct(ids.alias("left"), F.array().cast(found).alias("found"))
    return F.aggregate(rules, start, apply, lambda state: state["found"])


def licences(docs: DataFrame) -> DataFrame:
    """(doc_id, license, first_sentence, last_sentence) for each licence found in each row of `docs`.

    Sentences count from 0. Texts without a known sentence, null and empty
    ones give no row; repeated rows give theirs each. Every row is scanned on
    its own, without a shuffle.
    """
    known = docs.select("doc_id", sentence_ids(F.col("text")).alias("_ids")).filter("_ids != ''")
    return known.select("doc_id", F.explode(matches(F.col("_ids"))).alias("match")).select("doc_id", "match.*")

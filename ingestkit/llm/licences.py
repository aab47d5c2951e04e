"""Find licence statements by how well known wordings compress them.

Words that speak of licences, copyright or warranty are candidates.  The text
around them, over line ends and comment signs, is read as plain words and searched
for the names, usual notices and full texts of licences.  Short wordings must be there
word by word.  Long ones may differ in ``MOST_DIFFERENT`` of their words, missing and
added ones alike, but never in a word that tells licences apart.  Where several
wordings fit the same place, the one that saves most bytes as a Zstandard
dictionary wins.  SPDX tags name their licences themselves.

Every statement is reported.  A candidate that belongs to none is an unknown licence.
Null and empty texts have no candidates.  Whole texts are read.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession

from ingestkit.llm.rows import flat_map
from ingestkit.sources.tables import read_table

AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution. """
ENDORSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission. """


def gnu(kind: str, version: str, *short: str) -> list[str]:
    """Names and notices of a GNU licence."""
    name = f"GNU {kind}General Public License"
    notice = f"""you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this program"""
    return [
        f"{name} version {version}", f"{name} {version}", f"This work is licensed under the {name}, version {version}", *short,
        f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
        f"under the terms of the {name} as published by the Free Software Foundation, version {version}",
        f"under the terms of version {version} of the {name}",
        notice, notice.replace("program", "library"),
    ]


def creative_commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0", f"CC {short} 4.0", f"Creative Commons {long} 4.0", f"Creative Commons {long} 4.0 International License"]


#: Names, usual notices and full texts of licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License", "MIT License", "MIT licensed", "License: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    "ISC": [
        "ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause", "Simplified BSD License", BSD + AS_IS],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "BSD-style license", "BSD 3-Clause License", "BSD 3-Clause", "New BSD License", BSD + ENDORSE + AS_IS],
    "GPL-2.0": gnu("", "2", "GPL version 2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": gnu("", "3", "GPL version 3", "GPLv3", "GPL-3.0"),
    "LGPL-2.1": gnu("Lesser ", "2.1", "LGPL version 2.1", "LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": gnu("Lesser ", "3", "LGPL version 3", "LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": gnu("Affero ", "3", "AGPL version 3", "AGPLv3", "AGPL-3.0", "Affero GPL version 3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0", "CC0 1.0"],
    "CC-BY-4.0": creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "Proprietary": ["All rights reserved"],
}
CANDIDATE = re.compile(
    r"licen[sc]e|copyright|warrant(?:y|ies)|rights\s+reserved|public\s+domain|spdx|creative\s+commons|\bCC0|\bCC[ -]BY|\b[AL]?GPL|\bMPL\b|\bBSD\b|\bApache[ -](?:v|2)", re.IGNORECASE)
#: Each candidate has one of these, which are found much faster.
HINTS = ("license", "licence", "copyright", "warrant", "reserved", "domain", "spdx", "commons", "cc0", "cc by", "cc-by", "gpl", "mpl", "bsd", "apache")
SPDX = re.compile(r"SPDX-License-Identifier:\s*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)
WORD = re.compile(r"(?<![a-z0-9])(?:(?:version|v)[^a-z0-9]{0,8}(\d+(?:\.\d+)*)|[a-z0-9]+(?:\.\d+)*)", re.IGNORECASE)
#: Words that tell licences apart, besides versions.
TELLING = re.compile(r"v\d.*|gnu|affero|lesser|library|apache|mit|isc|bsd|mozilla|endorse")
#: Share of a long wording's words that may be missing or added, and the words that make it long.
MOST_DIFFERENT, LONG = 0.1, 20
#: Characters read on both sides of a candidate, more than any wording has; neighbouring ones are read together up to a limit.
AROUND, TOGETHER = 2_500, 20_000
#: What parts one statement from the next, and the most characters that one goes on for around its wording.
STOP, NEAR = re.compile(r"[.;!?]\s|\n\s*\n"), 200


def apart(text: str, end: int, start: int) -> bool:
    """Whether what ends and what starts at these places belong to different statements."""
    return start - end > NEAR or STOP.search(text, max(0, end - 1), start) is not None


def words(text: str, start: int = 0, end: int | None = None) -> tuple[list[str], list[tuple[int, int]]]:
    """Plain words and their places; spellings of a version are alike."""
    found, places = [], []
    for m in WORD.finditer(text, start, len(text) if end is None else end):
        word = f"v{m[1]}" if m[1] else m[0].lower().replace("licence", "license")
        found.append(word.removesuffix(".0"))
        places.append(m.span())
    return found, places


class Template:
    """A wording, with a compressor primed with it."""

    def __init__(self, licence: str, text: str):
        self.licence, self.words = licence, words(text)[0]
        self.most = int(MOST_DIFFERENT * len(self.words))
        self.heads = {tuple(self.words[k:k + 3]) for k in range(self.most + 1)}
        self.text, self.kinds = f" {' '.join(self.words)} ", frozenset(self.words)
        self.primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(self.text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def places(self, own: list[str], joined: str, kinds: set[str]) -> Iterator[tuple[int, int, list[str]]]:
        """First word, end and differing words of every place that holds the wording."""
        if len(self.words) < LONG:
            at = joined.find(self.text)
            while at >= 0:
                first = joined.count(" ", 0, at)
                yield first, first + len(self.words), []
                at = joined.find(self.text, at + 1)
            return
        most, start = self.most, 0
        while len(self.kinds - kinds) <= most and len(own) - start >= len(self.words) - most:
            # from each place where three words of the beginning stand together
            first = next((i for i in range(start, len(own)) if tuple(own[i:i + 3]) in self.heads), None)
            if first is None:
                return
            part = own[first:first + len(self.words) + most]
            runs = [r for r in difflib.SequenceMatcher(None, self.words, part, autojunk=False).get_matching_blocks() if r.size]
            end = runs[-1].b + runs[-1].size
            missing = set(range(len(self.words))) - {i for r in runs for i in range(r.a, r.a + r.size)}
            added = set(range(end)) - {i for r in runs for i in range(r.b, r.b + r.size)}
            differ = [self.words[i] for i in sorted(missing)] + [part[i] for i in sorted(added)]
            if len(differ) <= most and not any(TELLING.fullmatch(w) for w in differ):
                yield first, first + end, differ
                start = first + end
            else:
                start = first + 1


class Templates:
    """All wordings."""

    def __init__(self, templates: dict[str, list[str]]):
        self.all = [Template(licence, text) for licence, texts in templates.items() for text in texts]
        self.alone = zstandard.ZstdCompressor(level=3)

    def statements(self, text: str) -> list[tuple[int, int, str | None, float, list[str]]]:
        """Place, licence, share of bytes saved, and differing words of every statement in a text."""
        lower = text.lower()
        if not any(hint in lower for hint in HINTS):
            return []
        candidates = [m.span() for m in CANDIDATE.finditer(text)]
        regions: list[list[int]] = []
        for a, b in candidates:
            low, high = max(0, a - AROUND), min(len(text), b + AROUND)
            if regions and low <= regions[-1][1] and high - regions[-1][0] <= TOGETHER:
                regions[-1][1] = high
            else:
                regions.append([low, high])
        found = set()
        for low, high in regions:
            own, places = words(text, low, high)
            joined, kinds = f" {' '.join(own)} ", set(own)
            for template in self.all:
                for first, end, differ in template.places(own, joined, kinds):
                    data = " ".join(own[first:end]).encode()
                    size = len(self.alone.compress(data))
                    saved = size - len(template.primed.compress(data))
                    found.add((saved, end - first, places[first][0], places[end - 1][1], template.licence, max(0.0, saved / size), tuple(differ)))
        tags = [m for m in SPDX.finditer(text)] if candidates else []
        out = [(m.start(), m.end(), re.sub(r"(?:-only|-or-later|\+)$", "", name), 1.0, []) for m in tags
               for name in re.sub(r"\bWITH\s+\S+|[()]|\b(?:OR|AND)\b", " ", m[1], flags=re.IGNORECASE).split()]
        taken = [m.span() for m in tags]
        for *_, a, b, licence, share, differ in sorted(found, reverse=True):
            k = bisect_left(taken, (a, b))
            if (k == len(taken) or taken[k][0] >= b) and (k == 0 or taken[k - 1][1] <= a):
                taken.insert(k, (a, b))
                out.append((a, b, licence, share, list(differ)))
        known, last = list(taken), -1
        for a, b in candidates:
            k = bisect_left(known, (a, len(text) + 1))
            before, after = known[k - 1] if k else None, known[k] if k < len(known) else None
            if not (before and (before[1] > a or not apart(text, before[1], a)) or after and not apart(text, b, after[0])):
                if last < 0 or apart(text, last, a):
                    high = min(len(text), b + NEAR)
                    stop = STOP.search(text, b, high)
                    out.append((a, stop.start() if stop else high, None, 0.0, []))
                last = b
        return sorted(out, key=lambda s: (s[0], s[1], s[2] or ""))


def licence_statements(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per statement: document, place, licence or null, share of bytes saved, words that differ from the known wording."""

    def make():
        known = Templates(templates or TEMPLATES)
        return lambda doc_id, text: ((doc_id, *statement) for statement in known.statements(text or ""))

    return flat_map(docs.select("doc_id", "text"), make, "doc_id long, start int, end int, licence string, saved double, missing array<string>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return licence_statements(read_table(spark, root, "documents"))

"""Licence texts and notices in documents, by patience alignment with templates.

Where a document shares runs of ``SEED`` words with a template, the text around them is
aligned: words unique to both anchor the alignment, the longest increasing subsequence of them is
kept, and the gaps between are aligned in the same way.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.words import NOT_ALPHANUMERIC, grams, slices, whole, words_of
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

SEED = 3
COVERAGE = 0.8
_FOUND = "doc_id bigint, licence string, coverage double, first_word int, n_words int"

#: Licence texts and the notices by which works name their licence. The list covers common licences, not all.
TEMPLATES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0 long notice": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC0-1.0 notice": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    "CC0-1.0 short notice": "Licensed under CC0 1.0 Universal.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
        AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
        ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "MPL-2.0 notice": "Licensed under the Mozilla Public License, version 2.0.",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial
        or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software
        dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
        public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under copyright law.""",
    "ISC notice": "Released under the ISC License.",
    "Unlicense notice": "Released under the Unlicense license.",
    "BSD notice": "Released under the BSD License.",
    "BSD-2-Clause notice": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause notice": "Released under the BSD 3-Clause License.",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY
    THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
    LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
    AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEMPLATES["BSD-2-Clause"] = _BSD.format("")
TEMPLATES["BSD-3-Clause"] = _BSD.format("""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission.""")
for _id, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    for _kind in ("header", "notice"):
        _text = TEMPLATES[f"GPL-3.0 {_kind}"]
        if _id != "GPL-3.0":
            _text = " ".join(_text.split()).replace("GNU General", f"GNU {_name}").replace("version 3", f"version {_version}")
        TEMPLATES[f"{_id} {_kind}"] = _text
    TEMPLATES[f"{_id} short notice"] = f"Licensed under the GNU {_name} Public License, version {_version}."
for _version, _edition in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
    for _id, _name in [
        ("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"),
    ]:
        TEMPLATES.setdefault(f"CC-{_id}-{_version} notice", f"This work is licensed under a Creative Commons Attribution{_name} {_version} {_edition} License.")
        TEMPLATES[f"CC-{_id}-{_version} short notice"] = f"Licensed under CC {_id} {_version}."
for _id in [
    "MIT", "Apache-2.0", "ISC", "MPL-2.0", "Unlicense", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause",
    *(f"{x}-{y}" for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for y in ("only", "or-later")),
]:
    TEMPLATES[f"{_id} identifier"] = f"SPDX-License-Identifier: {_id}"


def align(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Pairs of places with equal elements, increasing in both sequences.

    Equal ends are matched first. Between them, elements that occur once on each side anchor
    the alignment. Each gap is aligned alike; one without anchors keeps its equal ends only.
    """
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        while i < j and k < m and a[i] == b[k]:
            found.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            found.append((j, m))
        if i == j or k == m:
            continue
        once = {x for x, n in Counter(a[i:j]).items() if n == 1} & {x for x, n in Counter(b[k:m]).items() if n == 1}
        place = {x: p for p, x in enumerate(b[k:m], k) if x in once}
        ends, last, before, pairs = [], [], [], [(p, place[x]) for p, x in enumerate(a[i:j], i) if x in once]
        for n, (_, q) in enumerate(pairs):
            at = bisect_left(ends, q)
            ends[at:], last[at:] = [q, *ends[at + 1 :]], [n, *last[at + 1 :]]
            before.append(last[at - 1] if at else -1)
        chain, n = [], last[-1] if last else -1
        while n >= 0:
            chain.append(pairs[n])
            n = before[n]
        for p, q in reversed(chain):
            found.append((p, q))
            todo.append((i, p, k, q))
            i, k = p + 1, q + 1
        if chain:
            todo.append((i, j, k, m))
    return sorted(found)


class Templates:
    """Templates with an index of their runs of ``SEED`` words."""

    def __init__(self, texts: Mapping[str, str]):
        self.names = list(texts)
        words = _normalised(pa.array(list(texts.values()), pa.string()))
        self.words = [words.hash[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        names = _normalised(pa.array(self.names, pa.string()))
        self.telling = [set(own).intersection(names.hash[a:b].tolist()) for own, a, b in zip(self.words, names.first, names.first[1:])]
        self.runs: dict[int, list[tuple[int, int]]] = {}
        for at in np.flatnonzero(whole(words.first, SEED)).tolist():
            t = int(np.searchsorted(words.first, at, "right")) - 1
            self.runs.setdefault(int(grams(words.hash[at : at + SEED], SEED)[0]), []).append((t, at - int(words.first[t])))
        self.sorted = np.array(sorted(self.runs), np.uint64)

    def find(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, template, coverage, first word and number of words of the best template at each place.

        The best has the most words matched, less those missed. Others that share over half of their
        words' place, or of its own, with a better one are left out.
        """
        best: dict[int, list[tuple[int, int, float, int, int]]] = {}
        for found in sorted(self._aligned(texts, coverage), key=lambda x: (2 * x[2] - 1) * -len(self.words[x[1]])):
            row, _, _, first, n = found
            if all(2 * (min(first + n, a + m) - max(first, a)) <= min(n, m) for _, _, _, a, m in best.get(row, ())):
                best.setdefault(row, []).append(found)
        for row in sorted(best):
            yield from sorted(best[row], key=lambda x: x[3])

    def _aligned(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int, int]]:
        """All templates found. Words that a template's name holds too, such as its version, must match."""
        if not len(self.sorted):
            return
        words = _normalised(texts)
        runs = grams(words.hash, SEED)
        near = self.sorted[np.minimum(np.searchsorted(self.sorted, runs), len(self.sorted) - 1)]
        hits: dict[tuple[int, int], list[int]] = {}
        for at in np.flatnonzero((near == runs) & whole(words.first, SEED)).tolist():
            row = int(np.searchsorted(words.first, at, "right")) - 1
            for template, place in self.runs[int(runs[at])]:
                hits.setdefault((row, template), []).append(at - place)
        for (row, template), starts in hits.items():
            own, starts = self.words[template], sorted(starts)
            slack = len(own) // 2
            low, high = int(words.first[row]), int(words.first[row + 1])
            regions = []
            for start in starts:
                if regions and start <= regions[-1][0] + slack:
                    continue
                regions.append((start, min(start + slack + len(own) + slack, high)))
            done = low
            for start, end in regions:
                start = max(done, start - slack // 2)
                pairs = align(words.hash[start:end].tolist(), own) if end > start else []
                if pairs and len(pairs) >= coverage * len(own) and self.telling[template] <= {own[q] for _, q in pairs}:
                    done = start + pairs[-1][0] + 1
                    yield row, template, len(pairs) / len(own), start + pairs[0][0] - low, pairs[-1][0] - pairs[0][0] + 1


def _normalised(texts: pa.Array):
    return words_of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def find_licences(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Each place of a text that holds at least ``coverage`` of the words of a template, in order, with the best template.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``licence``, ``coverage`` and the
    place: its first word and number of words (runs of letters and digits, in lower case). Null texts and
    templates below ``SEED`` words match nothing; repeated rows are reported each.
    """
    ship_package(docs.sparkSession)
    index = Templates(templates)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                found = list(index.find(part.column("text"), coverage))
                rows, names, shares, first, n = zip(*found) if found else ([], [], [], [], [])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array([index.names[t] for t in names], pa.string()),
                    pa.array(shares, pa.float64()), pa.array(first, pa.int32()), pa.array(n, pa.int32()),
                ], names=["doc_id", "licence", "coverage", "first_word", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return find_licences(read_table(spark, root, "documents"))

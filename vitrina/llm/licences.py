"""Licence texts and notices inside documents, by patience alignment.

Words that occur once in a licence and once in a passage anchor the two; the
longest run of anchors in the same order holds, and the gaps between are
aligned in the same way.  Coverage is the share of the licence's words aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.words import Words, hash_spans, pieces, windows

#: Short notices and full texts, by SPDX identifier.
LICENCES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 short notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 short notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0 short notice": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0 short notice": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0 short notice": "Licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0 notice": "CC0 1.0 Universal",
    "All rights reserved": "All rights reserved.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    "Apache-2.0 header": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "GPL-3.0 header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    "GPL-2.0 header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    "AGPL-3.0 header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License
        for more details.""",
    "LGPL-3.0 header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License
        for more details.""",
    "LGPL-2.1 header": """
        This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option)
        any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public
        License for more details.""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
        GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
        OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD-3-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY
        THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
        THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
        DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
        (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE.""",
    "MPL-2.0 header": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC0-1.0 waiver": """
        To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    "BSL-1.0": """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
        and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
        Software is furnished to do so, all subject to the following:""",
    "Zlib": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the
        original software. If you use this software in a product, an acknowledgment in the product documentation would be
        appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. 3. This notice may not be removed or altered from any source
        distribution.""",
}
#: Words of a shared run that makes a passage worth aligning.
SEED = 3
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(code).isalnum() for code in range(128)]


def increasing(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    tails, ends, before = [], [], []
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        tails[at:at + 1], ends[at:at + 1] = [value], [i]
        before.append(ends[at - 1] if at else -1)
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(template: list, text: list) -> list[tuple[int, int]]:
    """Positions of equal words of both, in order, by patience alignment."""
    found, open_gaps = [], [(0, len(template), 0, len(text))]
    while open_gaps:
        low, high, start, end = open_gaps.pop()
        while low < high and start < end and template[low] == text[start]:
            found.append((low, start))
            low, start = low + 1, start + 1
        while low < high and start < end and template[high - 1] == text[end - 1]:
            high, end = high - 1, end - 1
            found.append((high, end))
        ours, theirs = Counter(template[low:high]), Counter(text[start:end])
        places = {text[i]: i for i in range(start, end)}
        once = [(i, places[template[i]]) for i in range(low, high) if ours[template[i]] == 1 and theirs[template[i]] == 1]
        anchors = [once[i] for i in increasing([at for _, at in once])]
        found += anchors
        if anchors:
            edges = [(low - 1, start - 1), *anchors, (high, end)]
            open_gaps += [(a + 1, b, c + 1, d) for (a, c), (b, d) in zip(edges, edges[1:]) if a + 1 < b and c + 1 < d]
    return sorted(found)


def _hashes(words: Words) -> np.ndarray:
    """A hash of each word without its punctuation."""
    kept = ~PUNCTUATION[words.data]
    place = np.concatenate([[0], np.cumsum(kept)])
    return hash_spans(words.data[kept], place[words.start], place[words.end])


def _copies(template: np.ndarray, text: np.ndarray, starts: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """Places in ``text`` of the words of each copy of ``template``.

    Each shared run suggests a start.  Starts with most runs come first, and each
    gets a passage as long as the template with a quarter's slack.  A word
    belongs to one copy only.
    """
    size = len(template)
    slack = size // 4 + 2
    free = np.isin(text, template)
    starts, runs = np.unique(starts, return_counts=True)
    for start in starts[np.argsort(-runs, kind="stable")].tolist():
        low = max(start - slack, 0)
        passage = low + np.flatnonzero(free[low:start + size + slack])
        if len(passage) < least * size:
            continue
        exact = np.arange(start, start + size)
        if start >= 0 and free[start:start + size].sum() == size and (text[exact] == template).all():
            found = exact
        else:
            found = passage[[place for _, place in align(template.tolist(), text[passage].tolist())]]
        if len(found) >= least * size:
            free[found] = False
            yield found


def find_licences(docs: DataFrame, licences: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Licences in each text whose words are covered to at least ``least``.

    Per match: ``doc_id``, ``licence``, ``coverage``, and the ``first_word`` and
    ``last_word`` it spans, counted from 0.  A licence found in several places
    gives a row for each.  Where licences share most of their words, as variants
    do, the one that fits best gives the row.  Case and punctuation are ignored.
    Texts that are null, empty or without a licence give no row; repeated rows
    give theirs each time; columns other than ``doc_id`` and ``text`` are not
    read.
    """
    licences = LICENCES if licences is None else licences
    names = [name for name, text in licences.items() if text.strip()]
    templates = [_hashes(Words(pa.array([licences[name]]))) for name in names]
    seeds = [(seed, number, offset) for number, words in enumerate(templates) for offset, seed in enumerate(windows(words, SEED).tolist())]
    keys = np.sort(np.array(list({seed for seed, _, _ in seeds}), np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places_of: dict[int, list[tuple[int, int]]] = {}
        for seed, number, offset in seeds:
            places_of.setdefault(seed, []).append((number, offset))
        for batch in pieces(batches, "text"):
            words = Words(batch["text"])
            hashes = _hashes(words)
            rows = []
            runs = windows(hashes, SEED)
            hits = np.flatnonzero(np.isin(runs, keys))
            owners = np.searchsorted(words.first, hits, "right") - 1
            for row in np.unique(owners):
                first, last = int(words.first[row]), int(words.first[row + 1])
                text = hashes[first:last]
                met: dict[int, list[int]] = {}
                for place in hits[owners == row].tolist():
                    for number, offset in places_of[int(runs[place])]:
                        met.setdefault(number, []).append(place - first - offset)
                copies = [(2 * len(found) - len(templates[number]), number, found) for number, starts in sorted(met.items())
                          for found in _copies(templates[number], text, np.array(starts), least)]
                fit = np.full(len(text), -np.inf)
                for score, number, found in sorted(copies, key=lambda copy: -copy[0]):
                    if 2 * (fit[found] > score).sum() <= len(found):
                        fit[found] = np.maximum(fit[found], score)
                        rows.append((int(row), names[number], len(found) / len(templates[number]), int(found[0]), int(found[-1])))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64()),
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())], ["doc_id", "licence", "coverage", "first_word", "last_word"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, licence string, coverage double, first_word bigint, last_word bigint")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or printed in every document, to respect their terms."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))

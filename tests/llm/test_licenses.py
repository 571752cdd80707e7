"""Licences of a small made-up tree."""

import random

from trialframe.llm.licence_notices import common_notices
from trialframe.llm.licenses import file_licences, words_of

FILES = [
    (1, "a/LICENSE", "Released under the MIT License.\nAnd more words that follow it here."),
    (2, "a/b/c/x.py", "some code"), (3, "a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
    (4, "a/b/y.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"),
    (5, "z/q.py", "the license of this is unknown"), (6, None, None), (7, "a/r.py", ""), (7, "a/r.py", ""), (8, "top.py", "x"),
    (9, "ab/s.py", "licensed under cc by-nc 4.0"), (10, "k/license", "nothing known"), (None, "a/b/c", "t"),
]


def test_notices_and_inheritance(spark):
    files = spark.createDataFrame(FILES, "file long, path string, text string").repartition(3)
    got = file_licences(files, "file", "path", "text").collect()
    assert len(got) == len(FILES)
    assert {(r.file, r.licence, r.found_by, r.inherited_from) for r in got} == {
        (1, "MIT", "notice", None), (2, "Apache-2.0", "inherited", "a/b"), (3, "Apache-2.0", "notice", None),
        (4, "GPL-3.0", "notice", None), (5, None, "none", None), (6, None, "none", None), (7, "MIT", "inherited", "a"),
        (8, None, "none", None), (9, "CC-BY-NC-4.0", "notice", None), (10, None, "none", None), (None, "Apache-2.0", "inherited", "a/b")}
    assert file_licences(files.limit(0), "file", "path", "text").count() == 0


MIT_FILE = """// Copyright (c) 2020 The authors
//
// Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal
// in the Software without restriction, including without limitation the rights
// to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
// copies of the Software, and to permit persons to whom the Software is
// furnished to do so, subject to the following conditions:
//
// The above copyright notice and this permission notice shall be included in
// all copies or substantial portions of the Software.
//
// THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
// IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
// FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
// AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
// LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
// OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
// THE SOFTWARE.

int main() { return 0; }
"""
GPL_FILE = """#!/usr/bin/env python
# A tool for many things
# Copyright (C) 2019 The authors
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {0}General Public License as published by
# the Free Software Foundation; either version {1} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {0}General Public License for more details.

import sys
"""
MPL_FILE = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
let x = 1;
"""


def test_real_headers_titles_and_texts(spark):
    known = common_notices()
    whole = [(name, f"Copyright 2021 The authors\n\n{known[name][-1]}") for name in
             ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "AGPL-3.0", "ISC", "0BSD")]
    texts = [
        ("MIT", MIT_FILE), ("MIT", "MIT License\n\nCopyright (c) 2020 The authors"), ("GPL-2.0", GPL_FILE.format("", 2)),
        ("GPL-3.0", GPL_FILE.format("", 3)), ("LGPL-2.1", GPL_FILE.format("Lesser ", "2.1")), ("AGPL-3.0", GPL_FILE.format("Affero ", 3)),
        ("MPL-2.0", MPL_FILE), ("Apache-2.0", "x = 1\n# Licensed under the Apache License,\n# Version 2.0.\ny = 2"),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\nand so on"),
        (None, "The license of this program and the software in it are not known.\nNo version is public."), (None, "Sie kamen\nmit\nihm."), *whole]
    files = spark.createDataFrame([(i, f"d{i}/x.c", text) for i, (_, text) in enumerate(texts)], "file long, path string, text string")
    got = {r.file: r.licence for r in file_licences(files, "file", "path", "text").collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_full_texts_are_found_anywhere_in_a_long_file(spark):
    # A made-up manual in the words that licences use most, with every licence at its end or start.
    words = "the of and to a in program is that software you it this source code with as for on are may be or use".split()
    rng = random.Random(5)
    manual = "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(1200))
    known = {name: texts[-1] for name, texts in common_notices().items() if len(words_of(texts[-1])) > 1000}
    assert {"AGPL-3.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1"} <= known.keys()
    texts = [(name, text) for name, full in sorted(known.items()) for text in (f"{manual}\n{full}", f"{full}\n{manual}")]
    files = spark.createDataFrame([(i, f"d{i}/x.txt", text) for i, (_, text) in enumerate(texts)], "file long, path string, text string")
    got = {r.file: r.licence for r in file_licences(files.repartition(4), "file", "path", "text").collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_two_equally_good_notices(spark):
    files = spark.createDataFrame([(1, "x", "Licensed under the MIT License.\nLicensed under the ISC License."), (2, "x", "Licensed under the ISC License.")],
                                  "file long, path string, text string")
    assert {r.file: r.licence for r in file_licences(files, "file", "path", "text").collect()} == {1: "ISC", 2: "ISC"}

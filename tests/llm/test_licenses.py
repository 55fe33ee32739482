"""Licences found in files and inherited from directories, on a small made-up tree."""

from __future__ import annotations

from shelfscan.llm.licenses import TEMPLATES, file_licenses, full_texts


def test_statements_and_inheritance(spark):
    mit, apache = "Released under the MIT License.", "x\n# Licensed under the Apache License, Version 2.0.\ny"
    files = [("LICENSE", mit), ("a.txt", "text"), ("p/LICENSE.txt", apache), ("p/q/b.txt", None), ("p/q/c.txt", "Released under the MIT license"),
             ("p/q/r/COPYING", "no statement"), ("pq/d.txt", "the license of a poet is wide and free"), (None, mit), ("p/q/b.txt", None)]
    got = {r.path: (r.license, r.found_in) for r in file_licenses(spark.createDataFrame([(*f, "x") for f in files], "path string, text string, license string")).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"), "a.txt": ("MIT", ""), "p/LICENSE.txt": ("Apache-2.0", "p/LICENSE.txt"), "p/q/b.txt": ("Apache-2.0", "p"),
        "p/q/c.txt": ("MIT", "p/q/c.txt"), "p/q/r/COPYING": ("unknown", "p/q/r/COPYING"), "pq/d.txt": ("MIT", ""), None: (None, None)}


def test_every_template_finds_itself(spark):
    files = spark.createDataFrame([(f"{name}/f", text) for name, text in TEMPLATES.items()], "path string, text string")
    assert {r.path: r.license for r in file_licenses(files).collect()} == {f"{name}/f": name for name in TEMPLATES}
    assert file_licenses(files.limit(0)).count() == 0


def test_full_texts_headers_and_tags(spark):
    gpl = """# Shelf tools
# Copyright (C) 2020 A. Nobody
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
import os
"""
    files = {f"{name}/LICENSE": (f"Copyright (c) 2020 A. Nobody\n\n{text}", name) for name, text in full_texts()}
    files |= {"a.py": (gpl, "GPL-2.0"), "b.c": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */\r\nint x;", "MIT OR Apache-2.0"), "c": ("MIT License", "MIT"),
              "d": ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"), "e": ("BSD 3-Clause License", "BSD-3-Clause")}
    got = file_licenses(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in got.collect()} == {path: name for path, (_, name) in files.items()}


def test_an_unrecognised_license_file_ends_the_search(spark):
    files = [("LICENSE", "MIT License"), ("p/LICENSE", "You may read this on Sundays."), ("p/q/a.txt", "text"), ("b.txt", "text")]
    got = {r.path: (r.license, r.found_in) for r in file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": ("MIT", "LICENSE"), "p/LICENSE": ("unknown", "p/LICENSE"), "p/q/a.txt": ("unknown", "p"), "b.txt": ("MIT", "")}

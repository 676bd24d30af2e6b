"""Tests for licence detection, using synthetic notices based on standard licence wording."""

from pyspark.sql.functions import lit

from pulsemill.llm import jobs
from pulsemill.llm.licence_catalogue import RULES, SENTENCE_PATTERNS
from pulsemill.llm.licences import scan_licences
from tests.comparing import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, read_table_rows

BSD_GRANT = """ * Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, to deal in it without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """# This program is free software; you can redistribute it and/or modify it under the terms
# of the GNU {} Public License as published by the Free Software Foundation; either
# version {} of the License, or (at your option) any later version."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to these:

1. The origin of this software must not be misrepresented."""

NOTICES = {
    BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BINARY_CLAUSE + SOURCE_CLAUSE: (["All-Rights-Reserved"], "reserved"),
    BSD_GRANT
    + SOURCE_CLAUSE
    + "You must pay. "
    + BINARY_CLAUSE: (["All-Rights-Reserved"], "reserved"),
    MIT: (["MIT"], "permissive"),
    GNU.format("General", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU.format("Lesser General", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    GNU.format("Affero General", 3): (["AGPL-3.0-or-later"], "copyleft"),
    APACHE: (["Apache-2.0"], "permissive"),
    ZLIB: (["Zlib"], "permissive"),
    "All rights reserved. Its use is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "All rights reserved. Licensed under the GPL v2.": (["GPL-2.0-only"], "copyleft"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Made available under the terms of the Eclipse Public License v1.0": (
        ["EPL-1.0"],
        "copyleft",
    ),
    "Licensed under the EUPL. Data is shared under the ODbL.": (
        ["EUPL", "ODbL-1.0"],
        "copyleft",
    ),
    "Copy it under the terms of the GNU Free Documentation License.": (
        ["GFDL"],
        "copyleft",
    ),
    "Licensed under the Example Community Licence, version 2 or later.": (
        ["Unknown"],
        "unknown",
    ),
    "Released under the MIT License. Fonts are released under a commercial license.": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    "This file is distributed under the same license as the package.": ([], "unstated"),
    "Distributed under the GPL.": (["GPL-1.0-or-later"], "copyleft"),
    "RELEASED  UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "License: GPLv3": (["GPL-3.0-only"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under the Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY 4.0. Images are licensed under CC BY-NC-ND.": (
        ["CC-BY-4.0", "CC-BY-NC-ND"],
        "non_commercial",
    ),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "Tous droits réservés.": (["All-Rights-Reserved"], "reserved"),
    "This is not licensed under the MIT License.": ([], "unstated"),
    "At MIT we read the Apache License, Version 2.0, and got a driving licence.": (
        [],
        "unstated",
    ),
}


def test_detects_notices_even_at_end_of_long_text(spark):
    texts = [
        f"{generate_prose(n, 20_000 if n == 0 else 30)}\n{notice}"
        for n, notice in enumerate(NOTICES)
    ]
    rows = index_by_key(scan_licences(documents(spark, texts)), "doc_id")
    actual = {
        notice: (rows[n]["licences"], rows[n]["terms"])
        for n, notice in enumerate(NOTICES)
    }
    assert actual == NOTICES


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)


def test_handles_edge_case_texts_column_collisions_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("terms", lit(1))
    rows = scan_licences(docs).select("licences", "terms", "sentence_ids").collect()
    assert list(map(tuple, rows)) == [([], "unstated", [])] * len(EDGE_CASE_TEXTS)
    assert scan_licences(documents(spark, [])).collect() == []


def test_job_detects_expected_licences_in_sample(spark, sample):
    phrase_by_licence = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "GNU General Public License",
        "MIT": "MIT License",
    }
    rows = index_by_key(jobs.licence_report(spark, sample), "doc_id")
    for doc in read_table_rows(sample, "documents"):
        expected = [
            licence
            for licence, phrase in phrase_by_licence.items()
            if phrase in doc["text"]
        ]
        assert rows[doc["doc_id"]]["licences"] == ",".join(expected)

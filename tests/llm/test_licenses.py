"""Licence recognition."""

from __future__ import annotations

import re

from basketry.llm import licenses as L


def test_every_known_sentence_is_read(spark):
    for name, sentence in L.SENTENCES.items():
        assert re.search(L._TELLING, L._normalised(sentence)), name
    assert {i for _, ids in L.RULES for i in ids} <= set(L.SENTENCES)
    docs = spark.createDataFrame([(k, f"Before. {v}. After.") for k, v in L.SENTENCES.items()], "name string, text string")
    assert all(r.sentence_ids == [r.name] for r in L.recognise_licenses(docs).collect())


def test_licenses_from_texts_and_notices(spark):
    mit = "\n".join(f"# {L.SENTENCES[k]}." for k in ("MitGrant", "MitNotice", "MitWarranty")).replace(" the ", "\n#  the ")
    gpl = f"{L.SENTENCES['GplGrant']}, {L.SENTENCES['Version3OrLater']}."
    rows = [(1, "Copyright 2020 somebody\n\n" + mit, ["MIT"], []),
            (2, None, [], []), (3, "", [], []), (4, "A licence is a permission.", [], []),
            (5, "Heading\nReleased under the MIT license\nmore text", ["MIT"], []),
            (6, gpl, ["GPL-3.0-or-later"], []),
            (7, f"{L.SENTENCES['BsdGrant']}: see below. Licensed under CC BY-NC-SA 4.0; licensed under CC BY 4.0.",
             ["CC-BY-4.0", "CC-BY-NC-SA-4.0"], ["BsdGrant"]),
            (8, "word " * 50_000 + ". Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], [])]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {r.doc_id: (r.licenses, r.unmatched) for r in L.recognise_licenses(docs).collect()}
    assert found == {i: (licenses, rest) for i, _, licenses, rest in rows}


def test_versions_full_texts_and_names(spark):
    program = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
    fsf = "Public License as published by the Free Software Foundation"
    later = "of the License, or (at your option) any later version."
    cases = [
        (f"{program} Lesser General {fsf}; either version 2.1 {later}", ["LGPL-2.1-or-later"]),
        (f"{program} Library General {fsf}; either version 2 {later}", ["LGPL-2.0-or-later"]),
        (f"{program} General {fsf}, version 3.", ["GPL-3.0-only"]),
        (f"{program} General {fsf}; version 2 {later}", ["GPL-2.0-or-later"]),
        (f"{program} Affero General {fsf}, version 3.", ["AGPL-3.0-only"]),
        (f"{program} Lesser General {fsf}, version 2.1.", ["LGPL-2.1-only"]),
        (f"{program} General Public License version 2 as published by the Free Software Foundation.", ["GPL-2.0-only"]),
        ("Released under the GNU General Public License, version 3 or later.", ["GPL-3.0-or-later"]),
        ("   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble\n\n"
         f"{program} General {fsf}, either version 3 {later}", ["GPL-3.0-only"]),
        ("  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\nTERMS", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT\nint main;", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR BSD-3-Clause */",
         ["BSD-3-Clause", "GPL-2.0-or-later"]),
        ("Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Released under CC BY-NC 2.5.", ["CC-BY-NC-2.5"]),
        ("See https://creativecommons.org/licenses/by-nd/2.0/ for terms.", ["CC-BY-ND-2.0"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in L.recognise_licenses(docs).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}

"""Licence recognition by sentences and ordered rules.

A text is cut into sentences, normalised to lower-case letters and digits.
Known licence sentences turn into identifiers, and ordered rules read licences
off the sequence of identifiers: full licence texts first, then notices, so
that a sentence that several licences share counts for the one it belongs to.
Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

#: Licence sentences as their licences word them, by identifier.
SENTENCES = {
    "MitGrant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "MitNotice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "MitWarranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED",
    "IscGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "IscNotice": "provided that the above copyright notice and this permission notice appear in all copies",
    "BsdGrant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BsdSource": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "BsdBinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "BsdEndorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "ApacheNotice": "Licensed under the Apache License, Version 2.0",
    "ApacheTerms": "you may not use this file except in compliance with the License",
    "MitName": "under the MIT License",
    "BsdName": "under the BSD License",
    "Bsd3Name": "under the BSD 3-Clause License",
    "Bsd2Name": "under the BSD 2-Clause License",
    "GplGrant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "GplLibrary": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "GplAffero": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "Gpl3Name": "under the GNU General Public License, version 3",
    "Gpl2Name": "under the GNU General Public License, version 2",
    "Version3OrLater": "either version 3 of the License, or (at your option) any later version",
    "Version2OrLater": "either version 2 of the License, or (at your option) any later version",
    "MplNotice": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "EplNotice": "made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "PublicDomain": "dedicated to the public domain",
    "CcZero": "under CC0 1.0",
    "CcBy": "under CC BY 4.0",
    "CcBySa": "under CC BY-SA 4.0",
    "CcByNc": "under CC BY-NC 4.0",
    "CcByNd": "under CC BY-ND 4.0",
    "CcByNcSa": "under CC BY-NC-SA 4.0",
    "CcByNcNd": "under CC BY-NC-ND 4.0",
    "CcByLong": "under a Creative Commons Attribution 4.0 International License",
    "CcBySaLong": "under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CcByNcLong": "under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "AllRights": "All rights reserved",
}

#: GNU licences by SPDX name: their name in sentences, and versions with the dates of their full texts.
_GNU = {
    "GPL": ("General", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    "LGPL": ("Lesser General", {"2.1": "February 1999", "3": "29 June 2007"}),
    "LGPL-Library": ("Library General", {"2": "June 1991"}),
    "AGPL": ("Affero General", {"3": "19 November 2007"}),
}
_LATER = {"Later": ", or (at your option) any later version", "OrLater": " or later"}


def _gnu_notices() -> tuple[dict[str, str], list[tuple[str, list[str]]], list[tuple[str, list[str]]]]:
    """Sentences of GNU licences, the rules for full texts, and those for notices."""
    known, full, notices = {}, [], []
    for family, (words, versions) in _GNU.items():
        name, by = f"GNU {words} Public License", "as published by the Free Software Foundation"
        start = {"GPL": "GplGrant", "LGPL": "GplLibrary", "AGPL": "GplAffero"}.get(family, "GplOldLibrary")
        if start == "GplOldLibrary":
            known[start] = f"under the terms of the {name} {by}"
        for version, date in versions.items():
            spdx = f"{family.split('-')[0]}-{version if '.' in version else version + '.0'}"
            key = f"{family}{version}".replace("-", "").replace(".", "")
            later = f"Version{version.replace('.', '')}OrLater"
            known[later] = f"either version {version} of the License, or (at your option) any later version"
            known[f"{key}Text"] = f"{name} Version {version}, {date}"
            full += [(f"{spdx}-only", [f"{key}Text", start, later]), (f"{spdx}-only", [f"{key}Text"])]
            notices.append((f"{spdx}-or-later", [start, later]))
            forms = {"After": f"{name} {by}, version {version}", "AfterOf": f"{name} {by}, version {version} of the License",
                     "Inside": f"{name} version {version}", "InsideV": f"{name} v{version}",
                     "Before": f"version {version} of the {name}"}
            for form, sentence in forms.items():
                # The usual opening words belong to the sentence, or the shorter grant would be read first.
                openings = {"": "under the terms of the "} if form.startswith("After") else {"": ""}
                if form.startswith("After") and family == "GPL":
                    openings["Program"] = ("This program is free software: you can redistribute it and/or modify it "
                                           "under the terms of the ")
                if form == "Inside" and f"Gpl{version}Name" in SENTENCES and family == "GPL":
                    openings["Under"] = "under the "
                for opening, first in openings.items():
                    if opening != "Under":
                        known[f"{key}{form}{opening}"] = first + sentence
                        notices.append((f"{spdx}-only", [f"{key}{form}{opening}"]))
                    for end, tail in _LATER.items():
                        known[f"{key}{form}{opening}{end}"] = first + sentence + tail
                        notices.append((f"{spdx}-or-later", [f"{key}{form}{opening}{end}"]))
    return known, full, notices


_gnu_sentences, _gnu_texts, _gnu_rules = _gnu_notices()
SENTENCES |= {k: v for k, v in _gnu_sentences.items() if k not in SENTENCES}
SENTENCES["Apache2Text"] = "Apache License Version 2.0, January 2004"

#: Licences by SPDX name with the sentences that show them, first match first.
RULES = [
    ("Apache-2.0", ["Apache2Text", "ApacheNotice", "ApacheTerms"]),
    ("Apache-2.0", ["Apache2Text"]),
    *_gnu_texts,
    ("MIT", ["MitGrant", "MitNotice", "MitWarranty"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("ISC", ["IscGrant", "IscNotice"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("Apache-2.0", ["ApacheNotice", "ApacheTerms"]),
    ("Apache-2.0", ["ApacheNotice"]),
    *_gnu_rules,
    ("GPL-3.0-only", ["Gpl3Name"]),
    ("GPL-2.0-only", ["Gpl2Name"]),
    ("MPL-2.0", ["MplNotice"]),
    ("EPL-2.0", ["EplNotice"]),
    ("MIT", ["MitName"]),
    ("BSD-3-Clause", ["Bsd3Name"]),
    ("BSD-2-Clause", ["Bsd2Name"]),
    ("BSD", ["BsdName"]),
    ("Unlicense", ["Unlicense"]),
    ("CC0-1.0", ["CcZero"]),
    ("CC-BY-4.0", ["CcBy"]),
    ("CC-BY-SA-4.0", ["CcBySa"]),
    ("CC-BY-NC-4.0", ["CcByNc"]),
    ("CC-BY-ND-4.0", ["CcByNd"]),
    ("CC-BY-NC-SA-4.0", ["CcByNcSa"]),
    ("CC-BY-NC-ND-4.0", ["CcByNcNd"]),
    ("CC-BY-4.0", ["CcByLong"]),
    ("CC-BY-SA-4.0", ["CcBySaLong"]),
    ("CC-BY-NC-4.0", ["CcByNcLong"]),
    ("LicenseRef-public-domain", ["PublicDomain"]),
    ("LicenseRef-all-rights-reserved", ["AllRights"]),
]

#: Every known sentence holds one of these, so other sentences need no look-up.
_TELLING = "licen|copyright|permi|warrant|redistribut|public domain|under cc|rights reserved|endorse|creative ?commons|cc by"

#: Names of Creative Commons licences in normalised sentences, and the steps from there to SPDX names.
_COMMONS = (r"\b(?:cc|creative ?commons(?: org licenses)?) (?:by|attribution)"
            r"(?: (?:nc|non ?commercial|nd|no ?deriv(?:ative)?s|sa|share ?alike))* (?:1 0|2 0|2 5|3 0|4 0)\b")
_COMMONS_STEPS = [("^(cc|creative ?commons( org licenses)?) (by|attribution)", "CC-BY"), (" (nc|non ?commercial)", "-NC"),
                  (" (nd|no ?deriv(ative)?s)", "-ND"), (" (sa|share ?alike)", "-SA"), (r" (\d) (\d)$", "-$1.$2")]

#: The expression of an SPDX line, one name in it, and the steps from older names to present ones.
_SPDX_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?"
_SPDX_LINE = (rf"(?i)SPDX-License-Identifier:[ \t]*([( \t]*{_SPDX_NAME}[) \t]*"
              rf"(?:\b(?:AND|OR|WITH)[ \t]+[( \t]*{_SPDX_NAME}[) \t]*)*)")
_SPDX_STEPS = [(r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"), (r"^([AL]?GPL-[\d.]+)$", "$1-only")]


def _normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def sentences(text: Column) -> Column:
    """The normalised sentences of a text: split after . ! ? and at empty lines."""
    marked = F.regexp_replace(F.lower(text), r"[.!?][^\w\s]*\s+|\n\s*\n", "\n\n")
    return F.transform(F.split(marked, "\n\n"), lambda s: F.trim(F.regexp_replace(s, "[^a-z0-9]+", " ")))


def _rewritten(name: Column, steps: list[tuple[str, str]]) -> Column:
    for pattern, put in steps:
        name = F.regexp_replace(name, pattern, put)
    return name


def _spdx_names(text: Column) -> Column:
    """The licences in a text's SPDX lines; exceptions after WITH aren't licences."""
    lines = F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1))
    names = F.flatten(F.transform(lines, lambda s: F.regexp_extract_all(
        F.regexp_replace(s, rf"(?i)\bWITH[ \t]+{_SPDX_NAME}", ""), F.lit(_SPDX_NAME), F.lit(0))))
    return F.transform(F.filter(names, lambda n: ~F.upper(n).isin("AND", "OR", "NONE", "NOASSERTION")),
                       lambda n: _rewritten(n, _SPDX_STEPS))


def recognise_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licences that each whole text states.

    ``sentence_ids`` lists the known licence sentences in order, ``licenses``
    the distinct licences that the rules read off them or that SPDX lines and
    names of Creative Commons licences state, and ``unmatched`` the sentences
    that no rule used. A null or empty text has none of each.
    Columns of these names are replaced.
    """
    by_text = {_normalised(s): name for name, s in SENTENCES.items()}
    known = "|".join(sorted(by_text, key=len, reverse=True))
    names = F.create_map(*[F.lit(x) for pair in by_text.items() for x in pair])
    telling = F.filter(sentences(F.coalesce(F.col(text).cast("string"), F.lit(""))), lambda s: s.rlike(_TELLING))
    found = F.flatten(F.transform(telling, lambda s: F.regexp_extract_all(s, F.lit(rf"\b({known})\b"), F.lit(1))))
    commons = F.transform(F.flatten(F.transform(telling, lambda s: F.regexp_extract_all(s, F.lit(_COMMONS), F.lit(0)))),
                          lambda s: _rewritten(s, _COMMONS_STEPS))
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    held = docs.withColumns({"sentence_ids": F.transform(found, lambda s: names[s]),
                             "__named": F.concat(commons, _spdx_names(whole))})
    sequence = F.array_join(F.transform("sentence_ids", lambda s: F.concat(F.lit(" "), s, F.lit(" "))), "")
    for license_name, ids in RULES:
        sequence = F.replace(sequence, F.lit("".join(f" {i} " for i in ids)), F.lit(f" <{license_name}> "))
    return (held.withColumn("__read", F.when(F.size("sentence_ids") > 0, sequence).otherwise(""))
            .withColumn("licenses", F.array_sort(F.array_distinct(F.concat(
                F.regexp_extract_all("__read", F.lit("<([^>]+)>"), F.lit(1)), "__named"))))
            .withColumn("unmatched", F.regexp_extract_all("__read", F.lit(r" (\w+) "), F.lit(1)))
            .drop("__read", "__named"))

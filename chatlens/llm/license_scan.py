"""Licences stated in texts, recognised by their sentences.

A text's sentences are brought to a normal form and looked up among sentences
known from licence texts and notices.  The identifiers found, in the order of
the text, are matched against ordered rules; a rule asks for some sentences one
after another, others may stand between them.  Everything is built-in Spark
expressions.

NULL and empty texts state no licence.  Repeated rows get equal results.  Extra
columns are not carried.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of licence texts and notices, in normal form, and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-keep",
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under the apache license version 2 0 the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl3-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "licensed under cc by 4 0": "cc-by-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-notice",
    "all rights reserved": "all-rights",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-notice",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "0bsd-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-notice",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-notice",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-notice",
}

# Licences that one notice states: SPDX name by sentence identifier.
NOTICES = {
    "mit-notice": "MIT", "apache-notice": "Apache-2.0", "isc-notice": "ISC", "0bsd-notice": "0BSD", "unlicense-notice": "Unlicense",
    "mpl2-notice": "MPL-2.0", "zlib-notice": "Zlib", "epl1-notice": "EPL-1.0", "epl2-notice": "EPL-2.0", "cc0-notice": "CC0-1.0",
    "bsd2-notice": "BSD-2-Clause", "bsd3-notice": "BSD-3-Clause", "bsl-notice": "BSL-1.0",
    "gpl3-notice": "GPL-3.0-only", "gpl3-later": "GPL-3.0-or-later", "gpl2-later": "GPL-2.0-or-later",
    "cc-by-nc-notice": "CC-BY-NC-4.0", "cc-by-notice": "CC-BY-4.0", "cc-by-sa-notice": "CC-BY-SA-4.0"}

# The opening of a notice that names its licence, in normal form; what follows is the licence's name.
OPENING = (r"^(?:(?:this|the) (?:\w+ ){1,6}(?:is|are) )?(?:licensed|released|distributed|published|provided|made available|available) "
           r"under (?:the terms of )?(?:the |an? )?")
NAMES = {
    "mit-notice": ["mit license", "mit"],
    "apache-notice": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "isc-notice": ["isc license"], "unlicense-notice": ["unlicense"], "zlib-notice": ["zlib license"], "0bsd-notice": ["0bsd license"],
    "mpl2-notice": ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0", "mpl 2 0"],
    "epl1-notice": ["eclipse public license version 1 0", "eclipse public license v1 0", "eclipse public license 1 0", "epl 1 0",
                    "eclipse public license v1 0 which accompanies this distribution"],
    "epl2-notice": ["eclipse public license version 2 0", "eclipse public license v2 0", "eclipse public license 2 0", "epl 2 0",
                    "eclipse public license 2 0 which accompanies this distribution",
                    "eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0"],
    "cc0-notice": ["cc0", "cc0 1 0", "cc0 1 0 universal", "cc0 license", "cc0 1 0 universal license", "creative commons zero v1 0 universal",
                   "creative commons cc0 1 0 universal public domain dedication"],
    "bsd2-notice": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "bsd3-notice": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "bsl-notice": ["boost software license version 1 0"],
}


def _add_gnu_licences() -> None:
    for short, full, versions in (("gpl", "gnu general public license", ("2.0", "3.0")), ("agpl", "gnu affero general public license", ("3.0",)),
                                  ("lgpl", "gnu lesser general public license", ("2.1", "3.0"))):
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ")
            only, later = f"{short}{number}-notice".replace(" ", ""), f"{short}{number}-later".replace(" ", "")
            NOTICES[only], NOTICES[later] = f"{short.upper()}-{version}-only", f"{short.upper()}-{version}-or-later"
            dotted = version.replace(".", " ")
            names = [f"{name} {mark}{n}" for name in (full, short, f"gnu {short}") for mark in ("version ", "v", "") for n in {number, dotted}]
            names += [f"{short}v{number}"]
            NAMES[only] = names + [f"{name} only" for name in names] + [f"{name} license" for name in names if full not in name]
            NAMES[later] = [f"{name} {end}" for name in names for end in ("or later", "or any later version", "or at your option any later version")]
            for kind in ("program", "library", "software", "file"):
                # The semicolon or colon after "free software" may end a sentence.
                for start in ("", f"this {kind} is free software "):
                    terms = f"{start}you can redistribute it and or modify it under the terms of the {full}"
                    SENTENCES[f"{terms} as published by the free software foundation either version {number} of the license or at your option any later version"] = later
                    SENTENCES[f"{terms} version {number} as published by the free software foundation"] = only
                    SENTENCES[f"{terms} as published by the free software foundation version {number} of the license"] = only


def _add_creative_commons() -> None:
    words = {"by": ["attribution"], "nc": ["noncommercial"], "sa": ["sharealike"], "nd": ["noderivatives", "noderivs"]}
    for code in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
        long = [" ".join([*(words[part][0] for part in code.split("-")[:-1]), last]) for last in words[code.split("-")[-1]]]
        for version in ("2.0", "2.5", "3.0", "4.0"):
            notice = f"cc-{code}-notice" if version == "4.0" else f"cc-{code}-{version}-notice"
            NOTICES[notice] = f"CC-{code.upper()}-{version}"
            number = version.replace(".", " ")
            names = [f"cc {code.replace('-', ' ')} {number}", *(f"creative commons {name} {number}{area}" for name in long
                                                                for area in ("", " international", " unported", " generic"))]
            NAMES[notice] = names + [f"{name} license" for name in names]


_add_gnu_licences()
_add_creative_commons()

for _notice, _name in NOTICES.items():
    NAMES.setdefault(_notice, []).append(re.sub(r"[^a-z0-9]+", " ", _name.lower()))

# Tags before a licence's name; they count as the opening of a notice.
TAG = r"(?im)(?:SPDX-License-Identifier|^[^\p{L}\p{N}\n]*Licen[sc]e)[ \t]*:[ \t]*"

# Sentence sequences that state a licence.  A rule is dropped where a later one of its licence family matches too.
RULES = [
    ("MIT", "mit", ["mit-grant", "mit-keep"]),
    ("Apache-2.0", "apache", ["apache-comply", "apache-copy"]),
    ("BSD-2-Clause", "bsd", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", "bsd", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
]
# Licence texts themselves often reserve all other rights, so this counts only where no licence is stated.
RESERVED = "LicenseRef-All-Rights-Reserved"

# Every known sentence holds one of these, so other texts need no cutting into sentences.
HINT = r"(?i)licen[sc]e|copyright|redistribut|permission|rights\s+reserved|free\s+software|unencumbered|(?:released|distributed|published|provided|available)\s+under"


def _literal_map(entries: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(entries.items())])


def sentence_ids(pieces: Column) -> Column:
    """Identifiers of the known sentences among text pieces, in order.

    What follows the opening of a notice has to begin with a licence's name, or with
    several joined by "or" or "and".  A name with the word "license" is a heading.
    """
    names = {name: notice for notice, found in NAMES.items() for name in found}
    names |= {re.sub(OPENING, "", s): i for s, i in SENTENCES.items() if re.match(OPENING, s)}
    headings = {name: notice for name, notice in names.items() if "license" in name}
    known = _literal_map(headings | {s: i for s, i in SENTENCES.items() if not re.match(OPENING, s)})
    # Longer names first, so that none is taken for its own beginning.
    name = f"({'|'.join(sorted(names, key=len, reverse=True))})(?= |$)"
    listed = F.lit(f"(?:^under (?:either (?:of )?(?:the )?)?| (?:or|and) (?:the )?){name}")
    normal = F.transform(pieces, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    found = F.transform(normal, lambda s: F.when(s.rlike(OPENING), F.transform(
        F.regexp_extract_all(F.regexp_replace(s, OPENING, "under "), listed, 1), lambda n: F.try_element_at(_literal_map(names), n))).otherwise(
        F.array(F.try_element_at(known, s))))
    return F.filter(F.flatten(found), lambda i: i.isNotNull())


def stated(*cuts: Column) -> Column:
    """Licences stated in any of several sequences of sentence identifiers, each from another cut of one text."""
    lines = [F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")) for ids in cuts]
    hit = [F.greatest(F.lit(False), *(line.rlike(".*".join(f" {i} " for i in rule)) for line in lines)) for _, _, rule in RULES]
    licences = []
    for k, (name, family, _) in enumerate(RULES):
        outdone = [hit[j] for j in range(k + 1, len(RULES)) if RULES[j][1] == family]
        licences.append(F.when(hit[k] & ~F.greatest(F.lit(False), F.lit(False), *outdone), F.lit(name)))
    ids = F.array_distinct(F.concat(*cuts))
    by_notice = F.transform(ids, lambda i: F.try_element_at(_literal_map(NOTICES), i))
    found = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*licences), by_notice))))
    return F.when((F.size(found) == 0) & F.array_contains(ids, "all-rights"), F.array(F.lit(RESERVED))).otherwise(found)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the known licence sentences in order, and the licences (SPDX names) they state.

    A sentence ends at its full stop or colon, or at an empty line; notices that
    fill a line of their own are found without a full stop, too.  The text is cut in
    both ways: ``sentences`` come from the cut that finds more, ``licenses`` from both.
    """
    hinted = F.when(F.col("text").rlike(HINT), F.regexp_replace("text", TAG, "Licensed under ")).otherwise("")
    by_sentence = sentence_ids(F.split(hinted, r"(?<=[.:;!?])\s+|\n\s*\n"))
    by_line = sentence_ids(F.split(hinted, r"\n|(?<=[.:;!?])\s+"))
    cuts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), by_sentence.alias("a"), by_line.alias("b"))
    return cuts.select("doc_id", F.when(F.size("a") >= F.size("b"), F.col("a")).otherwise(F.col("b")).alias("sentences"),
                       F.when(F.size("a") + F.size("b") > 0, stated(F.col("a"), F.col("b"))).otherwise(
                           F.array().cast("array<string>")).alias("licenses"))

"""Licences named in texts, recognised sentence by sentence.

A text is read as words (lower case, only letters and digits), so line breaks, comment
signs and punctuation do not matter. Known sentences of licence texts, their standard headers and
short notices are found in it, with whatever names of holders and products they hold.
Rules then run over the sequence of identifiers: each lists the sentences that make a
licence in their order, and the first rule that matches at a place wins, so a full licence
text is told from a short notice. The version that a sentence holds completes the
licence's name.

A notice may name several licences: one that follows another after "or" or "and" counts
too. So do the identifiers of SPDX lines, and a licence's name that has a line for itself. Texts
without any telling word are passed over.

Defined results: a null or empty text has no licences; repeated rows get equal results;
other columns are carried along (an existing ``licences`` is replaced).
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.llm.arrow_columns import with_arrow_column

#: Creative Commons licences by the words that name their terms.
_CC_TERMS = {
    "BY-NC-SA": ["noncommercial", "sharealike"],
    "BY-NC-ND": ["noncommercial", "noderivatives"],
    "BY-NC": ["noncommercial"],
    "BY-SA": ["sharealike"],
    "BY-ND": ["noderivatives"],
    "BY": [],
}
_TERM = {"noncommercial": "non ?commercial", "sharealike": "share ?alike", "noderivatives": "no ?deriv(?:ative)?s?(?: works)?"}


def _cc(terms: str) -> str:
    """Pattern of a Creative Commons licence's long name up to its version."""
    return " ".join(["creative commons attribution", *(_TERM[t] for t in _CC_TERMS[terms])])


#: Names by which notices call a licence; ``#`` is a version.
NAMES = {
    "mit": ["(?:mit|expat)(?: x11)? license"],
    "apache": ["apache(?: software)?(?: public)? license(?: version)?(?: #)?", "apache #(?: license)?"],
    "lgpl": ["gnu (?:lesser|library)(?: general)? public license(?: version)?(?: #)?", "(?:gnu )?lgpl(?: version)? ?#"],
    "agpl": ["gnu affero general public license(?: version)?(?: #)?", "(?:gnu )?agpl(?: version)? ?#"],
    "gpl": ["gnu general public license(?: version)?(?: #)?", "(?:gnu )?gpl(?: version)? ?#"],
    "mpl": ["mozilla public license(?: version| v)?(?: #)?", "mpl(?: version)? ?#"],
    "isc": ["isc license"],
    "epl": ["eclipse public license(?: version| v)?(?: #)?"],
    "bsl": ["boost software license(?: version)?(?: #)?"],
    "zlib": ["zlib license"],
    "unlicense": ["(?:the )?unlicense"],
    "bsd-2": ["(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: simplified)? license"],
    "bsd-3": ["(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: (?:new|revised))?(?: or revised)? license"],
    **{
        f"cc-{terms.lower()}": [f"cc {terms.lower().replace('-', ' ')}(?: #)?(?: license)?", f"{_cc(terms)}(?: #)?(?: (?:international|unported|generic))?(?: public)?(?: license)?"]
        for terms in _CC_TERMS
    },
}
#: Identifiers that stand in SPDX lines.
SPDX = {
    "mit": ["mit"], "isc": ["isc"], "zlib": ["zlib"], "unlicense": ["unlicense"], "bsd-2": ["bsd 2 clause"], "bsd-3": ["bsd 3 clause"],
    **{name: [f"{name} #(?: only| or later)?"] for name in ("apache", "lgpl", "agpl", "gpl", "mpl", "epl", "bsl")},
    **{f"cc-{terms.lower()}": [f"cc {terms.lower().replace('-', ' ')} #"] for terms in _CC_TERMS},
}
#: Known sentences as patterns over words, by identifier; ``*`` is a name of some words.
SENTENCES = {
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-condition": ["the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and non ?infringement"],
    "isc-grant": ["permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "0bsd-grant": ["permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"],
    "isc-as-is": ["the software is provided as is and * disclaims? all warranties with regard to this software including all implied warranties of merchantability and fitness"],
    "unlicense-text": ["this is free and unencumbered software released into the public domain"],
    "bsl-grant": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "apache-title": ["apache license version # january 2004"],
    "apache-obtain": ["you may obtain a copy of the license at"],
    **{
        f"{short}-free": [
            f"(?:this )?[^ ]+ is free software you can redistribute it and or modify it under the terms of the {name} public license{version}"
            for version in (
                " as published by the free software foundation(?: either)? version #(?: only)?(?: of the license)?(?: or at your option any later version)?",
                "(?: version)? # (?:only )?as published by the free software foundation",
            )
        ]
        for short, name in (("lgpl", "gnu (?:lesser|library) general"), ("agpl", "gnu affero general"), ("gpl", "gnu general"))
    },
    **{
        f"{short}-title": [f"{name} public license version # (?:\\d+ )?(?:february|june|november) \\d{{4}}"]
        for short, name in (("lgpl", "gnu (?:lesser|library) general"), ("agpl", "gnu affero general"), ("gpl", "gnu general"))
    },
    "mpl-title": ["mozilla public license version #(?= 1 definitions)"],
    "mpl-source": ["this source code form is subject to the terms of the mozilla public license(?: version| v)? #"],
    **{f"cc-{terms.lower()}-title": [f"{_cc(terms)} # international public license"] for terms in _CC_TERMS},
    "bsd-conditions": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following acknowledge?ment"],
    "bsd-names": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "neither the names? of * nor the names? of * may be used to endorse or promote products derived from this software without specific prior written permission",
        "the names? of * may not be used to endorse or promote products derived from this software without specific prior written permission",
    ],
}
_LICENCE = {
    "mit": "MIT", "apache": "Apache", "lgpl": "LGPL", "agpl": "AGPL", "gpl": "GPL", "mpl": "MPL", "isc": "ISC",
    "epl": "EPL", "bsl": "BSL", "zlib": "Zlib", "unlicense": "Unlicense", "bsd-2": "BSD-2-Clause", "bsd-3": "BSD-3-Clause", **{f"cc-{terms.lower()}": f"CC-{terms}" for terms in _CC_TERMS},
}
#: Licences by the sequence of their sentences; earlier rules win.
RULES = [
    ("MIT", ["mit-notice", "mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant", "isc-as-is"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSD-4-Clause", ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-conditions", "bsd-source", "bsd-binary"]),
    ("Apache", ["apache-title", "apache-notice", "apache-obtain"]),
    ("Apache", ["apache-title"]),
    ("Apache", ["apache-notice", "apache-obtain"]),
    ("Unlicense", ["unlicense-text"]),
    ("BSL", ["bsl-notice", "bsl-grant"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("MPL", ["mpl-title", "mpl-source"]),
    ("MPL", ["mpl-title"]),
    ("MPL", ["mpl-source"]),
    *((_LICENCE[x], rule) for x in ("lgpl", "agpl", "gpl") for rule in ([f"{x}-title", f"{x}-free"], [f"{x}-title"], [f"{x}-free"])),
    *((f"CC-{x}", [f"cc-{x.lower()}-title"] * n) for x in _CC_TERMS for n in (2, 1)),
    *((licence, [f"{name}-{kind}"]) for name, licence in _LICENCE.items() for kind in ("notice", "heading")),
]
_VERSIONED = ("Apache", "LGPL", "AGPL", "GPL", "MPL", "EPL", "BSL", "CC-")
_NOTICE = (
    "(?:licensed|released|distributed|published|(?:made )?available) under "
    "(?:the terms of )?(?:either )?(?:of )?(?:the |an? )?"
)
_ALSO = "(?:or|and) (?:under )?(?:the terms of )?(?:the |an? )?"
#: What may stand beside a licence's name in a heading.
_BEFORE_HEADING, _AFTER_HEADING = re.compile(r"[\W_]*\Z"), re.compile(r"[^\w\n]*(?:\(\w+\)[^\w\n]*)?(?:\n|\Z)")


def _pattern(sentence: str) -> str:
    """A sentence as a regular expression over words with one space between them."""
    return sentence.replace("*", "(?:[^ ]+ ){0,15}?[^ ]+").replace("#", r"v?\d{1,2}(?: \d(?![^ ]))?")


def _known() -> tuple[re.Pattern, list[str]]:
    """One expression for all sentences, with a group for each identifier in the list."""
    one_of = lambda listed: "|".join(f"({'|'.join(map(_pattern, patterns))})" for patterns in listed.values())
    groups = [("notice", _NOTICE, NAMES), ("also", _ALSO, NAMES), ("notice", "spdx license identifier ", SPDX), ("also", "(?:or|and) ", SPDX), ("heading", "(?:the )?", NAMES)]
    named = [f"{start}(?:{one_of(names)})" for _, start, names in groups]
    identifiers = [*SENTENCES, *(f"{name}-{kind}" for kind, _, names in groups for name in names)]
    return re.compile(f"(?<![^ ])(?:{'|'.join([one_of(SENTENCES), *named])})(?![^ ])"), identifiers


_SENTENCE, _IDENTIFIERS = _known()
_VERSION = re.compile(r"(?<![^ vl])\d{1,2}(?: \d)?(?![^ ])")
#: What a notice says of its subject, before it.
_SUBJECT = re.compile(r"\b(?:this|the)\s+(?:[\w-]+\s+){1,3}?(?:is|are)\s+(?:dual[\s-])?$", re.I)
_TELLING = re.compile(r"licen[cs]e|permission|redistribut|warrant|copyright|unencumbered", re.I)
_WORD = re.compile(r"[^\W_]+")
LICENCES = T.ArrayType(
    T.StructType(
        [T.StructField("licence", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
    )
)


def known_sentences(text: str) -> list[tuple[str, list[str], int, int]]:
    """Identifier, numbers, start and end of the known sentences in a text, in order."""
    words, begins, ends, size = [], [], [], 0
    for m in _WORD.finditer(text):
        word = m.group().lower().replace("licence", "license")
        words.append(word)
        begins.append((size, m.start()))
        ends.append(m.end())
        size += len(word) + 1
    found, before = [], None
    for m in _SENTENCE.finditer(" ".join(words)):
        name = _IDENTIFIERS[m.lastindex - 1]
        if name.endswith("-also"):
            if before != m.start() - 1:
                continue
            name = name.removesuffix("also") + "notice"
        first, last = (bisect_right(begins, (at, len(text))) - 1 for at in (m.start(), m.end() - 1))
        start = begins[first][1]
        if name.endswith("-heading"):  # the name must have its line for itself
            line = text.rfind("\n", 0, start) + 1
            if not _BEFORE_HEADING.match(text, line, start) or not _AFTER_HEADING.match(text, ends[last]):
                continue
        if name.endswith("-notice"):
            if before != m.start() - 1 and (subject := _SUBJECT.search(text, max(0, start - 80), start)):
                start = subject.start()
            before = m.end()
        version = _VERSION.search(m.group())
        found.append((name, version.group().split() if version else [], start, ends[last]))
    return found


def licences(text: str | None) -> list[dict]:
    """Licences of a text with the range of code points that names them."""
    if not text or not _TELLING.search(text):
        return []
    sentences, out, at = known_sentences(text), [], 0
    names = [s[0] for s in sentences]
    while at < len(names):
        for licence, rule in RULES:
            if names[at : at + len(rule)] == rule:
                version = next((".".join(s[1]) for s in sentences[at : at + len(rule)] if s[1]), "")
                named = f"{licence}-{version}" if version and licence.startswith(_VERSIONED) else licence
                start = sentences[at][2]
                if at and names[at - 1].endswith("-heading") and out and out[-1]["licence"] == named:
                    start = out.pop()["start"]  # a heading and the text below it are one
                out.append({"licence": named, "start": start, "end": sentences[at + len(rule) - 1][3]})
                at += len(rule) - 1
                break
        at += 1
    return out


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licences``: name, start and end (exclusive) of each licence, in text order."""
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return with_arrow_column(
        docs, "licences", LICENCES, F.col(text_col).cast("string"), lambda: lambda texts: pa.array(map(licences, texts.to_pylist()), kind)
    )

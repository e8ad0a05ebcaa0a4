"""Licence scan by sentence rules.

A text is cut into sentences. Each sentence is normalised (lower case, words separated by
single blanks, so that line wraps and comment marks vanish) and mapped to the identifiers of
the licence sentences it holds: clauses of licence texts (``mit-grant``, ``keep-source``) or
licences it grants by name (``named:MIT``). The sequence of identifiers is then matched against
ordered rules, the most specific first: three clauses that are also found in a longer licence
count as the shorter one only where the longer one doesn't fit. Any other sentence between two
clauses separates them; lines of copyright holders and bare numbers don't. Long licences are known
by clauses from their beginning to their end, with their other sentences in between; the sample notice
of their appendix belongs to them and is no grant of its own.

A NULL or empty text has no licences. Ids may be NULL or repeated: one output row for each input row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts

#: Clauses of licence texts, as patterns over a normalised sentence.
CLAUSES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "keep-notice": r"the above copyright notice and this permission notice\b.{0,80} shall be included in all copies",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose"
                 r".{0,200} appear in all copies",
    "free-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose"
                  r"(?!.{0,200} appear in all copies)",
    "as-is": r"the software is provided as is",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "keep-source": r"redistributions of source code must retain",
    "keep-binary": r"redistributions in binary form must reproduce",
    "credit-in-ads": r"all advertising materials mentioning features or use of this software",
    "no-endorsement": r"(?:neither the names? of|the names? of).{0,200} (?:endorse or promote|promote or endorse)",
    "holders-as-is": r"this software is provided by .{0,200}\bas is\b",
    "no-liability": r"in no event shall ",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost-notice": r"the copyright notices in the software and this entire statement",
    "public-domain": r"this is free and unencumbered software released into the public domain",
    "zlib-as-is": r"this software is provided as is without any express or implied warranty",
    "zlib-no-liability": r"in no event will the authors? be held liable",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-marked": r"altered source versions must be plainly marked as such",
    "zlib-notice": r"this notice may not be removed or altered from any source distribution",
    "epl-scope": r"the accompanying program is provided under the terms of this eclipse public license",
    "epl-copyright": r"each contributor hereby grants recipient a non exclusive worldwide royalty free copyright license",
    "epl-patents": r"each contributor hereby grants recipient a non exclusive worldwide royalty free patent license",
    "epl1-object": r"a contributor may choose to distribute the program in object code form under its own license agreement",
    "epl2-source": r"the program must also be made available as source code",
    "epl-as-is": r"the program is provided on an as is basis",
    "apache-terms": r"license shall mean the terms and conditions for use reproduction and distribution",
    "apache-copyright": r"each contributor hereby grants to you a perpetual .{0,80} copyright license",
    "apache-patents": r"each contributor hereby grants to you a perpetual .{0,120} patent license",
    "apache-copies": r"you may reproduce and distribute copies of the work or derivative works thereof",
    "apache-warranty": r"while redistributing the work or derivative works thereof you may choose to offer",
    "gpl1-scope": r"this license agreement applies to any program or other work which contains a notice",
    "gpl2-scope": r"this license applies to any program or other work which contains a notice",
    "lgpl2-scope": r"this license agreement applies to any software library which contains a notice",
    "lgpl21-scope": r"this license agreement applies to any software library or other program which contains a notice",
    "gnu-copies": r"you may copy and distribute verbatim copies of the (?:program|library) s",
    "gpl3-scope": r"this license refers to version 3 of the gnu general public license",
    "agpl3-scope": r"this license refers to version 3 of the gnu affero general public license",
    "gnu3-copies": r"you may convey verbatim copies of the program s source code",
    "gnu3-changes": r"you may convey a work based on the program",
    "agpl3-network": r"your modified version must prominently offer all users interacting with it remotely",
    "gnu-no-liability": r"in no event unless required by applicable law or agreed to in writing will any copyright holder",
    "lgpl3-scope": r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3",
    "lgpl3-exception": r"you may convey a covered work under sections 3 and 4 of this license",
    "lgpl3-proxy": r"a proxy can decide whether future versions of the gnu lesser general public license shall apply",
    "mpl1-grant": r"the initial developer hereby grants you a world wide royalty free non exclusive license",
    "mpl1-as-is": r"covered code is provided under this license on an as is basis",
    "mpl11-portions": r"initial developer may designate portions of the covered code as multiple licensed",
    "mpl-grant": r"each contributor hereby grants you a world wide royalty free non exclusive license",
    "mpl2-source": r"all distribution of covered software in source code form",
    "mpl2-as-is": r"covered software is provided under this license on an as is basis",
    "mpl2-secondary": r"if you choose to distribute source code form that is incompatible with secondary licenses",
    "cc0-waiver": r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    "cc0-fallback": r"affirmer hereby grants to each affected person a royalty free",
    "cc0-no-party": r"affirmer understands and acknowledges that creative commons is not a party",
    "cc-grant": r"licensor hereby grants you a worldwide royalty free",
    "cc-no-liability": r"in no event will (?:the )?licensor be liable to you",
    "cc-end": r"nothing in this public license constitutes or may be interpreted as a limitation upon"
              r"|this license constitutes the entire agreement between the parties with respect to the work",
    "appendix": r"how to apply (?:these terms to your new|the apache license to your work)",
}

#: Licences by the identifiers of their clauses. The first rule that fits at a place wins.
RULES = [
    ("BSD-4-Clause", "bsd-grant keep-source keep-binary credit-in-ads no-endorsement holders-as-is no-liability"),
    ("BSD-3-Clause", "bsd-grant keep-source keep-binary no-endorsement holders-as-is no-liability"),
    ("BSD-2-Clause", "bsd-grant keep-source keep-binary holders-as-is no-liability"),
    ("MIT", "mit-grant keep-notice as-is no-liability"),
    ("MIT-0", "mit-grant as-is no-liability"),
    ("ISC", "isc-grant as-is no-liability"),
    ("0BSD", "free-grant as-is no-liability"),
    ("BSL-1.0", "boost-grant boost-notice as-is no-liability"),
    ("Unlicense", "public-domain"),
]

#: Long licences in the same way; other sentences may stand between their clauses.
LONG_RULES = [
    ("Apache-2.0", "apache-terms apache-copyright apache-patents apache-copies apache-warranty"),
    ("AGPL-3.0-only", "agpl3-scope gnu3-copies gnu3-changes agpl3-network gnu-no-liability"),
    ("GPL-3.0-only", "gpl3-scope gnu3-copies gnu3-changes gnu-no-liability"),
    ("GPL-2.0-only", "gpl2-scope gnu-copies gnu-no-liability"),
    ("GPL-1.0-only", "gpl1-scope gnu-copies gnu-no-liability"),
    ("LGPL-3.0-only", "lgpl3-scope lgpl3-exception lgpl3-proxy"),
    ("LGPL-2.1-only", "lgpl21-scope gnu-copies gnu-no-liability"),
    ("LGPL-2.0-only", "lgpl2-scope gnu-copies gnu-no-liability"),
    ("MPL-2.0", "mpl-grant mpl2-source mpl2-as-is mpl2-secondary"),
    ("MPL-1.1", "mpl1-grant mpl-grant mpl1-as-is mpl11-portions"),
    ("EPL-2.0", "epl-scope epl-copyright epl-patents epl2-source epl-as-is"),
    ("EPL-1.0", "epl-scope epl-copyright epl-patents epl1-object epl-as-is"),
    ("Zlib", "zlib-as-is zlib-no-liability zlib-grant zlib-origin zlib-marked zlib-notice"),
    ("Zlib", "zlib-grant zlib-origin zlib-marked zlib-notice"),
    ("CC0-1.0", "named:CC0 cc0-waiver cc0-fallback cc0-no-party"),
    ("CC0-1.0", "cc0-waiver cc0-fallback cc0-no-party"),
]
#: The other Creative Commons texts differ in their names (``text:CC-BY-4.0``).
COMMONS_CLAUSES = "cc-grant cc-no-liability cc-end"

#: Names of licences, as patterns over a normalised sentence. Longer names come before those they start with.
NAMES = {
    "MIT-0": r"mit 0|mit no attribution",
    "MIT": r"(?:mit|expat)(?: x11)?",
    "Apache": r"apache(?: software)?",
    "AGPL": r"(?:gnu )?(?:agpl|affero general public)",
    "LGPL": r"(?:gnu )?(?:lgpl|(?:lesser|library) general public)",
    "GPL": r"(?:gnu )?(?:gpl|general public)",
    "MPL": r"mpl|mozilla public",
    "EPL": r"epl|eclipse public",
    "BSD-4-Clause": r"bsd 4 clause|(?:4|four) clause bsd|original bsd",
    "BSD-3-Clause": r"bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
    "BSD-2-Clause": r"bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd",
    "0BSD": r"0bsd|(?:bsd )?zero clause(?: bsd)?",
    "BSD": r"bsd",
    "ISC": r"isc",
    "Zlib": r"zlib",
    "BSL": r"boost software",
    "Unlicense": r"unlicense",
    "CC0": r"cc ?0|creative commons zero",
    **{f"CC-{code}": rf"(?:cc|creative commons) (?:{code.lower().replace('-', ' ')}|{words})" for code, words in {
        "BY-NC-SA": "attribution non ?commercial share ?alike",
        "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s",
        "BY-NC": "attribution non ?commercial",
        "BY-SA": "attribution share ?alike",
        "BY-ND": "attribution no ?deriv(?:ative)?s",
        "BY": "attribution",
    }.items()},
}
VERSIONED = {"Apache", "AGPL", "LGPL", "GPL", "MPL", "EPL", "BSL", "CC0"} | {n for n in NAMES if n.startswith("CC-")}
GNU = {"AGPL", "LGPL", "GPL"}

#: A text without any of these, in lower case, holds no licence sentence.
HINTS = ("licen", "permission", "redistribut", "provided", "in no event", "advertising", "endorse", "unencumbered",
         "released", "distributed", "published", "available", "how to apply", "affirmer", "attribution",
         "misrepresented", "altered source", "may not be removed", "the copyright notices")

SENTENCE_END = re.compile(r"(?<!\bv)[.!?][\"')\]]*(?=\s|$)|\n[^\w\n]*(?=\n)")
GAP = re.compile(r"[^\w.+]+|\.(?!\d)")
PASSED_OVER = re.compile(r"(?:copyright\b.*|all rights reserved|[\d\W]*)$", re.DOTALL)
CLAUSE = [(name, re.compile(rf"\b{pattern}")) for name, pattern in CLAUSES.items()]
GRANT = re.compile(r"(?<!\bnot )(?<!\bnever )\b(?:(?:licen[sc]ed|released|distributed?|published|available|provided|offered|"
                   r"used?|modify it) under|spdx licen[sc]e identifier)\b")
LINK = re.compile(r"(?: (?:the|an?|terms|conditions|and|or|of|either|both|with|licen[sc]es?)\b)*(?: |$)")
NAME = re.compile("(?:" + "|".join(f"({pattern})" for pattern in NAMES.values()) + r")(?=v?\d|\b)")
VERSION = re.compile(r"(?: (?:public )?licen[sc]e)?(?: as published by the free software foundation)?(?: either)?"
                     r"(?: version)? ?v?(\d(?:\.\d)?)(?![\w.])"
                     r"(\+| or later| (?:of the licen[sc]e )?or (?:at your option )?any later version)?")
TITLE = re.compile(r"(?:the )?(?=(?:\S+ ){0,9}?licen[sc]e\b)")
DATE = (r"(?:\d\d? )?(?:january|february|march|april|may|june|july|august|september|october|november|december)"
        r"(?: \d\d?(?:st|nd|rd|th)?)? \d{4}")
TITLE_END = re.compile(rf"(?: (?:international|unported|generic))?(?: (?:public )?licen[sc]e)?(?: (?:mit|isc))?(?: {DATE})?"
                       r"(?: https? www.apache.org licenses)?$")
#: Where a Creative Commons text says which one it is: by its heading, since version 4.0 in its first sentence.
COMMONS_TEXT = re.compile(r"(?:(?:creative commons )?(?:legal code )?(?=attribution[a-z ]* [123]\.\d(?: unported| generic)?$)"
                          r"|.*you accept and agree to be bound by the terms and conditions of this creative commons )")


def _long(clauses: str) -> str:
    return " (?:other )?".join(clauses.split())


RULE = re.compile(r"(?<!\S)(?:" + "|".join(
    [f"((?:named:{name} )?{clauses} )" for name, clauses in RULES]
    + [rf"((?:named:{name} (?:other )?)?{_long(clauses)} (?:(?:other )?appendix (?:other )?named:\S+ )?)"
       for name, clauses in LONG_RULES])
    + rf"|(?:named:CC-\S+ )?text:(\S+) (?:other )?{_long(COMMONS_CLAUSES)} |named:(\S+) )")
NAMED_RULES = [name for name, _ in RULES + LONG_RULES]

FOUND = "array<struct<license:string,start:bigint,end:bigint>>"
FOUND_TYPE = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _sentences(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    for stop in SENTENCE_END.finditer(text):
        yield start, stop.end()
        start = stop.end()
    yield start, len(text)


def _name_at(sentence: str, at: int) -> tuple[str, int] | None:
    """The licence named at a place of a normalised sentence, and where the name ends."""
    found = NAME.match(sentence, at)
    if not found:
        return None
    name, end = list(NAMES)[found.lastindex - 1], found.end()
    version = VERSION.match(sentence, end) if name in VERSIONED else None
    if version:
        number, later = version.groups()
        name, end = f"{name}-{number if '.' in number else number + '.0'}", version.end()
        if name.partition("-")[0] in GNU:
            name += "-or-later" if later else "-only"
    return name, end


def sentence_ids(sentence: str) -> list[str]:
    """Identifiers of the licence sentences in a normalised sentence, in their order."""
    ids = [(m.start(), name) for name, pattern in CLAUSE if (m := pattern.search(sentence))]
    title = TITLE.match(sentence)
    if title and (named := _name_at(sentence, title.end())) and TITLE_END.match(sentence, named[1]):
        ids.append((0, f"named:{named[0]}"))
    commons = COMMONS_TEXT.match(sentence)
    if commons and (named := _name_at(f"creative commons {sentence[commons.end():]}", 0)):
        ids.append((0, f"text:{named[0]}"))
    for grant in GRANT.finditer(sentence):
        at = grant.end()
        while (link := LINK.match(sentence, at)) and (named := _name_at(sentence, link.end())):
            ids.append((link.end(), f"named:{named[0]}"))
            at = named[1]
    return [name for _, name in sorted(ids)]


def license_spans(text: str) -> list[tuple[str, int, int]]:
    """Licence, start and end (code points, end exclusive) of the sentences of each licence, in their order."""
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return []
    ids, spans = [], []
    for start, end in _sentences(text):
        part = text[start:end].lower()
        known = []
        if any(hint in part for hint in HINTS):
            known = sentence_ids(GAP.sub(" ", part).strip())
        if not known and not PASSED_OVER.match(part.strip(" \t\r\n.*#/")) and ids[-1:] != ["other"]:
            known = ["other"]
        ids += known
        spans += [(start + len(part) - len(part.lstrip()), end)] * len(known)
    line = "".join(f"{name} " for name in ids)
    found, at, seen = [], 0, 0
    for match in RULE.finditer(line):
        first = seen + line.count(" ", at, match.start())
        seen, at = first + match.group().count(" "), match.end()
        name = match.group(match.lastindex) if match.lastindex > len(NAMED_RULES) else NAMED_RULES[match.lastindex - 1]
        found.append((name, spans[first][0], spans[seen - 1][1]))
    return found


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``licenses`` (license, start, end) of each document; other columns are not read."""

    def scan(batches):
        for batch in slices(batches):
            found = [[{"license": n, "start": a, "end": b} for n, a, b in license_spans(t)] for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, FOUND_TYPE)], names=["id", "licenses"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, licenses {FOUND}").withColumnRenamed("id", id_col)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of licence statements, the different licences by name, and the spans as text."""
    spans = F.transform("licenses", lambda s: F.concat_ws(":", s["license"], s["start"], s["end"]))
    return find_licenses(documents(spark, tables_dir)).select(
        "doc_id", F.size("licenses").cast("long").alias("n_statements"),
        F.array_sort(F.array_distinct("licenses.license")).alias("licenses"),
        F.array_join(spans, ",").alias("spans"))

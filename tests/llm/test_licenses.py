"""The licence scan on licence texts, notices and texts that only look like them."""

from __future__ import annotations

import pytest

from marthouse.llm.licenses import find_licenses, license_spans

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE AUTHORS BE LIABLE.'
MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.

{AS_IS}"""
BSD_START = """Redistribution and use in source and binary forms are permitted provided that these conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_NAMES = "3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products.\n"
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS". IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE."""

MORE = "\n\nOther sentences of the text stand here.\n\n"
APACHE = MORE.join([
    "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
    '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by this document.',
    "Each Contributor hereby grants to You a perpetual, worldwide, irrevocable copyright license to reproduce the Work.",
    "Each Contributor hereby grants to You a perpetual, worldwide, irrevocable patent license to make the Work.",
    "You may reproduce and distribute copies of the Work or Derivative Works thereof, provided that You meet conditions.",
    "While redistributing the Work or Derivative Works thereof, You may choose to offer a fee for warranty."])
LGPL = MORE.join([
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "This version of the GNU Lesser General Public License incorporates the terms\nand conditions of version 3 of another.",
    "You may convey a covered work under sections 3 and 4 of this License.",
    "A proxy can decide whether future versions of the GNU Lesser General Public License shall apply."])
GPL = MORE.join([
    '"This License" refers to version 3 of the GNU General Public License.',
    "You may convey verbatim copies of the Program's source code as you receive it, provided that you keep the notices.",
    "You may convey a work based on the Program, provided that you also meet all of these conditions.",
    "IN NO EVENT UNLESS REQUIRED BY APPLICABLE LAW OR AGREED TO IN WRITING WILL ANY COPYRIGHT HOLDER BE LIABLE."])
AGPL = GPL.replace("GNU General", "GNU Affero General").replace("IN NO", "Under this License your modified version must "
                                                             "prominently offer all users interacting with it remotely the source.\n\nIN NO")
LATER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
COMMONS = MORE.join([
    "the Licensor hereby grants You a worldwide, royalty-free license.", "In no event will the Licensor be liable to You.",
    "Nothing in this Public License constitutes or may be interpreted as a limitation upon privileges."])
COMMONS_4 = """Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License

By exercising the Licensed Rights, You accept and agree to be bound by the terms and conditions of this Creative Commons
Attribution-NonCommercial-ShareAlike 4.0 International Public License ("Public License").
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely:

1. The origin of this software must not be misrepresented; you must not claim that you wrote it.
   An acknowledgment would be appreciated but is not required.
2. Altered source versions must be plainly marked as such.
3. This notice may not be removed or altered from any source distribution."""
BOOST = f"""Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software covered by this license, subject to the following:

The copyright notices in the Software and this entire statement must be included in all copies.

{AS_IS}"""
ECLIPSE = MORE.join([
    'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").',
    "a) Each Contributor hereby grants Recipient a non-exclusive, worldwide, royalty-free copyright license to reproduce it.",
    "b) Each Contributor hereby grants Recipient a non-exclusive, worldwide, royalty-free patent license under Patents.",
    "a) the Program must also be made available as Source Code, in accordance with this section.",
    'THE PROGRAM IS PROVIDED ON AN "AS IS" BASIS.'])


def names(text):
    return [name for name, _, _ in license_spans(text)]


@pytest.mark.parametrize("text, expected", [
    (MIT, ["MIT"]),
    ("The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n" + MIT, ["MIT"]),
    ("/*\n * " + MIT.replace("\n", "\n * ") + "\n */\nint main() { return 0; }", ["MIT"]),
    (MIT.replace("The above copyright notice", "Another notice"), []),
    (BSD_START + BSD_NAMES + "\n" + BSD_END, ["BSD-3-Clause"]),
    (BSD_START + "\n" + BSD_END, ["BSD-2-Clause"]),
    (BSD_START + "\nSomething else stands here.\n" + BSD_END, []),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("words without an end\nLicensed under CC BY-NC 4.0.\nMore words", ["CC-BY-NC-4.0"]),
    ("Released under the MIT License.", ["MIT"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("you can redistribute it and/or modify\n# it under the terms of the GNU Lesser General Public License as published by\n"
     "# the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
     ["LGPL-2.1-or-later"]),
    ("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;", ["Apache-2.0", "MIT"]),
    ("Licensed under GPLv2 or later. Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.",
     ["GPL-2.0-or-later", "CC-BY-SA-4.0"]),
    ("This is not licensed under the MIT License. We like the Apache License, Version 2.0, very much.", []),
    ("A driving licence is needed, mit Brille. No permission was provided.", []),
    (APACHE, ["Apache-2.0"]), (APACHE.partition(MORE)[2], ["Apache-2.0"]), (APACHE.partition(MORE)[0], ["Apache-2.0"]),
    (LGPL, ["LGPL-3.0-only"]), (LGPL.partition(MORE)[2], ["LGPL-3.0-only"]),
    (GPL, ["GPL-3.0-only"]), (AGPL, ["AGPL-3.0-only"]), (LATER + MORE + GPL, ["GPL-3.0-or-later", "GPL-3.0-only"]),
    (GPL + "\n\nHow to Apply These Terms to Your New Programs\n\n" + LATER, ["GPL-3.0-only"]),
    (COMMONS_4 + MORE + COMMONS, ["CC-BY-NC-SA-4.0"]),
    ("Creative Commons Legal Code\n\nAttribution-NoDerivs 3.0 Unported\n" + MORE + COMMONS, ["CC-BY-ND-3.0"]),
    (ZLIB, ["Zlib"]), ("zlib License\n\n" + ZLIB, ["Zlib"]), (ZLIB.partition("\n\n")[2], ["Zlib"]),
    (ZLIB.replace("Altered", "Other"), []),
    (BOOST, ["BSL-1.0"]), ("Boost Software License - Version 1.0 - August 17th, 2003\n\n" + BOOST, ["BSL-1.0"]),
    (ECLIPSE, ["EPL-2.0"]), ("Eclipse Public License - v 2.0\n\n" + ECLIPSE, ["EPL-2.0"]),
    (ECLIPSE.replace("the Program must also be made available as Source Code",
                     "A Contributor may choose to distribute the Program in object code form under its own license agreement"), ["EPL-1.0"]),
    (ECLIPSE.replace("ECLIPSE", "COMMON"), []),
    (COMMONS, []), (GPL.partition(MORE)[2], []),
    ("", []), ("\n \n", []), ("licence " * 50_000, []),
])
def test_licences_are_named(text, expected):
    assert names(text) == expected


def test_long_texts_are_one_statement():
    assert license_spans(APACHE) == [("Apache-2.0", 0, len(APACHE))]


def test_spans_cover_the_sentences():
    text = "Été. \U0001F600 is here.\n  Released under the MIT License. The end."
    (_, start, end), = license_spans(text)
    assert text[start:end] == "Released under the MIT License."


def test_rows_are_kept(spark):
    schema = "doc_id long, text string, id string, licenses int"
    rows = [(1, "Licensed under ISC.", "x", 1), (1, "Licensed under ISC.", "x", 1), (None, None, None, None), (2, "", "", 0)]
    found = find_licenses(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, [s.license for s in r.licenses]) for r in found) == [(0, []), (1, ["ISC"]), (1, ["ISC"]), (2, [])]
    assert find_licenses(spark.createDataFrame([], schema)).count() == 0

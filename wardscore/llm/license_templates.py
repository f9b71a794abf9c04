"""Name, notice and full-text templates for common licenses. See `automata` for the markup syntax."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Template:
    """A pattern that identifies the license `label` by its name, a standard notice or its full text."""

    label: str
    kind: Literal["name", "notice", "text"]
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _replaceable(pattern: str) -> str:
    return f'<<var;match="{pattern}">>'


_ANY_TEXT = _replaceable(".+")
_BULLET = _replaceable(".{0,4}")
_GRANTED_UNDER = f"""
    {_replaceable("licensed|licenced|released|distributed|published|available")} under
    {_optional("the terms of")} {_replaceable("the|a|")}"""

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of {_ANY_TEXT} (the "Software"),
    to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
    merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_replaceable("NONINFRINGEMENT|NON INFRINGEMENT")}. IN NO EVENT SHALL {_ANY_TEXT} BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_ANY_TEXT} {_replaceable("DISCLAIMS|DISCLAIM")} ALL WARRANTIES WITH REGARD
    TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_ANY_TEXT}
    BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
    LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
    OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the {_replaceable("name|names")} of {_ANY_TEXT} may be used to endorse or promote products
    derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_ANY_TEXT} "AS IS" AND ANY {_replaceable("EXPRESS|EXPRESSED")} OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_ANY_TEXT} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Name prefixes that distinguish the GNU licenses.
_GNU_VARIANTS = {"gpl": "", "lgpl": _replaceable("Lesser|Library"), "agpl": "Affero"}

# Accepted spellings of each Creative Commons term, and the valid term combinations.
_CC_TERMS = {
    "by": "BY|Attribution",
    "nc": "NC|NonCommercial|Non Commercial",
    "sa": "SA|ShareAlike|Share Alike",
    "nd": "ND|NoDerivatives|NoDerivs|No Derivatives",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _gnu_notices(label: str, variant: str) -> list[Template]:
    name = f"{variant} General Public License"
    header = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    publisher = _optional("as published by the Free Software Foundation")
    versioned = f"{_GRANTED_UNDER} {_optional('GNU')} {name} {publisher}"
    return [
        Template(label, "notice", header),
        *(
            Template(
                f"{label}-{n}",
                "notice",
                f"{versioned} {_optional('either')} {_replaceable(f'version {n}|v{n}')}",
            )
            for n in (2, 3)
        ),
    ]


def _cc_notice(terms: str) -> Template:
    """Build the notice template for a combination of Creative Commons terms.

    A trailing version or the word 'license' is required, so a combination cannot match a prefix of a longer one.
    """
    terms_markup = " ".join(_replaceable(_CC_TERMS[term]) for term in terms.split("-"))
    suffix = _replaceable("1 0|2 0|2 5|3 0|4 0|license|licence")
    return Template(
        f"cc-{terms}",
        "notice",
        f"{_replaceable('CC|Creative Commons')} {terms_markup} {suffix}",
    )


TEMPLATES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
    Template("mit", "notice", f"{_GRANTED_UNDER} MIT License"),
    Template(
        "apache-2.0",
        "notice",
        f"{_GRANTED_UNDER} Apache License, {_optional('Version')} 2.0",
    ),
    Template(
        "mpl-2.0",
        "notice",
        f"the terms of the Mozilla Public License, {_replaceable('v|version')} 2.0",
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0",
        "notice",
        f"{_replaceable('CC0|Creative Commons Zero')} {_replaceable('1 0|v1 0|license')}",
    ),
    Template("all-rights-reserved", "notice", "All rights reserved."),
    *(
        notice
        for label, variant in _GNU_VARIANTS.items()
        for notice in _gnu_notices(label, variant)
    ),
    *map(_cc_notice, _CC_LICENSES),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

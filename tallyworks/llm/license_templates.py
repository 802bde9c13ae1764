"""Default licence detection templates: licence names, standard notices and the full texts of short licences."""

from dataclasses import dataclass

# Confidence that a text is under the licence, for each kind of match.
CONFIDENCE_BY_KIND = {"name": 0.5, "notice": 0.8, "identifier": 0.9, "text": 1.0}


@dataclass(frozen=True)
class Template:
    """A licence template. `kind` is a key of `CONFIDENCE_BY_KIND`; see the `markup` module for the syntax."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _replaceable(name: str, max_words: int) -> str:
    return f"<<var;name={name};words=1-{max_words}>>"


NAMES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
)

_UNDER_TERMS_PREFIX = f"under {_optional('the terms ' + _optional('and conditions') + ' of')} {_optional('the')} {_optional('a')}"
_PUBLISHER = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)
_COPYRIGHT = _optional(f"Copyright {_optional('(c)')} {_replaceable('copyright', 12)}")

_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

NOTICES = (
    *(
        Template(
            label,
            "notice",
            f"{_UNDER_TERMS_PREFIX} {name} {_PUBLISHER} version {version} {_optional('of the License')}",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            f"cc-{code}-{version}",
            "notice",
            f"{_UNDER_TERMS_PREFIX} {name} {version} {_optional('International')}",
        )
        for code, terms in _CREATIVE_COMMONS_TERMS
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
    Template(
        "cc0-1.0",
        "notice",
        f"CC0 1.0 {_optional('Universal')} {_optional('Public Domain Dedication')}",
    ),
    Template("mit", "notice", f"{_UNDER_TERMS_PREFIX} MIT License"),
    Template(
        "apache-2.0",
        "notice",
        f"""{_UNDER_TERMS_PREFIX} Apache License, {_optional("Version")} 2.0 <<beginOptional>>(the "License"); you may not use this
        {_replaceable("work", 2)} except in compliance with the License.<<endOptional>>""",
    ),
    Template(
        "mpl-2.0",
        "notice",
        f"""{_optional("This Source Code Form is subject to")} the terms of the Mozilla Public License,
        {_optional("v.")} {_optional("version")} 2.0""",
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
)

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_replaceable("organisation", 12)} nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_replaceable("provider", 12)} "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_replaceable("holder", 12)} BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
    OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = f"""THE SOFTWARE IS PROVIDED "AS IS" AND {_replaceable("provider", 12)} DISCLAIMS ALL WARRANTIES WITH
    REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_replaceable("holder", 12)} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
    TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
    the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    {_replaceable("holder", 12)} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
    TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
    SOFTWARE."""

FULL_TEXTS = (
    Template("mit", "text", _MIT),
    Template("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("isc", "text", f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}"),
    Template("0bsd", "text", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
)

# Notice and full-text labels are SPDX identifiers. In an SPDX expression, one other licence may precede them.
_SPDX_OPERAND_PREFIXES = (
    _optional(f"{_replaceable('other', 6)} {operator}") for operator in ("OR", "AND")
)
_SPDX_TAG = f"SPDX-License-Identifier: {' '.join(_SPDX_OPERAND_PREFIXES)}"
IDENTIFIERS = tuple(
    Template(label, "identifier", f"{_SPDX_TAG} {label}")
    for label in sorted({template.label for template in (*NOTICES, *FULL_TEXTS)})
)

TEMPLATES = (*NAMES, *NOTICES, *IDENTIFIERS, *FULL_TEXTS)

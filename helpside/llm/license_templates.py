"""Templates for matching common license names, notices and texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern and its ``label``. ``kind`` is ``name``, ``notice`` or ``text``."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


_VERSION = _optional("version")
_WORK = "<<var;name=work;words=1-4>>"
_HOLDER = "<<var;name=holder;words=1-12>>"

# License family names. A mention alone does not mean that the text is under that license.
NAMES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
)

# GNU licenses as (label, title, version).
_GNU = (
    ("gpl-2.0", "GNU General Public License", f"2{_optional('.0')}"),
    ("gpl-3.0", "GNU General Public License", f"3{_optional('.0')}"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", f"3{_optional('.0')}"),
    ("agpl-3.0", "GNU Affero General Public License", f"3{_optional('.0')}"),
)

# Creative Commons licenses as (code, title).
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

_PUBLISHER = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)

NOTICES = (
    Template("apache-2.0", "notice", f"Apache License, {_VERSION} 2.0"),
    Template(
        "mpl-2.0", "notice", f"Mozilla Public License, {_optional('v.')} {_VERSION} 2.0"
    ),
    Template("mit", "notice", f"under {_optional('the terms of')} the MIT License"),
    Template("cc0-1.0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "notice", "All rights reserved"),
    *(
        Template(label, "notice", f"{title} {_PUBLISHER} version {version}")
        for label, title, version in _GNU
    ),
    *(
        Template(f"cc-{code}-4.0", "notice", f"{name} 4.0 {_optional('International')}")
        for code, title in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"Creative Commons {title}")
    ),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} "AS IS"'
_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this {_WORK}
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software.
"""
_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this {_WORK} for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""
_UNLICENSE = f"This is free and unencumbered {_WORK} released into the public domain."

# The grants and conditions of licenses that are usually quoted in full.
TEXTS = (
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template("unlicense", "text", _UNLICENSE),
)

TEMPLATES = NAMES + NOTICES + TEXTS

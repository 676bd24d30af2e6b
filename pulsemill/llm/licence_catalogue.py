"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with "licence" spelt "license", and each run of
characters outside a-z and 0-9 replaced by one space, so "Version 2.0" becomes "version 2 0".
"""

from typing import NamedTuple

_GRANT = (
    r"(?:(?<!not )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|available|published|provided|shared|modify it) under"
    r"|(?:covered|governed) by|spdx license identifier) (?:\w+ ){0,8}?|^license )"
)
_VERSION = r" ?(?:(?:\w+ ){0,10}?version |v ?)?"
_GPL = r"(?:gnu general public license|(?:gnu )?gpl)"
_LGPL = r"(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)"
_AGPL = r"(?:gnu affero general public license|(?:gnu )?agpl)"
_CC = r"(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"

# Matches a grant under any named licence, but not under "the License" or "the same license".
_ANY_GRANT = (
    r"(?<!not )(?<!never )(?<!no longer )(?:licensed|released|distributed|published) under "
    r"(?:the terms of )?(?:the|an?) (?:(?!(?:license|terms|same|following|above) )\w+ ){1,6}license"
)

# Patterns for sentences that grant a licence by name, plus the GNU "or later" clause.
_NAMED_LICENCE_PATTERNS = {
    "mit": rf"{_GRANT}mit(?= license| style| or | and |$)",
    "apache_2": rf"{_GRANT}apache(?: software)?(?: license)?{_VERSION}2",
    "agpl_3": rf"{_GRANT}{_AGPL}{_VERSION}3",
    "lgpl_3": rf"{_GRANT}{_LGPL}{_VERSION}3",
    "lgpl_2_1": rf"{_GRANT}{_LGPL}{_VERSION}2 1",
    "gpl_3": rf"{_GRANT}{_GPL}{_VERSION}3",
    "gpl_2": rf"{_GRANT}{_GPL}{_VERSION}2",
    "gpl": rf"{_GRANT}{_GPL}(?!{_VERSION}[23])",
    "or_later": r"(?:or (?:at your option )?any later version|\d or later)",
    "mpl_2": rf"(?:{_GRANT}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION}2",
    "bsd_3": rf"{_GRANT}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "bsd_2": rf"{_GRANT}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "bsd_style": rf"{_GRANT}bsd style",
    "isc": rf"{_GRANT}isc",
    "boost": rf"{_GRANT}(?:boost software license|bsl 1 0)",
    "zlib": rf"{_GRANT}zlib(?= license| libpng|$)",
    "epl_2": rf"{_GRANT}(?:eclipse public license|epl){_VERSION}2",
    "epl_1": rf"{_GRANT}(?:eclipse public license|epl){_VERSION}1",
    "eupl": rf"{_GRANT}(?:european union public license|eupl)",
    "cddl": rf"{_GRANT}(?:common development and distribution license|cddl)",
    "gfdl": rf"(?:{_GRANT}|under the terms of the )(?:gnu free documentation license|gfdl)",
    "odbl": rf"{_GRANT}(?:open database license|odbl)",
    "cc_by_nc_nd": rf"{_GRANT}{_CC} {_NC} {_ND}",
    "cc_by_nc_sa": rf"{_GRANT}{_CC} {_NC} {_SA}",
    "cc_by_nc": rf"{_GRANT}{_CC} {_NC}(?! (?:{_SA}|{_ND})\b)",
    "cc_by_nd": rf"{_GRANT}{_CC} {_ND}",
    "cc_by_sa": rf"{_GRANT}{_CC} {_SA}",
    "cc_by": rf"{_GRANT}{_CC}(?! (?:{_NC}|{_SA}|{_ND})\b)",
    "cc_zero": rf"{_GRANT}(?:cc0|creative commons zero)",
}
_ANY_NAMED_LICENCE = "|".join(
    pattern for name, pattern in _NAMED_LICENCE_PATTERNS.items() if name != "or_later"
)

# Patterns by sentence id. A sentence that matches several gets all of their ids, in this order.
SENTENCE_PATTERNS = {
    **_NAMED_LICENCE_PATTERNS,
    "other_licence": rf"^(?=.*\b{_ANY_GRANT}\b)(?!.*\b(?:{_ANY_NAMED_LICENCE})\b)",
    "cc_4": rf"{_CC} (?:[a-z]+ ){{0,5}}4 0",
    "cc_3": rf"{_CC} (?:[a-z]+ ){{0,5}}3 0",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?<!software )(?:dedicated|released|placed) (?:to|into|in) "
    r"the public domain",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice (?:\w+ ){0,4}?"
    r"shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software "
    r"for any purpose with or without fee is hereby granted",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification "
    r"are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "as_is": r"software is provided (?:by (?:\w+ ){1,12}?)?as is",
    "rights_reserved": r"(?:all rights reserved|alle rechte vorbehalten|tous droits r serv s|"
    r"todos los derechos reservados)",
}

# Prefilter keywords: every known sentence contains at least one of these once lowercased.
KEYWORDS = (
    "licen",
    "under",
    "covered",
    "governed",
    "permission",
    "redistribution",
    "software",
    "public",
    "reserv",
    "réserv",
    "vorbehalten",
    "terms",
)

# Licence categories, from least to most restrictive. An unknown licence may forbid any use.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "unknown",
    "reserved",
)


class LicenceRule(NamedTuple):
    """A licence, its `TERMS` category and the sentence ids to match; "?" marks an optional id."""

    licence: str
    terms: str
    sentences: str


def _gnu_rules(licence: str, sentence_id: str) -> list[LicenceRule]:
    return [
        LicenceRule(
            f"{licence}-or-later",
            "copyleft",
            f"rights_reserved? {sentence_id} or_later",
        ),
        LicenceRule(f"{licence}-only", "copyleft", f"rights_reserved? {sentence_id}"),
    ]


def _creative_commons_rules(licence: str, terms: str) -> list[LicenceRule]:
    sentence_id = licence.lower().replace("-", "_")
    versioned_rules = [
        LicenceRule(f"{licence}-{version}.0", terms, f"{sentence_id} cc_{version}")
        for version in (4, 3)
    ]
    return [*versioned_rules, LicenceRule(licence, terms, sentence_id)]


_BSD_BASE_SEQUENCE = "rights_reserved? bsd_grant bsd_source bsd_binary"

# Ordered by precedence: a rule consumes its sentences, so shorter rules cannot rematch them.
# Licences are named by their SPDX identifiers where available.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_SEQUENCE} bsd_advertising bsd_endorsement as_is?",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", f"{_BSD_BASE_SEQUENCE} bsd_endorsement as_is?"
    ),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD_BASE_SEQUENCE} as_is?"),
    LicenceRule("BSD-3-Clause", "permissive", "rights_reserved? bsd_3"),
    LicenceRule("BSD-2-Clause", "permissive", "rights_reserved? bsd_2"),
    LicenceRule("BSD", "permissive", "rights_reserved? bsd_style"),
    LicenceRule("MIT", "permissive", "rights_reserved? mit_grant mit_condition as_is?"),
    LicenceRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenceRule("MIT", "permissive", "rights_reserved? mit"),
    LicenceRule("ISC", "permissive", "rights_reserved? isc_grant as_is?"),
    LicenceRule("ISC", "permissive", "rights_reserved? isc"),
    LicenceRule("BSL-1.0", "permissive", "rights_reserved? boost"),
    LicenceRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenceRule("Zlib", "permissive", "rights_reserved? zlib"),
    LicenceRule("Apache-2.0", "permissive", "rights_reserved? apache_2"),
    *_gnu_rules("AGPL-3.0", "agpl_3"),
    *_gnu_rules("LGPL-3.0", "lgpl_3"),
    *_gnu_rules("LGPL-2.1", "lgpl_2_1"),
    *_gnu_rules("GPL-3.0", "gpl_3"),
    *_gnu_rules("GPL-2.0", "gpl_2"),
    LicenceRule("GPL-1.0-or-later", "copyleft", "rights_reserved? gpl"),
    LicenceRule("MPL-2.0", "copyleft", "rights_reserved? mpl_2"),
    LicenceRule("EPL-2.0", "copyleft", "rights_reserved? epl_2"),
    LicenceRule("EPL-1.0", "copyleft", "rights_reserved? epl_1"),
    LicenceRule("EUPL", "copyleft", "rights_reserved? eupl"),
    LicenceRule("CDDL", "copyleft", "rights_reserved? cddl"),
    LicenceRule("GFDL", "copyleft", "rights_reserved? gfdl"),
    LicenceRule("ODbL-1.0", "copyleft", "odbl"),
    *_creative_commons_rules("CC-BY-NC-ND", "non_commercial"),
    *_creative_commons_rules("CC-BY-NC-SA", "non_commercial"),
    *_creative_commons_rules("CC-BY-NC", "non_commercial"),
    *_creative_commons_rules("CC-BY-ND", "no_derivatives"),
    *_creative_commons_rules("CC-BY-SA", "copyleft"),
    *_creative_commons_rules("CC-BY", "permissive"),
    LicenceRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenceRule("Unlicense", "public_domain", "unlicense"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("Unknown", "unknown", "other_licence"),
    LicenceRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)

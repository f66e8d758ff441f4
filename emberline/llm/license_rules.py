"""Signature rules for license detection.

Patterns are Java regular expressions matched against normalized text: lowercase words separated by
single spaces, so "Apache-2.0" becomes `apache 2 0`. They match whole words. A rule is evaluated
only on texts that contain all of its keywords, so each keyword must appear in every possible match.
List the rarest keyword first.
"""

from enum import IntEnum
from typing import NamedTuple


class EvidenceTier(IntEnum):
    """Types of license evidence, in ascending order of priority."""

    MENTION = 1
    TERMS = 2
    NAME = 3
    ADDRESS = 4
    WORDING = 5
    TAG = 6

    @property
    def confidence(self) -> float:
        """Confidence that a match at this tier identifies the text's license."""
        return (0.5, 0.6, 0.8, 0.9, 0.95, 1.0)[self - 1]


class Rule(NamedTuple):
    tier: EvidenceTier
    label: str
    keywords: list[str]
    pattern: str


LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
_WORD_GAP = "(?:[^ ]+ ){0,8}?"
_LGPL = f"(?:lesser|library) (?:gnu )?general public {LICENSE}"
_CC = f"creative commons (?:{LICENSE} )?attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives?)(?: works)?"

# Each entry is a (label, keywords, pattern) tuple.

_MENTIONS = [
    ("mit", "license mit", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
]

_TERMS = [
    ("all-rights-reserved", "rights reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éeÉ]serv[éeÉ]s"),
    ("all-rights-reserved", "derechos reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "rights reserved", "some rights reserved"),
    ("proprietary", "proprietary confidential", "proprietary (?:and )?confidential"),
    ("proprietary", "proprietary confidential", "confidential (?:and )?proprietary"),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("proprietary", "unpublished proprietary", "unpublished proprietary source code"),
    (
        "no-redistribution",
        "prohibited",
        f"unauthori[sz]ed (?:copying|use) {_WORD_GAP}prohibited",
    ),
    (
        "no-redistribution",
        "reproduced",
        f"no part of this {_WORD_GAP}may be reproduced",
    ),
    ("no-redistribution", "redistributed", f"may not be {_WORD_GAP}redistributed"),
    ("no-redistribution", "redistribute", "do not redistribute"),
    ("non-commercial", "commercial only", "non commercial (?:use|purposes) only"),
    ("non-commercial", "noncommercial only", "noncommercial (?:use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial use"),
    ("research-only", "research only", "for research (?:use|purposes) only"),
    (
        "no-text-mining",
        "mining",
        f"text and data mining {_WORD_GAP}(?:prohibited|reserved)",
    ),
    (
        "no-text-mining",
        "train",
        "not be used to train (?:ai|artificial intelligence|models)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software) is in the public domain",
    ),
    ("public-domain", "domain mark", "public domain mark"),
]

_NAMES = [
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd zero", "bsd zero clause|zero clause bsd"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("afl-2.1", "academic", f"academic free {LICENSE} {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic", f"academic free {LICENSE} {_VERSION_PREFIX}3 0"),
    ("agpl", "affero", f"affero (?:gnu )?(?:general public {LICENSE}|gpl)"),
    (
        "agpl-3.0",
        "affero",
        f"affero (?:gnu )?(?:general public {LICENSE}|gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "agpl-3.0-or-later",
        "affero later",
        f"affero general public {LICENSE} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("apache", "apache", f"apache (?:software )?{LICENSE}"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|the) artistic {LICENSE}"),
    (
        "artistic-1.0",
        "artistic",
        f"(?:perl |the )?artistic {LICENSE} {_VERSION_PREFIX}1 0",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"(?:perl |the )?artistic {LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("beerware", "beer ware", f"beer ware {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE}d?"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd clause",
        f"(?:bsd 3 clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd clause",
        f"(?:bsd 4 clause|(?:4|four) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-4-clause", "bsd original", f"original bsd {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl-1.1", "business source", f"business source {LICENSE}"),
    ("cc-by", "cc", "cc by"),
    ("cc-by", "commons attribution", _CC),
    ("cc-by", "commons namensnennung", "creative commons namensnennung"),
    (
        "cc-by",
        "commons",
        "creative commons (?:reconocimiento|atribuci[óo]n|paternit[ée])",
    ),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "commons attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-nd", "cc nc", "cc by nc nd"),
    ("cc-by-nc-nd", "commons attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons attribution", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons attribution", f"{_CC} {_SA}"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {LICENSE}",
    ),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    (
        "cdla-permissive",
        "agreement permissive",
        f"community data {LICENSE} agreement permissive",
    ),
    (
        "cdla-sharing",
        "agreement sharing",
        f"community data {LICENSE} agreement sharing",
    ),
    ("cecill", "cecill", "cecill"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("commons-clause", "commons clause", f"commons clause {LICENSE} condition"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "common public", f"common public {LICENSE}"),
    ("cpol-1.02", "project open", f"code project open {LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {_VERSION_PREFIX}2 0"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european union", f"european union public {LICENSE}"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl", "documentation gnu", f"gnu free documentation {LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    (
        "gfdl-1.1",
        "documentation gnu",
        f"gnu free documentation {LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation gnu",
        f"gnu free documentation {LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gnu",
        f"gnu free documentation {LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gpl", "general public", f"general public {LICENSE}"),
    ("gpl", "gpl", f"(?<=gnu )gpl|gpl {LICENSE}d?"),
    ("gpl", "publique", "licence publique g[ée]n[ée]rale"),
    ("gpl", "licencia", "licencia p[úu]blica general"),
    (
        "gpl-1.0",
        "general public",
        f"general public {LICENSE} {_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        f"general public {LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-2.0-or-later",
        "general later",
        f"general public {LICENSE} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl later", f"gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2 later", f"gplv2 {_OR_LATER}"),
    (
        "gpl-3.0",
        "general public",
        f"general public {LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-3.0-or-later",
        "general later",
        f"general public {LICENSE} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl later", f"gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3 later", f"gplv3 {_OR_LATER}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("hpnd", "historical disclaimer", "historical permission notice and disclaimer"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lal", "libre art", "licence art libre"),
    ("lgpl", "general public", _LGPL),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl-2.0", "general public", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "general later",
        f"{_LGPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("lgpl-2.1", "lesser", f"lesser general public {LICENSE} {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser later",
        f"lesser general public {LICENSE} {_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser general public {LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser later",
        f"lesser general public {LICENSE} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "licence mit", "mit licence"),
    ("mit", "license mit", "mit (?:style |x11 )?license"),
    ("mit", "licensed mit", "mit licensed"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "attribution mit", "mit no attribution"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("mpl-1.0", "mozilla", f"mozilla public {LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {_VERSION_PREFIX}2 0"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("nasa-1.3", "nasa agreement", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl-1.0", "database open", f"open database {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons attribution", f"open data commons attribution {LICENSE}"),
    ("ofl", "font open", f"open font {LICENSE}"),
    ("ofl-1.1", "font open", f"open font {LICENSE} {_VERSION_PREFIX}1 1"),
    ("ogl", "government open", f"open government {LICENSE}"),
    ("ogl-canada", "government canada", f"open government {LICENSE} canada"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("opl", "publication open", f"open publication {LICENSE}"),
    ("osl", "software open", f"open software {LICENSE}"),
    ("osl-3.0", "software open", f"open software {LICENSE} {_VERSION_PREFIX}3 0"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf", "python foundation", f"python software foundation {LICENSE}"),
    ("qpl-1.0", "public q", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl-1.0", "server side", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
]

_URLS = [
    ("agpl-3.0", "gnu agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache licenses", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl-2.1", "gnu lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
]

# The standard GNU license notice for each family and version.
_GNU_NOTICES = [
    (
        f"{family}-{version}{suffix}",
        "published foundation",
        f"gnu {qualifier}general public {LICENSE} as published by the free software foundation "
        f"(?:either )?version {version.removesuffix('.0').replace('.', ' ')}(?: 0)?{ending}",
    )
    for family, qualifier, versions in [
        ("gpl", "", ["1.0", "2.0", "3.0"]),
        ("lgpl", "(?:lesser|library) ", ["2.0", "2.1", "3.0"]),
        ("agpl", "affero ", ["3.0"]),
    ]
    for version in versions
    for suffix, ending in [("", ""), ("-or-later", f" {_OR_LATER}")]
]

# Phrases unique to the text of a specific license.
_LICENSE_TEXTS = [
    (
        "apache-2.0",
        "apache compliance",
        f"apache license version 2 0 the license {_WORD_GAP}compliance",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "artistic",
        "perl itself",
        f"under the same terms as (?:the )?perl {_WORD_GAP}itself",
    ),
    ("beerware", "beer", "this stuff is worth it you can buy me a beer in return"),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsl-1.0",
        "obtaining organization",
        "free of charge to any person or organization obtaining",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited permission",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "disclaimers", "this list of conditions and the following disclaimers"),
    (
        "ofl-1.1",
        "hereby font",
        f"permission is hereby granted {_WORD_GAP}a copy of the font software",
    ),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# Identifiers recognized in an SPDX tag: the versioned labels above, plus unversioned licenses.
_SPDX_IDENTIFIERS = sorted(
    {label for label, _, _ in _NAMES + _GNU_NOTICES if any(map(str.isdigit, label))}
    | {label for label, _, _ in _NAMES if label.startswith("cc-")}
    | {
        "beerware",
        "isc",
        "mit",
        "ncsa",
        "openssl",
        "postgresql",
        "unlicense",
        "wtfpl",
        "zlib",
    }
)
_SPDX_TAGS = [
    (
        label,
        "spdx",
        f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}",
    )
    for label in _SPDX_IDENTIFIERS
]

RULES = tuple(
    Rule(tier, label, keywords.split(), pattern)
    for tier, entries in [
        (EvidenceTier.TAG, _SPDX_TAGS),
        (EvidenceTier.WORDING, _GNU_NOTICES + _LICENSE_TEXTS),
        (EvidenceTier.ADDRESS, _URLS),
        (EvidenceTier.NAME, _NAMES),
        (EvidenceTier.TERMS, _TERMS),
        (EvidenceTier.MENTION, _MENTIONS),
    ]
    for label, keywords, pattern in entries
)

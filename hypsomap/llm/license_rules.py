"""Detection rules for licences and rights notices, in order of precedence.

Patterns match whole words in normalised text, which is tokenised, lowercased and joined with single spaces:
``Apache-2.0`` becomes ``apache 2 0``. Each entry consists of a label, space-separated prefilter keywords and a
regex pattern. Every match of the pattern must contain at least one of the keywords.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule.

    A rule without a label only suppresses other matches. A ``base`` rule's label is reported even when suppressed.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    base: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?version"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_URL = "creativecommons org licenses"
_OSI_URL = "opensource org licenses?"
_NOT_UNDER = "(?:not|never|no longer) (?:licen[cs]ed|released|available) under"

# Statements that a licence does not apply.
_NEGATIONS = [
    (None, "gpl lgpl agpl", f"{_NOT_UNDER} (?:the )?(?:gnu )?[al]?gpl"),
    (None, "gnu", f"{_NOT_UNDER} (?:the )?gnu (?:\\w+ )?{_GPL}"),
    (None, "mit bsd apache", f"{_NOT_UNDER} (?:the )?(?:mit|bsd|apache)"),
    (None, "cc commons", f"{_NOT_UNDER} (?:a )?(?:cc|creative commons)"),
    (None, "domain", "(?:not|never|no longer) (?:yet )?in the public domain"),
    (None, "gpl", "(?:in)?compatible with the (?:gnu )?gpl"),
]

# Licence identifiers, titles and URLs that specify a version or variant.
_VERSIONED_NAMES = [
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero {_GPL} (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)? {_OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"(?:agpl {_VERSION_PREFIX}3(?: 0)?|agplv3) {_OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GPL}|gpl) (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl {_VERSION_PREFIX}3(?: 0)?|agplv?3"),
    ("agpl-1.0", "affero agpl", f"(?:affero {_GPL}|agpl) {_VERSION_PREFIX}1(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"(?:lgpl {_VERSION_PREFIX}3(?: 0)?|lgplv3) {_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser (?:{_GPL}|gpl) (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl {_VERSION_PREFIX}3(?: 0)?|lgplv?3"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:{_FSF} |{_VERSION_PREFIX})2 1 {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:lgpl {_VERSION_PREFIX}2|lgplv2) 1 {_OR_LATER}",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:{_GPL}|gpl) (?:{_FSF} |{_VERSION_PREFIX})2 1",
    ),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"(?:lgpl {_VERSION_PREFIX}2|lgplv?2) 1"),
    (
        "lgpl-2.0-or-later",
        "library lesser",
        f"(?:gnu )?(?:library|lesser) {_GPL} (?:{_FSF} |{_VERSION_PREFIX})2(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "library lesser",
        f"(?:gnu )?(?:library|lesser) {_GPL} (?:{_FSF} |{_VERSION_PREFIX})2(?: 0)?",
    ),
    ("lgpl-2.0", "lgpl lgplv2", f"lgpl {_VERSION_PREFIX}2(?: 0)?|lgplv2"),
    (
        "gpl-3.0-or-later",
        "general",
        f"(?:gnu )?{_GPL} (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv3) {_OR_LATER}",
    ),
    ("gpl-3.0", "general", f"(?:gnu )?{_GPL} (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl {_VERSION_PREFIX}3(?: 0)?|gplv?3"),
    (
        "gpl-2.0-or-later",
        "general",
        f"(?:gnu )?{_GPL} (?:{_FSF} |{_VERSION_PREFIX})2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv2) {_OR_LATER}",
    ),
    (
        "gpl-2.0-with-classpath",
        "classpath",
        f"(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv2) (?:only )?with (?:the )?classpath exception",
    ),
    (
        "gpl-2.0-with-syscall-note",
        "syscall",
        "gpl 2 0 (?:only )?with linux syscall note",
    ),
    ("gpl-2.0", "general", f"(?:gnu )?{_GPL} (?:{_FSF} |{_VERSION_PREFIX})2(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl {_VERSION_PREFIX}2(?: 0)?|gplv?2"),
    ("gpl-1.0", "general gpl", f"(?:{_GPL}|gpl) (?:{_FSF} 1|version 1|1 0)"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "apache-2.0-with-llvm",
        "llvm",
        f"apache (?:{_LICENSE} )?{_VERSION_PREFIX}2 0 with llvm exceptions?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0(?: {_LICENSE})?| {_LICENSE})",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 1",
    ),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:(?:4|four) clause|original|old) bsd",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:(?:3|three) clause|new|revised|modified) bsd",
    ),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause |plus )patent"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}|identifier mit 0"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit", "opensource", f"{_OSI_URL} mit"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "npl-1.1",
        "netscape npl",
        f"(?:netscape public {_LICENSE}|npl) {_VERSION_PREFIX}1 1",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) (?:{_VERSION_PREFIX}1 0|v10)",
    ),
    (
        "edl-1.0",
        "eclipse edl",
        f"(?:eclipse distribution {_LICENSE}|edl) {_VERSION_PREFIX}1 0",
    ),
    ("cpl-1.0", "common cpl", f"(?:common public {_LICENSE}|cpl) {_VERSION_PREFIX}1 0"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-2.1",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}2 1",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("bsl-1.0", "boost bsl", f"(?:boost software {_LICENSE}|bsl) {_VERSION_PREFIX}1 0"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    (
        "sspl-1.0",
        "server sspl",
        f"(?:server side public {_LICENSE}|sspl) {_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    (
        "cpal-1.0",
        "attribution cpal",
        f"(?:common public attribution {_LICENSE}|cpal) {_VERSION_PREFIX}1 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    ("ofl-1.0", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 0"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    (
        "psf-2.0",
        "python psf",
        f"(?:python software foundation {_LICENSE}|psf(?: {_LICENSE})?) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
    (
        "upl-1.0",
        "permissive upl",
        f"(?:universal permissive {_LICENSE}|upl) {_VERSION_PREFIX}1 0",
    ),
    (
        "blueoak-1.0.0",
        "oak blueoak",
        f"(?:blue oak model {_LICENSE}|blueoak) {_VERSION_PREFIX}1 0 0",
    ),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan permissive software {_LICENSE}|mulan ?psl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cern-ohl-p-2.0",
        "cern",
        f"cern ohl p|cern open hardware {_LICENSE} version 2 permissive",
    ),
    (
        "cern-ohl-w-2.0",
        "cern",
        f"cern ohl w|cern open hardware {_LICENSE} version 2 weakly reciprocal",
    ),
    (
        "cern-ohl-s-2.0",
        "cern",
        f"cern ohl s|cern open hardware {_LICENSE} version 2 strongly reciprocal",
    ),
    (
        "oldap-2.8",
        "openldap oldap",
        f"(?:openldap public {_LICENSE}|oldap) {_VERSION_PREFIX}2 8",
    ),
    ("nasa-1.3", "nasa", f"nasa open source agreement {_VERSION_PREFIX}1 3"),
    (
        "rpl-1.5",
        "reciprocal rpl",
        f"(?:reciprocal public {_LICENSE}|rpl) {_VERSION_PREFIX}1 5",
    ),
    (
        "cc-by-nc-nd-4.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-nd-3.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-nd-2.x",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}2 [05]",
    ),
    (
        "cc-by-nc-sa-4.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-sa-2.x",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}2 [05]",
    ),
    (
        "cc-by-nc-4.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc|{_CC} {_NC}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-3.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc|{_CC} {_NC}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-2.x",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nc|{_CC} {_NC}) {_VERSION_PREFIX}2 [05]",
    ),
    (
        "cc-by-nd-4.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nd|{_CC} {_ND}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nd-3.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nd|{_CC} {_ND}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nd-2.x",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by nd|{_CC} {_ND}) {_VERSION_PREFIX}2 [05]",
    ),
    (
        "cc-by-sa-4.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by sa|{_CC} {_SA}(?: {_LICENSE})?) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-sa-3.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by sa|{_CC} {_SA}(?: {_LICENSE})?) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-sa-2.x",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by sa|{_CC} {_SA}(?: {_LICENSE})?) {_VERSION_PREFIX}2 [05]",
    ),
    (
        "cc-by-4.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by|{_CC}(?: {_LICENSE})?) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-3.0",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by|{_CC}(?: {_LICENSE})?) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-2.x",
        "cc commons creativecommons",
        f"(?:(?:cc|{_CC_URL}) by|{_CC}(?: {_LICENSE})?) {_VERSION_PREFIX}2 [05]",
    ),
    ("cc0-1.0", "cc0 commons", f"(?:cc0|creative commons zero) {_VERSION_PREFIX}1 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    (
        "pdm-1.0",
        "creativecommons domain",
        "(?:creativecommons org publicdomain|public domain) mark 1 0",
    ),
    (
        "odbl-1.0",
        "database odbl",
        f"(?:open database {_LICENSE}|odbl) {_VERSION_PREFIX}1 0",
    ),
    (
        "odc-by-1.0",
        "commons odc",
        f"(?:open data commons attribution {_LICENSE}|odc by) {_VERSION_PREFIX}1 0",
    ),
    (
        "pddl-1.0",
        "dedication pddl",
        f"(?:public domain dedication (?:and )?{_LICENSE}|pddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cdla-permissive-2.0",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive {_VERSION_PREFIX}2 0",
    ),
    (
        "cdla-permissive-1.0",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive {_VERSION_PREFIX}1 0",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing {_VERSION_PREFIX}1 0",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"(?:open government {_LICENSE}|ogl) canada"),
    (
        "etalab-2.0",
        "etalab ouverte",
        f"(?:etalab|licence ouverte) {_VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland namensnennung|dl de by) {_VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland|dl de) zero {_VERSION_PREFIX}2 0",
    ),
    (
        "nlod-2.0",
        "norwegian nlod",
        f"(?:norwegian {_LICENSE} for open government data|nlod) {_VERSION_PREFIX}2 0",
    ),
    (
        "lal-1.3",
        "art",
        f"(?:free art {_LICENSE}|licence art libre) {_VERSION_PREFIX}1 3",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
]

# Distinctive phrases that identify a licence's text when its name is missing.
_LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "apache",
        "apache",
        "this product includes software developed (?:by|at) the apache software foundation",
    ),
    (
        "apache-2.0",
        "applicable",
        "unless required by applicable law or agreed to in writing software distributed",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "disclaims", "the author disclaims copyright to this source code"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute (?:and modify )?it",
    ),
    (
        "artistic",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        f"the accompanying program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "commons-clause",
        "sell",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "us-government",
        "government",
        "(?:is a )?work of the (?:united states|u s) (?:federal )?government",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:\\S+ ){0,8}prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "sold", "(?:software|product|application) is licen[cs]ed not sold"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "purposes",
        "for (?:academic |educational (?:and|or) )?research purposes only",
    ),
    ("no-data-mining", "mining", "including those for text and data mining"),
    (
        "no-data-mining",
        "mining",
        "text (?:and|or) data mining (?:is|are) (?:prohibited|not permitted|reserved)",
    ),
    (
        "no-model-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning|language)",
    ),
]

# Phrases whose labels are always reported, even when an overlapping match suppresses them.
_BASE_PHRASES = [
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
]

# Licence names without a version, and rights-reserved notices.
_LICENSE_NAMES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library) (?:{_GPL}|gpl)"),
    ("gpl", "gnu", f"gnu (?:{_GPL}|public {_LICENSE}|gpl)"),
    ("gpl", "licence", "general public licence"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("mit", "mit", f"mit (?:style |expat |x11 )?{_LICENSE}d?"),
    (
        "mit",
        "under",
        "(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?mit",
    ),
    ("mit", "license licence licencia", f"(?:{_LICENSE}|licencia) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE} isc"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?|{_LICENSE} bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "union", f"european union public {_LICENSE}"),
    ("ms-pl", "microsoft ms", f"microsoft public {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost (?:software )?{_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group {_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("ogl-games", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", f"openrail(?: m)?|open rail m|rail {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("cc-by-nc-nd", "cc commons", f"cc by nc nd|{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc commons", f"cc by nc sa|{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "cc commons", f"cc by nc|{_CC} {_NC}"),
    ("cc-by-nd", "cc commons", f"cc by nd|{_CC} {_ND}"),
    ("cc-by-sa", "cc commons", f"cc by sa|{_CC} {_SA}"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d utilisation commerciale",
    ),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    ("cc-by", "commons", "creative commons (?:attribution|namensnennung|atribución)"),
    ("cc0", "cc0 cc commons", "cc0|cc zero|creative commons zero"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "public-domain",
        "domain",
        "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "ist gemeinfrei|dans le domaine public|de dominio público",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("reserved", "derechos", "todos los derechos reservados"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    ("proprietary", "user", f"end user {_LICENSE} agreement"),
]

# Abbreviations and phrases that are only weak evidence of licence terms.
_HINTS = [
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("odbl", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("proprietary", "eula", "eula"),
    (
        "creative-commons",
        "commons creativecommons",
        "creative commons|creativecommons org",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    ("copyleft", "copyleft", "copyleft"),
    ("copyright", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
    ("no-warranty", "warranty", "provided as is without (?:any )?warranty"),
]


def _build_rules(
    entries: list[tuple], priority: int, confidence: float, base: bool = False
) -> list[LicenseRule]:
    return [
        LicenseRule(label, tuple(keywords.split()), pattern, priority, confidence, base)
        for label, keywords, pattern in entries
    ]


RULES = (
    *_build_rules(_NEGATIONS, priority=5, confidence=0.0),
    *_build_rules(_VERSIONED_NAMES, priority=4, confidence=0.95),
    *_build_rules(_LICENSE_TEXTS, priority=3, confidence=0.9),
    *_build_rules(_BASE_PHRASES, priority=2, confidence=0.75, base=True),
    *_build_rules(_LICENSE_NAMES, priority=2, confidence=0.75),
    *_build_rules(_HINTS, priority=1, confidence=0.4),
)

"""License detection rules, ordered from highest to lowest priority.

A signature is a regular expression over normalized text: lowercase words separated by single
spaces, without punctuation, so ``Apache-2.0`` becomes ``apache 2 0``. In a signature, ``..`` matches
up to six words, and ``@`` marks the keyword, a whole word that every match must contain. The keyword
is used as a prefilter: a rule is only evaluated on texts that contain it.
"""

import re
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Precedence of each type of evidence, used to resolve overlapping matches."""

    HINT = 0
    NAME = 1
    VERSION = 2
    TEXT = 3
    TAG = 4


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.7,
    Priority.VERSION: 0.85,
    Priority.TEXT: 0.95,
    Priority.TAG: 0.99,
}


class Rule(NamedTuple):
    """A signature with the label and priority assigned to its matches."""

    label: str
    signature: str
    priority: Priority

    @property
    def keyword(self) -> str:
        return re.search(r"@(\w+)", self.signature)[1]


# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_SIGNATURES = """
mit               permission is hereby granted free of charge to any person @obtaining a copy
mit               notice shall be included in all copies or @substantial portions of the software
isc               distribute this software for any purpose with or without @fee is hereby granted
bsd               @redistribution and use in source and binary forms with or without modification
bsd               @redistributions of source code must retain the above copyright notice
bsd               @redistributions in binary form must reproduce the above copyright notice
bsd-3-clause      be used to @endorse or promote products derived from this software
bsd-4-clause      all advertising materials @mentioning features or use of this software
apache-2.0        you may not use this file except in @compliance with the license
apache-2.0        licensed to the @apache software foundation .. contributor license agreements
apache-2.0        terms and conditions for use @reproduction and distribution
apache-1.1        this product includes software developed by the @apache software foundation
gpl-2.0           the licenses for most software are designed to take away your @freedom
gpl-3.0           is a free @copyleft license for software and other kinds of works
agpl-3.0          ensure @cooperation with the community in the case of network server software
lgpl-2.1          applies to some specially @designated software packages typically libraries
gfdl              with no @invariant sections no front cover texts
mpl-2.0           if a copy of the @mpl was not distributed with this file
mpl-2.0           this source code form is @incompatible with secondary licenses
mpl-1.1           the initial @developer of the original code is
epl               the @accompanying materials are made available under the terms of the
cddl              include this @cddl header in each file
unlicense         this is free and @unencumbered software released into the public domain
cc0-1.0           has @waived all copyright and related or neighbou?ring rights
cc0-1.0           @dedicated all copyright and related and neighbou?ring rights
zlib              the origin of this software must not be @misrepresented
zlib              altered source versions must be @plainly marked as such
bsl-1.0           to any person or @organization obtaining a copy of the software and accompanying
wtfpl             you just do what the @fuck you want to
beerware          you can buy me a @beer in return
json              the software shall be used for good not @evil
postgresql        without fee and without a written @agreement is hereby granted
openssl           developed by the @openssl project for use in the openssl toolkit
php-3.01          this product includes @php software freely available from
ofl               neither the @font software nor any of its individual components
ms-pl             this license @governs use of the accompanying software
ncsa              to @deal with the software without restriction
x11               the name of the x @consortium shall not be used in advertising
artistic          under the same terms as @perl itself
ruby              under the same terms as @ruby
python-2.0        this license agreement is between the @python software foundation
hpnd              and this permission notice appear in @supporting documentation
fsfap             are permitted in any medium without @royalty provided the copyright notice
blessing          in place of a legal notice here is a @blessing
unicode           obtaining a copy of the @unicode data files
lppl              this work has the @lppl maintenance status
curl              the name of a copyright holder shall not be used in @advertising
ntp               not be used in advertising or @publicity pertaining to distribution
tcl               no written agreement licen[sc]e or @royalty fee is required
libpng            use of this source code as a component to supporting the @png file format
ijg               based in part on the work of the independent @jpeg group
ftl               portions of this software are copyright .. the @freetype project
vim               no restrictions on distributing unmodified copies of @vim
sleepycat         must be @accompanied by information on how to obtain complete source code
fsful             gives @unlimited permission to copy (distribute and modify|and or distribute) it
fair              usage of the works is permitted provided that this @instrument is retained
upl-1.0           to any piece of software and or hardware listed in the @lrgrwrks
busl-1.1          effective on the change date or the fourth @anniversary
elastic-2.0       you may not provide the software to third parties as a @hosted or managed service
commons-clause    does not grant to you the right to @sell the software
classpath-exception  permission to link this library with independent @modules
llvm-exception    apache licen[sc]e v2 0 with @llvm exceptions
gcc-exception     @gcc runtime library exception
gutenberg         under the terms of the project @gutenberg licen[sc]e
cc-by             permits @unrestricted use distribution and reproduction in any medium
us-government     is a work of the (united states|u s) @government
ietf              subject to @bcp 78 and the ietf trust s legal provisions
ogl-uk            contains public @sector information licensed under
proprietary       @unauthorized (copying|use|distribution|reproduction) .. is( strictly)? prohibited
proprietary       @unauthorised (copying|use|distribution|reproduction) .. is( strictly)? prohibited
proprietary       no part of this (publication|book|work|document|site) may be @reproduced
proprietary       may not be (published )?(broadcast )?(rewritten|copied) or @redistributed
"""

# License names and abbreviations. Each also generates one rule per version in ``_VERSIONS``.
_LICENSE_NAME_SIGNATURES = """
mit               @mit license
mit               @mit (licence|licensed|style licen[sc]e)
mit               (licen[sc]e|lizenz|licencia|licensed under) @mit
mit               @expat licen[sc]e
mit-0             @mit no attribution
apache            @apache license
apache            @apache (licence|licensed|lizenz|software licen[sc]e)
apache            (licen[sc]e|licencia|licensed under( the)?) @apache( licen[sc]e)?
gpl               @general public license
gpl               @general public licence
gpl               @gpl
gpl               licence @publique générale( gnu)?
gpl               @licencia pública general( de)?( gnu)?
lgpl              (lesser|library)( gnu)? @general public licen[sc]e
lgpl              @lgpl
agpl              @affero( gnu)? (general public licen[sc]e|gpl)
agpl              @agpl
gfdl              free @documentation licen[sc]e
gfdl              @gfdl
bsd               @bsd( style)? licen[sc]ed?
bsd-2-clause      @bsd (2|two) clause( licen[sc]e)?
bsd-2-clause      (simplified|(2|two) clause) @bsd( licen[sc]e)?
bsd-2-clause      @freebsd licen[sc]e
bsd-3-clause      @bsd (3|three) clause( licen[sc]e)?
bsd-3-clause      (new|modified|revised|(3|three) clause) @bsd( licen[sc]e)?
bsd-4-clause      @bsd (4|four) clause( licen[sc]e)?
bsd-4-clause      (original|(4|four) clause) @bsd( licen[sc]e)?
0bsd              (0|zero) clause @bsd( licen[sc]e)?
0bsd              @0bsd
isc               @isc licen[sc]e
mpl               @mozilla public licen[sc]e
mpl               (under( the)?|licen[sc]e) @mpl
epl               @eclipse public licen[sc]e
edl               @eclipse distribution licen[sc]e
cddl              common development and @distribution licen[sc]e
cddl              @cddl
cpl               @common public licen[sc]e
eupl              @european union public licen[sc]e
eupl              @eupl
cecill            @cecill
artistic          @artistic licen[sc]e
afl               @academic free licen[sc]e
osl               open @software licen[sc]e
ecl               @educational community licen[sc]e
bsl               @boost software licen[sc]e
busl              @business source licen[sc]e
sspl              @server side public licen[sc]e
elastic           @elastic licen[sc]e
commons-clause    @commons clause
polyform          @polyform (noncommercial|shield|strict|small business|perimeter)
upl               universal @permissive licen[sc]e
ms-pl             @microsoft public licen[sc]e
ms-rl             @microsoft reciprocal licen[sc]e
apsl              @apple public source licen[sc]e
npl               @netscape public licen[sc]e
ipl               @ibm public licen[sc]e
zpl               @zope public licen[sc]e
lppl              @latex project public licen[sc]e
ofl               open @font licen[sc]e
python            @python software foundation licen[sc]e
php               @php licen[sc]e
ruby              @ruby licen[sc]e
postgresql        @postgresql licen[sc]e
openssl           @openssl licen[sc]e
zlib              @zlib( libpng)? licen[sc]e
x11               @x11 licen[sc]e
ncsa              @ncsa open source licen[sc]e
w3c               @w3c (software|document)( and document)?( notice and)? licen[sc]e
mulanpsl          @mulan (permissive software licen[sc]e|psl)
hippocratic       @hippocratic licen[sc]e
openrail          @openrail
unlicense         @unlicense
wtfpl             @wtfpl
beerware          @beer ware licen[sc]e
odbl              open @database licen[sc]e
odbl              @odbl
odc-by            open data @commons attribution licen[sc]e
pddl              public domain @dedication and licen[sc]e
cdla              @community data licen[sc]e agreement
ogl-uk            open @government licen[sc]e
etalab            licence @ouverte
dl-de             @datenlizenz deutschland
lal               (licence|free) @art (libre|licen[sc]e)
qpl               q @public licen[sc]e
rpl               @reciprocal public licen[sc]e
cpal              @common public attribution licen[sc]e
cpol              code @project open licen[sc]e
spl               @sun public licen[sc]e
erlpl             @erlang public licen[sc]e
nasa              @nasa open source agreement
oldap             @openldap public licen[sc]e
blueoak           blue @oak model licen[sc]e
fsl               @functional source licen[sc]e
cern-ohl          @cern open hardware licen[sc]e
nlod              @norwegian licen[sc]e for open government data
cc                creative @commons
cc0               @cc0
cc0               creative @commons zero
"""

_VERSIONS = {
    "apache": "1.0 1.1 2.0",
    "gpl": "1.0 2.0 3.0",
    "lgpl": "2.0 2.1 3.0",
    "agpl": "1.0 3.0",
    "gfdl": "1.1 1.2 1.3",
    "mpl": "1.0 1.1 2.0",
    "epl": "1.0 2.0",
    "cddl": "1.0 1.1",
    "eupl": "1.1 1.2",
    "cecill": "2.0 2.1",
    "artistic": "1.0 2.0",
    "afl": "2.1 3.0",
    "osl": "2.1 3.0",
    "bsl": "1.0",
    "busl": "1.1",
    "elastic": "2.0",
    "ofl": "1.1",
    "odbl": "1.0",
    "ogl-uk": "2.0 3.0",
    "cc0": "1.0",
}

# Phrases that indicate usage terms without identifying a specific license.
_HINT_SIGNATURES = """
all-rights-reserved  all rights @reserved
all-rights-reserved  alle rechte @vorbehalten
all-rights-reserved  tous @droits réservés
all-rights-reserved  todos los @derechos reservados
all-rights-reserved  tutti i @diritti riservati
all-rights-reserved  todos os @direitos reservados
copyright            @copyright( c| ©)? (19|20)[0-9][0-9]
public-domain        (in|into|to) the public @domain
public-domain        public @domain (mark|dedication)
non-commercial       (for non|not for) @commercial (use|purposes)
non-commercial       for @noncommercial (use|purposes)
non-commercial       for (personal|educational|research|academic) (use|purposes) @only
proprietary          @proprietary (and confidential|licen[sc]e)
proprietary          confidential and @proprietary
proprietary          end user licen[sc]e @agreement
proprietary          without( the)?( prior| express)+ written @permission
no-mining            (text and )?data @mining .. (reserved|prohibited)
no-mining            (not|never) be used (for|to) train(ing)?( ai| machine learning)? @models
unknown              @licensed under
unknown              see( the)? @license (file|txt|md)
"""

# Maps each Creative Commons abbreviation to a pattern for its spelled-out conditions.
_CREATIVE_COMMONS = {
    "by": "",
    "by sa": " share( )?alike",
    "by nd": " no( )?deriv(s|atives|ative works)",
    "by nc": " non( )?commercial",
    "by nc sa": " non( )?commercial share( )?alike",
    "by nc nd": " non( )?commercial no( )?deriv(s|atives|ative works)",
}
_CREATIVE_COMMONS_VERSIONS = "2.0 2.5 3.0 4.0"

# Canonical license URLs.
_URL_SIGNATURES = """
apache-2.0        @apache org licenses license 2 0
gpl               @gnu org (licenses|copyleft) gpl html
gpl-2.0           @gnu org licenses( old licenses)? gpl 2 0
gpl-3.0           @gnu org licenses gpl 3 0
lgpl-2.1          @gnu org licenses( old licenses)? lgpl 2 1
lgpl-3.0          @gnu org licenses lgpl 3 0
agpl-3.0          @gnu org licenses agpl 3 0
mpl-2.0           @mozilla org mpl 2 0
epl-1.0           @eclipse org legal epl v10
epl-2.0           @eclipse org legal epl 2 0
mit               @opensource org licenses? mit
isc               @opensource org licenses? isc
bsl-1.0           @boost org license 1 0
unlicense         @unlicense org
cc0-1.0           @creativecommons org publicdomain zero 1 0
public-domain     @creativecommons org publicdomain mark 1 0
odbl              @opendatacommons org licenses odbl
"""

# Unversioned SPDX identifiers. Versioned identifiers are derived from ``_VERSIONS``.
_SPDX_IDENTIFIERS = """mit mit-0 isc 0bsd bsd-2-clause bsd-3-clause bsd-4-clause unlicense wtfpl zlib x11
    ncsa postgresql openssl ms-pl ms-rl"""


def _parse_rules(table: str, priority: Priority) -> list[Rule]:
    return [
        Rule(*line.split(maxsplit=1), priority) for line in table.strip().splitlines()
    ]


def _version_pattern(version: str) -> str:
    """Build a version regex. The one for ``2.0`` also matches ``2``, ``v2`` and ``version 2``."""
    major, minor = version.split(".")
    return f"( version| v)? v?{major}" + ("( 0)?" if minor == "0" else f" {minor}")


def _versioned_rules(
    label: str, signature: str, versions: str, priority: Priority
) -> list[Rule]:
    return [
        Rule(f"{label}-{v}", signature + _version_pattern(v), priority)
        for v in versions.split()
    ]


def _gnu_rules(label: str, name_pattern: str) -> list[Rule]:
    """Build rules for the standard GNU notice (version last) and abbreviations like ``GPLv3``."""
    notice = f"{name_pattern} as published by the free software foundation( either)?"
    rules = _versioned_rules(label, notice, _VERSIONS[label], Priority.TEXT)
    for version in _VERSIONS[label].split():
        abbreviation = f"@{label}v{version.removesuffix('.0').replace('.', ' ')}"
        rules.append(Rule(f"{label}-{version}", abbreviation, Priority.VERSION))
    return rules


def _creative_commons_rules(abbreviation: str, conditions: str) -> list[Rule]:
    label = f"cc-{abbreviation.replace(' ', '-')}"
    versions = _CREATIVE_COMMONS_VERSIONS
    rules = _versioned_rules(
        label, f"@creativecommons org licenses {abbreviation}", versions, Priority.TAG
    )
    for name_pattern in (
        f"@cc {abbreviation}",
        f"creative @commons attribution{conditions}",
    ):
        rules += [Rule(label, name_pattern, Priority.NAME)]
        rules += _versioned_rules(label, name_pattern, versions, Priority.VERSION)
    return rules


def _build_all_rules() -> tuple[Rule, ...]:
    name_rules = _parse_rules(_LICENSE_NAME_SIGNATURES, Priority.NAME)
    rules = _parse_rules(_URL_SIGNATURES, Priority.TAG) + _parse_rules(
        _LICENSE_TEXT_SIGNATURES, Priority.TEXT
    )
    rules += name_rules + _parse_rules(_HINT_SIGNATURES, Priority.HINT)
    for label, signature, _ in name_rules:
        rules += _versioned_rules(
            label, signature, _VERSIONS.get(label, ""), Priority.VERSION
        )
    rules += _gnu_rules("gpl", "gnu @general public licen[sc]e")
    rules += _gnu_rules("lgpl", "gnu (lesser|library) @general public licen[sc]e")
    rules += _gnu_rules("agpl", "gnu @affero general public licen[sc]e")
    for abbreviation, conditions in _CREATIVE_COMMONS.items():
        rules += _creative_commons_rules(abbreviation, conditions)
    versioned_labels = (
        f"{label}-{v}"
        for label, versions in _VERSIONS.items()
        for v in versions.split()
    )
    for label in (*_SPDX_IDENTIFIERS.split(), *versioned_labels):
        normalized_label = re.sub("[-.]", " ", label)
        rules.append(
            Rule(label, f"@spdx license identifier {normalized_label}", Priority.TAG)
        )
    return tuple(sorted(rules, key=lambda rule: -rule.priority))


RULES = _build_all_rules()

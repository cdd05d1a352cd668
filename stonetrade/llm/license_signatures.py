"""License detection signatures, in priority order.

Each line contains a label and a regex matched against lowercase words separated by single spaces,
so "CC BY-NC 4.0" is normalized to `cc by nc 4 0`. Uppercase words are prefilter keywords: a
signature is only evaluated on texts containing one of them, so every match must include one.
"""

import re
from dataclasses import dataclass

_SHORTHANDS = {
    "{license}": "licen[cs]e[sd]?",
    "{LICENSE}": "(LICENSE|LICENCE|LICENSED|LICENCED)",
    "{v}": "(version |ver |v ?)?",
    "{word}": "[^<]+",
    "{spdx}": "SPDX license identifier",
    "{cc}": "creative COMMONS( licen[cs]e)? attribution",
    "{nc}": "non ?commercial",
    "{sa}": "share ?alike",
    "{nd}": "no ?deriv(s|atives|ative works)",
    "{fsf}": "as published by the free software foundation( either)?",
}

# Machine-readable SPDX identifiers.
_SPDX_TAG_PATTERNS = r"""
agpl-3          {spdx} agpl 3( 0)?
lgpl-2.1        {spdx} lgpl 2 1
lgpl-2          {spdx} lgpl 2 0
lgpl-3          {spdx} lgpl 3( 0)?
gpl-2           {spdx} gpl 2( 0)?
gpl-3           {spdx} gpl 3( 0)?
apache-2        {spdx} apache 2( 0)?
mit-0           {spdx} mit 0
mit             {spdx} mit
bsd-0           {spdx} 0bsd
bsd-2           {spdx} bsd 2 clause
bsd-3           {spdx} bsd 3 clause
bsd-4           {spdx} bsd 4 clause
isc             {spdx} isc
mpl-2           {spdx} mpl 2( 0)?
epl-1           {spdx} epl 1( 0)?
epl-2           {spdx} epl 2( 0)?
boost-1         {spdx} bsl 1( 0)?
busl-1.1        {spdx} busl 1 1
zlib            {spdx} zlib
unlicense       {spdx} unlicense
cc0             {spdx} cc0( 1 0)?
"""

# Canonical license URLs.
_URL_PATTERNS = r"""
cc-by-nc-nd     CREATIVECOMMONS org licenses by nc nd
cc-by-nc-sa     CREATIVECOMMONS org licenses by nc sa
cc-by-nc        CREATIVECOMMONS org licenses by nc
cc-by-nd        CREATIVECOMMONS org licenses by nd
cc-by-sa        CREATIVECOMMONS org licenses by sa
cc-by           CREATIVECOMMONS org licenses by
cc0             CREATIVECOMMONS org publicdomain zero
public-domain   CREATIVECOMMONS org publicdomain mark
apache-2        APACHE org licenses license 2 0
apache-1.1      APACHE org licenses license 1 1
agpl-3          GNU org licenses agpl( 3 0)?
lgpl-2.1        GNU org licenses (old licenses )?lgpl 2 1
lgpl-3          GNU org licenses lgpl 3 0
gpl-2           GNU org licenses (old licenses )?gpl 2 0
gpl-3           GNU org licenses gpl 3 0
gfdl            GNU org (licenses|copyleft) fdl
mit             OPENSOURCE org licenses? mit
bsd-2           OPENSOURCE org licenses? bsd 2 clause
bsd-3           OPENSOURCE org licenses? bsd 3 clause
isc             OPENSOURCE org licenses? isc
mpl-2           MOZILLA org (en us )?mpl 2 0
epl-1           ECLIPSE org legal epl v10
epl-2           ECLIPSE org legal epl (2 0|v20)
boost-1         BOOST org license 1 0
odbl            OPENDATACOMMONS org licenses odbl
odc-by          OPENDATACOMMONS org licenses by
pddl            OPENDATACOMMONS org licenses pddl
ofl             scripts SIL org ofl
ogl             NATIONALARCHIVES gov uk doc open government licence
unlicense       UNLICENSE org
wtfpl           WTFPL net
"""

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_PATTERNS = r"""
mit             permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit             this permission notice shall be included in all copies or substantial PORTIONS of the software
boost-1         permission is HEREBY granted free of charge to any person or organization obtaining a copy
ofl             permission is HEREBY granted free of charge to any person obtaining a copy of the font software
unicode         permission is HEREBY granted free of charge to any person obtaining a copy of (the unicode )?data files
isc             distribute this software for any purpose with or without fee is HEREBY granted provided that
postgresql      for any purpose without fee and without a written agreement is HEREBY granted
hpnd            this software and its documentation for any purpose and without fee is HEREBY granted
bsd-4           all advertising materials MENTIONING features or use of this software must display
bsd-3           may be used to ENDORSE or promote products derived from this software without specific prior
bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
zlib            the origin of this software must not be MISREPRESENTED
zlib            altered source versions must be PLAINLY marked as such
apache-2        licensed to the APACHE software foundation asf under one or more contributor license agreements
apache-2        terms and conditions for use REPRODUCTION and distribution
mpl-2           if a copy of the MPL was not distributed with this file
mpl-2           this source code form is INCOMPATIBLE with secondary licenses
agpl-3          AFFERO general public {license} {fsf} version 3
lgpl-2.1        LESSER general public {license} {fsf} version 2 1
lgpl-3          LESSER general public {license} {fsf} version 3
lgpl-2          GNU library general public {license} {fsf} version 2
gpl-2           GNU general public {license} {fsf} version 2
gpl-3           GNU general public {license} {fsf} version 3
gfdl            with no INVARIANT sections no front cover texts and no back cover texts
fsf-permissive  with or without modification are permitted in any medium without ROYALTY
unlicense       this is free and UNENCUMBERED software released into the public domain
cc0             has WAIVED all copyright and related or neighbou?ring rights
beerware        you can buy me a BEER in return
json            the software shall be used for good not EVIL
perl            under the same terms as PERL( 5)? itself
sqlite-blessing in place of a legal notice here is a BLESSING
"""

# Full license names, most with a version.
_NAME_PATTERNS = r"""
mit             under the mit LICENSE
apache-2        APACHE license version 2
apache-2        APACHE (software )?{license} {v}2( 0)?
apache-1.1      APACHE (software )?{license} {v}1 1
agpl-3          (gnu )?AFFERO (general public {license}|gpl) {v}3( 0)?
lgpl-2.1        (gnu )?LESSER (general public {license}|gpl) {v}2 1
lgpl-3          (gnu )?LESSER (general public {license}|gpl) {v}3( 0)?
lgpl-2          (gnu )?library general public {LICENSE} {v}2( 0)?
gpl-1           (gnu )?general public {LICENSE} {v}1( 0)?
gpl-2           (gnu )?general public {LICENSE} (gpl )?{v}2( 0)?
gpl-3           (gnu )?general public {LICENSE} (gpl )?{v}3( 0)?
gpl-2           version 2( 0)? of the GNU general public {license}
gpl-3           version 3( 0)? of the GNU general public {license}
gfdl            GNU free documentation {license}
cc-by-nc-nd     {cc} {nc} {nd}
cc-by-nc-sa     {cc} {nc} {sa}
cc-by-nc        {cc} {nc}
cc-by-nd        {cc} {nd}
cc-by-sa        {cc} {sa}
cc-by           {cc}
cc0             creative COMMONS (cc0|zero|public domain dedication)
cc-by-nc-nd     NAMENSNENNUNG nicht ?kommerziell keine bearbeitung(en)?
cc-by-nc-sa     NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc        NAMENSNENNUNG nicht ?kommerziell
cc-by-sa        NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by           creative commons NAMENSNENNUNG
cc-by-nc        attribution pas d ?(’)?utilisation COMMERCIALE
cc-by-sa        attribution PARTAGE dans les mêmes conditions
cc-by-nc-sa     (atribución|reconocimiento) (NOCOMERCIAL|no COMERCIAL) compartir ?igual
cc-by-nc        (atribución|reconocimiento) (NOCOMERCIAL|no COMERCIAL)
cc-by-sa        (atribución|reconocimiento) (COMPARTIRIGUAL|COMPARTIR igual)
cc-by-sa        atribuição (COMPARTILHAIGUAL|COMPARTILHA igual)
bsd-0           (zero clause BSD|BSD zero clause)( {license})?
bsd-2           (2|two) clause BSD( {license})?
bsd-2           (simplified BSD|FREEBSD) {license}
bsd-3           (3|three) clause BSD( {license})?
bsd-3           (new|modified|revised) BSD {license}
bsd-4           ((4|four) clause|original) BSD {license}
mpl-1.1         MOZILLA public {license} {v}1 1
mpl-2           MOZILLA public {license} {v}2( 0)?
epl-1           ECLIPSE public {license} {v}1( 0)?
epl-2           ECLIPSE public {license} {v}2( 0)?
edl-1           ECLIPSE distribution {license}
cddl            common development and distribution {LICENSE}
cpl-1           common public {LICENSE}
cpal-1          common public attribution {LICENSE}
eupl            european union public {LICENSE}
artistic-1      ARTISTIC {license} {v}1( 0)?
artistic-2      ARTISTIC {license} {v}2( 0)?
boost-1         BOOST software {license}
afl             academic free {LICENSE}
osl             open software {LICENSE}
ecl-2           educational community {LICENSE}
ms-pl           microsoft (public|permissive) {LICENSE}
ms-rl           microsoft RECIPROCAL {license}
apsl            apple public source {LICENSE}
ibm-pl          IBM public {license}
sun-pl          sun public {LICENSE}
npl             NETSCAPE public {license}
qpl             q public {LICENSE}
zpl             ZOPE public {license}
lppl            LATEX project public {license}
psf             (PYTHON software foundation|PSF) {license}
ncsa            (university of illinois )?NCSA open source {license}
upl             universal PERMISSIVE {license}
mulan-psl       MULAN (permissive software {license}|psl)
blue-oak        blue OAK model {license}
mit-0           mit no ATTRIBUTION( {license})?
ofl             (sil )?open font {LICENSE}
ubuntu-font     UBUNTU font {license}
odbl            (open data commons )?open database {LICENSE}
odc-by          open data COMMONS attribution( {license})?
pddl            public domain DEDICATION and {license}
cdla            community data {LICENSE} agreement
ogl             open government {LICENSE}
etalab          licence OUVERTE
dl-de           DATENLIZENZ deutschland
free-art        (free art {LICENSE}|LICENCE art libre)
opl             open publication {LICENSE}
open-game       open game {LICENSE}
sspl            server side public {LICENSE}
busl-1.1        business source {LICENSE}
elastic         ELASTIC {license}
fsl             functional source {LICENSE}
polyform-nc     POLYFORM {nc}
commons-clause  COMMONS clause
hippocratic     HIPPOCRATIC {license}
openrail        (OPENRAIL|CREATIVEML open rail|responsible ai {LICENSE})
"""

# Abbreviations and unversioned license names.
_MENTION_PATTERNS = r"""
cc-by-nc-nd     CC by nc nd
cc-by-nc-sa     CC by nc sa
cc-by-nc        CC by nc
cc-by-nd        CC by nd
cc-by-sa        CC by sa
cc-by           CC by ([1-4] [05]|{license})
cc0             CC0 (1 0|universal|{license})
apache-2        APACHE {v}2( 0 {license}| 0| {license})
agpl-3          (AGPL {v}3( 0)?|AGPLV3|AGPL3)
lgpl-2.1        (LGPL {v}2|LGPLV2|LGPL2) 1
lgpl-3          (LGPL {v}3( 0)?|LGPLV3|LGPL3)
gpl-2           (gnu )?(GPL {v}2( 0)?|GPLV2|GPL2)
gpl-3           (gnu )?(GPL {v}3( 0)?|GPLV3|GPL3)
bsd-2           BSD (2|two) clause
bsd-3           BSD (3|three) clause
bsd-4           BSD (4|four) clause
mpl-1.1         MPL {v}1 1
mpl-2           (MPL {v}2( 0)?|MPLV2|MPL2)
epl-1           EPL {v}1 0
epl-2           EPL {v}2 0
eupl            EUPL {v}1 [0-2]
cddl            CDDL ({v}1 [01]|{license})
cecill          CECILL ([bc]|{v}[12]|{license})
gfdl            (GFDL|gnu FDL)
odbl            ODBL
ofl             (sil OFL|OFL {v}1 1)
sspl            SSPL ({v}1|{license})
wtfpl           WTFPL
agpl            ((gnu )?AFFERO general public {license}|gnu AGPL|AGPL {license})
lgpl            ((gnu )?(lesser|library) general public {LICENSE}|gnu LGPL|LGPL {license})
gpl             (GNU (general )?public {license}|gnu GPL|GPL {license})
apache          APACHE (software )?{license}
mpl             MOZILLA public {license}
epl             ECLIPSE public {license}
artistic        (perl|under the) ARTISTIC {license}
bsd             BSD (style )?{license}
mit             (mit|expat) (style )?{LICENSE}
mit             (der mit LIZENZ|LICENCIA mit|sous LICENCE mit)
x11             X11 {license}
isc             ISC {license}
zlib            ZLIB (libpng )?{license}
openssl         OPENSSL {license}
php             PHP {license}
ruby            RUBY {license}
postgresql      POSTGRESQL {license}
vim             VIM {license}
unlicense       the UNLICENSE
beerware        (BEERWARE|beer WARE) {license}
mit             {LICENSE}( under)? mit
"""

# Rights statements that do not name a specific license.
_STATEMENT_PATTERNS = r"""
public-domain   (released|placed|dedicated) (in|into|to) the public DOMAIN
public-domain   this (work|file|text|image|document) is in the public DOMAIN
public-domain   no known COPYRIGHT restrictions
public-domain   (ist|sind) GEMEINFREI
non-commercial  for (personal )?(and )?(NONCOMMERCIAL|non COMMERCIAL) (use|purposes) only
non-commercial  (not for COMMERCIAL use|COMMERCIAL use is (strictly )?(prohibited|forbidden|not permitted))
no-ai-training  (may|must|shall) not be used (to TRAIN|for TRAINING)( {word}){0,3} (ai|models|artificial intelligence)
no-ai-training  (including|reserves)( {word}){0,4} text and data MINING
proprietary     all rights RESERVED
proprietary     alle rechte VORBEHALTEN
proprietary     tous DROITS r[ée]serv[ée]s
proprietary     todos (los derechos|os direitos) RESERVADOS
proprietary     tutti i diritti (sono )?RISERVATI
proprietary     alle rechten VOORBEHOUDEN
proprietary     (PROPRIETARY and confidential|confidential and PROPRIETARY)
proprietary     no part of this {word} may be REPRODUCED
proprietary     (UNAUTHORIZED|UNAUTHORISED) (copying|reproduction|distribution)( {word}){0,8} is (strictly )?prohibited
eula            end user {LICENSE} agreement
"""


@dataclass(frozen=True)
class Signature:
    """Maps a `pattern` to a license `label` and `confidence` score. See the module docstring for pattern syntax."""

    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        return sorted(
            {word.lower() for word in re.findall("[A-Z][A-Z0-9]+", self.pattern)}
        )

    @property
    def regex(self) -> str:
        return self.pattern.lower()


def _parse_signatures(table: str, confidence: float) -> list[Signature]:
    for shorthand, expansion in _SHORTHANDS.items():
        table = table.replace(shorthand, expansion)
    return [
        Signature(*line.split(maxsplit=1), confidence)
        for line in table.strip().splitlines()
    ]


SIGNATURES = (
    *_parse_signatures(_SPDX_TAG_PATTERNS, 0.99),
    *_parse_signatures(_URL_PATTERNS, 0.95),
    *_parse_signatures(_LICENSE_TEXT_PATTERNS, 0.95),
    *_parse_signatures(_NAME_PATTERNS, 0.9),
    *_parse_signatures(_MENTION_PATTERNS, 0.75),
    *_parse_signatures(_STATEMENT_PATTERNS, 0.6),
)

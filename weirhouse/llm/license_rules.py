"""Regex rules for license detection.

Patterns match lowercase words separated by single spaces, so "2.0" is written as ``2 0``. Exactly
one whole word is prefixed with ``@`` to mark the anchor, where the rule is evaluated. A match can
extend up to ``WORDS_BEFORE`` words before the anchor and ``WORDS_AFTER`` words after it.
Alternations must be enclosed in parentheses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

WORDS_BEFORE = 12
WORDS_AFTER = 24

# Macros expanded in rule patterns.
_MACROS = {
    "LICENSE": "licen[sc]e",
    "V": "(version |ver |v |v)?",
    "FSF": "( as published by the free software foundation)?( either)?",
    "LATER": "( 0)?( of the licen[sc]e)? or (at your option )?(any )?(later|newer)( version)?",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(s|atives|ative works)",
}


@dataclass(frozen=True)
class Rule:
    """A license detection rule. Rules without a ``label`` only suppress overlapping matches."""

    label: str | None
    priority: int
    confidence: float
    pattern: str

    def __post_init__(self) -> None:
        if len(re.findall(r"@[a-z0-9]+", self.pattern)) != 1:
            raise ValueError(f"the pattern needs exactly one anchor: {self.pattern}")

    @property
    def regex(self) -> str:
        return re.sub(r"(?<!\\)[A-Z]+", lambda macro: _MACROS[macro[0]], self.pattern)

    @property
    def anchor(self) -> str:
        return re.search(r"@([a-z0-9]+)", self.pattern)[1]

    @property
    def keywords(self) -> list[str]:
        """Words required for a match: the anchor and the two longest outside parentheses."""
        stripped, n_replaced = (
            self.pattern.replace("LICENSE", "license").replace(" ?", "_"),
            1,
        )
        while n_replaced:
            stripped, n_replaced = re.subn(r"\([^()]*\)", "_", stripped)
        literals = [
            word for word in stripped.split() if re.fullmatch("[a-z0-9]+", word)
        ]
        words = [self.anchor, *sorted(literals, key=len, reverse=True)[:2]]
        return ["license" if word == "licence" else word for word in words]


def _parse_rules(priority: int, confidence: float, table: str) -> tuple[Rule, ...]:
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return tuple(
        Rule(None if name == "-" else name, priority, confidence, p) for name, p in rows
    )


# Exact matches for the three most common notices.
BASE_RULES = _parse_rules(
    2,
    0.85,
    """
    mit                 under the @mit license
    apache-2            @apache license version 2
    cc-by-nc            @cc by nc
    """,
)

# Negated license statements and known false positives.
_NEGATION_RULES = _parse_rules(
    4,
    0.0,
    """
    -   @not (licen[sc]ed|released|distributed|available|published) under( the| an?)?( gnu)? [^ ]+
    -   no @longer (licen[sc]ed|released|distributed|available) under( the| an?)?( gnu)? [^ ]+
    -   @formerly (licen[sc]ed|released|distributed) under( the| an?)?( gnu)? [^ ]+
    -   @previously (licen[sc]ed|released|distributed) under( the| an?)?( gnu)? [^ ]+
    -   @incompatible with( the)? (gnu|[al]?gpl(v[23])?|apache|mit|bsd|mpl)
    -   not @compatible with( the)? (gnu|[al]?gpl(v[23])?|apache|mit|bsd|mpl)
    -   not( yet)? in the public @domain
    -   public @domain (names?|controllers?|registry|suffix)
    -   @mit LICENSE plates?
    -   (takes?|took|taken|taking|some|with) @artistic LICENSE
    """,
)

# Excerpts from license texts and standard headers.
_LICENSE_TEXT_RULES = _parse_rules(
    3,
    0.95,
    """
    mit                 permission is @hereby granted free of charge to any person obtaining a copy of this software
    mit                 permission notice shall be included in all copies or @substantial portions of the software
    apache-2            licensed to the @apache software foundation asf under one or more contributor LICENSE agreements
    apache-2            (www )?@apache org licenses license 2 0
    apache-1.1          this product includes software developed by the @apache software foundation .* alternately
    bsd                 @redistribution and use in source and binary forms with or without modification are permitted
    bsd-3-clause        may be used to @endorse or promote products derived from this software
    bsd-4-clause        all @advertising materials mentioning features or use of this software must display
    bsd-3-clause-clear  no express or implied licenses to any party s @patent rights are granted by this license
    isc                 for any purpose with or without @fee is hereby granted provided that the above copyright notice
    hpnd                its documentation for any purpose and without @fee is hereby granted
    x11                 the name of the x @consortium shall not be used in advertising
    zlib                the origin of this software must not be @misrepresented
    zlib                altered source versions must be @plainly marked as such
    boost-1             to any person or @organization obtaining a copy of the software and accompanying documentation
    unlicense           this is free and @unencumbered software released into the public domain
    cc0-1               has @waived all copyright and related or neighbou?ring rights
    cc0-1               @dedicated all copyright and related and neighbou?ring rights to this software to the public domain
    json                the software shall be used for good not @evil
    beerware            you can buy me a @beer in return
    sqlite-blessing     in place of a legal notice here is a @blessing
    postgresql          for any purpose without fee and without a written @agreement is hereby granted
    ncsa                to @deal with the software without restriction
    mpl-2               if a copy of the @mpl was not distributed with this file
    mpl-2               @mozilla org mpl 2 0
    epl-1               @eclipse org legal epl v10
    epl-2               @eclipse org legal epl (2 0|v20)
    ofl                 neither the @font software nor any of its individual components
    fsf-all-permissive  are permitted in any medium without @royalty provided the copyright notice and this notice are preserved
    fsf-unlimited       gives @unlimited permission to copy( and or)? distribute
    gfdl                with no @invariant sections no front cover texts and no back cover texts
    perl                under the same terms as( the)? @perl( 5)?( programming language system)? itself
    ruby                under the same terms as @ruby( itself)?
    openssl             this product includes software developed by the @openssl project
    php                 this product includes @php software freely available from
    fair                usage of the works is permitted provided that this @instrument is retained
    commons-clause      the license does not grant to you the right to @sell the software
    elastic-2           you may not provide the software to third parties as a @hosted or managed service
    us-government       is a work of the (united states|u s|us) @government and is not subject to copyright
    gutenberg           this @ebook is for the use of anyone anywhere
    proprietary         @unauthorized (copying|reproduction|distribution|use) of this [^ ]+( via any medium)? is( strictly)? prohibited
    proprietary         no part of this [^ ]+ may be @reproduced
    proprietary         may not be published @broadcast rewritten or redistributed
    no-model-training   may not be used (to train|for training)( an?| any)? @machine learning
    no-model-training   rights (including |to |for )*text and data @mining( [^ ]+){0,6} reserved
    """,
)

# A license's full name or identifier.
_LICENSE_NAME_RULES = _parse_rules(
    2,
    0.85,
    """
    mit                 @mit LICENSE
    mit                 @mit licensed
    mit                 LICENSE (identifier )?@mit
    mit                 (licen[sc]ed|released|distributed|available) under (the )?@mit
    mit                 opensource org licenses @mit
    mit                 @expat LICENSE
    mit-0               @mit no attribution
    mit-0               LICENSE (identifier )?@mit 0
    x11                 @x11 LICENSE
    apache-2            @apache( software| public)? LICENSE V2( 0)?
    apache-2            @apache V2( 0)? licen[sc]ed?
    apache-2            (LICENSE|identifier|under|under the) @apache V2 0
    apache-2            @apache2 licen[sc]ed?
    apache-2            @asl V2 0
    apache-1.1          @apache( software)? LICENSE V1 1
    apache-1            @apache( software)? LICENSE V1 0
    gpl-1               (gnu )?@general public LICENSE(FSF) V1
    gpl-2               (gnu )?@general public LICENSE(FSF) V2
    gpl-3               (gnu )?@general public LICENSE(FSF) V3
    gpl-2-or-later      (gnu )?@general public LICENSE(FSF) V2(LATER)
    gpl-3-or-later      (gnu )?@general public LICENSE(FSF) V3(LATER)
    gpl-2               version 2 of the gnu @general public LICENSE
    gpl-3               version 3 of the gnu @general public LICENSE
    gpl-2               (gnu )?@gpl V2
    gpl-3               (gnu )?@gpl V3
    gpl-2-or-later      (gnu )?@gpl V2(LATER)
    gpl-3-or-later      (gnu )?@gpl V3(LATER)
    gpl-2               @gplv2
    gpl-3               @gplv3
    gpl-2-or-later      @gplv2(LATER)
    gpl-3-or-later      @gplv3(LATER)
    lgpl-2              (gnu )?@library general public LICENSE(FSF) V2(LATER)?
    lgpl-2.1            (gnu )?@lesser general public LICENSE(FSF) V2 1
    lgpl-3              (gnu )?@lesser general public LICENSE(FSF) V3
    lgpl-2.1-or-later   (gnu )?@lesser general public LICENSE(FSF) V2 1(LATER)
    lgpl-3-or-later     (gnu )?@lesser general public LICENSE(FSF) V3(LATER)
    lgpl-2              @lgpl V2
    lgpl-2.1            @lgpl V2 1
    lgpl-3              @lgpl V3
    lgpl-2.1-or-later   @lgpl V2 1(LATER)
    lgpl-3-or-later     @lgpl V3(LATER)
    lgpl-2.1            @lgplv2 1
    lgpl-3              @lgplv3
    agpl-1              @affero general public LICENSE V1
    agpl-3              (gnu )?@affero general public LICENSE(FSF) V3
    agpl-3-or-later     (gnu )?@affero general public LICENSE(FSF) V3(LATER)
    agpl-3              @agpl V3
    agpl-3-or-later     @agpl V3(LATER)
    agpl-3              @agplv3
    gfdl-1.1            gnu free @documentation LICENSE V1 1
    gfdl-1.2            gnu free @documentation LICENSE V1 2
    gfdl-1.3            gnu free @documentation LICENSE V1 3
    gfdl-1.2            @gfdl V1 2
    gfdl-1.3            @gfdl V1 3
    classpath-exception @classpath exception
    gcc-exception       @gcc runtime library exception
    llvm-exception      with @llvm exceptions?
    cc-by               @cc by ([1-4] [05]|LICENSE)
    cc-by               (under|under an?|under the|LICENSE) @cc by(?! (nc|sa|nd)( |$))
    cc-by-sa            @cc by sa
    cc-by-nd            @cc by nd
    cc-by-nc-sa         @cc by nc sa
    cc-by-nc-nd         @cc by nc nd
    cc-by               creative @commons attribution
    cc-by-sa            (creative commons )?@attribution SA
    cc-by-nd            (creative commons )?@attribution ND
    cc-by-nc            (creative commons )?@attribution NC
    cc-by-nc-sa         (creative commons )?@attribution NC SA
    cc-by-nc-nd         (creative commons )?@attribution NC ND
    cc-by               @creativecommons org licenses by
    cc-by-sa            @creativecommons org licenses by sa
    cc-by-nd            @creativecommons org licenses by nd
    cc-by-nc            @creativecommons org licenses by nc
    cc-by-nc-sa         @creativecommons org licenses by nc sa
    cc-by-nc-nd         @creativecommons org licenses by nc nd
    cc-by               creative commons @namensnennung
    cc-by-sa            (creative commons )?@namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc            (creative commons )?@namensnennung nicht ?kommerziell
    cc-by-sa            (creative commons )?@attribution partage dans les mêmes conditions
    cc-by-nc            (creative commons )?@attribution pas d utilisation commerciale
    cc-by               creative @commons (reconocimiento|atribución)
    cc-by-sa            creative @commons (reconocimiento|atribución) compartir ?igual
    cc-by-nc            creative @commons (reconocimiento|atribución) no ?comercial
    cc0-1               @cc0 (1 0|LICENSE|universal|public domain)
    cc0-1               (under|under the|LICENSE) @cc0
    cc0-1               creative @commons (zero|cc0)
    cc0-1               @creativecommons org publicdomain zero
    public-domain       @creativecommons org publicdomain mark
    public-domain       (released|dedicated|placed|is|are) (in|into|to) the public @domain
    0bsd                @0bsd
    0bsd                (zero clause )@bsd
    0bsd                @bsd zero clause
    bsd-1-clause        @bsd 1 clause
    bsd-2-clause        @bsd (2|two) clause
    bsd-2-clause        (2 clause|two clause|simplified) @bsd
    bsd-2-clause        @freebsd LICENSE
    bsd-2-clause-patent @bsd 2 clause( plus)? patent
    bsd-3-clause        @bsd (3|three) clause
    bsd-3-clause        (3|three) clause @bsd
    bsd-3-clause        (new|modified|revised) @bsd LICENSE
    bsd-3-clause-clear  @bsd 3 clause clear
    bsd-4-clause        @bsd (4|four) clause
    bsd-4-clause        (4 clause|four clause|original) @bsd LICENSE
    isc                 @isc LICENSE
    isc                 LICENSE (identifier )?@isc
    mpl-1               @mozilla public LICENSE V1 0
    mpl-1.1             @mozilla public LICENSE V1 1
    mpl-2               @mozilla public LICENSE V2
    mpl-1.1             @mpl V1 1
    mpl-2               @mpl V2 0
    npl-1.1             @netscape public LICENSE V1 1
    epl-1               @eclipse public LICENSE V1
    epl-2               @eclipse public LICENSE V2
    epl-1               @epl V1 0
    epl-2               @epl V2 0
    edl-1               @eclipse distribution LICENSE
    cpl-1               @common public LICENSE V1
    ipl-1               @ibm public LICENSE
    cddl-1              common @development and distribution LICENSE( cddl)? V1 0
    cddl-1.1            common @development and distribution LICENSE( cddl)? V1 1
    cddl-1              @cddl V1 0
    cddl-1.1            @cddl V1 1
    eupl-1.1            @eupl V1 1
    eupl-1.2            @eupl V1 2
    eupl-1.1            @european union public LICENSE V1 1
    eupl-1.2            @european union public LICENSE V1 2
    cecill-2            @cecill( LICENSE)? V2
    cecill-b            @cecill b
    cecill-c            @cecill c
    artistic-1          @artistic( LICENSE)? V1 0
    artistic-2          @artistic( LICENSE)? V2 0
    afl-2.1             @academic free LICENSE V2 1
    afl-3               @academic free LICENSE V3
    osl-3               @open software LICENSE V3
    ecl-2               @educational community LICENSE V2
    boost-1             @boost software LICENSE
    boost-1             @bsl 1 0
    zlib                @zlib( libpng)? LICENSE
    libpng              @libpng LICENSE
    curl                @curl LICENSE
    openssl             @openssl LICENSE
    openldap            @openldap public LICENSE
    postgresql          @postgresql LICENSE
    python-2            @python software foundation LICENSE
    python-2            @psf (LICENSE|2 0)
    php                 @php LICENSE V3
    ruby                @ruby LICENSE
    vim                 @vim LICENSE
    zpl                 @zope public LICENSE
    lppl                @latex project public LICENSE
    lppl                @lppl V1 [0-3][a-c]?
    qpl-1               @q public LICENSE
    ms-pl               @microsoft public LICENSE
    ms-rl               @microsoft reciprocal LICENSE
    apsl                @apple public source LICENSE
    spl-1               @sun public LICENSE
    nasa-1.3            @nasa open source agreement
    ncsa                (university of illinois )?@ncsa open source LICENSE
    upl-1               @universal permissive LICENSE
    cpal-1              common public @attribution LICENSE
    rpl                 @reciprocal public LICENSE
    mulan-psl-2         @mulan (psl|permissive software LICENSE) V2
    blue-oak-1          blue @oak model LICENSE
    sleepycat           @sleepycat( public)? LICENSE
    w3c                 @w3c (software|document)( and document)?( notice and)? LICENSE
    unicode             @unicode( inc)? LICENSE
    icu                 @icu LICENSE
    freetype            @freetype( project)? LICENSE
    imagemagick         @imagemagick LICENSE
    wxwindows           @wxwindows library LICENSE
    hpnd                @historical permission notice and disclaimer
    unlicense           (the|under|LICENSE|identifier) @unlicense
    unlicense           @unlicense org
    wtfpl               @wtfpl
    beerware            @beer ware LICENSE
    beerware            @beerware
    ofl-1.1             (sil )?open @font LICENSE V1 1
    ofl-1.1             @ofl V1 1
    ubuntu-font-1       @ubuntu font LICENSE
    odbl-1              open @database LICENSE
    odbl-1              @odbl
    odc-by-1            open data @commons attribution LICENSE
    odc-by-1            @odc by
    pddl-1              public domain @dedication (and )?LICENSE
    cdla-permissive     @cdla permissive
    cdla-sharing        @cdla sharing
    cdla-permissive     @community data LICENSE agreement permissive
    cdla-sharing        @community data LICENSE agreement sharing
    ogl-uk-3            open @government LICENSE V3
    ogl-canada          open @government LICENSE canada
    etalab              licence @ouverte
    dl-de               @datenlizenz deutschland
    free-art            free @art LICENSE
    open-publication    open @publication LICENSE
    open-game           open @game LICENSE
    gutenberg           project @gutenberg( tm)? LICENSE
    sspl-1              @server side public LICENSE
    sspl-1              @sspl V1
    busl-1.1            @business source LICENSE
    busl-1.1            @busl 1 1
    elastic-2           @elastic LICENSE V2
    fsl                 @functional source LICENSE
    commons-clause      @commons clause
    polyform-nc         @polyform NC
    polyform-shield     @polyform shield
    polyform-strict     @polyform strict
    prosperity          @prosperity public LICENSE
    hippocratic         @hippocratic LICENSE
    openrail            @openrail
    openrail            open @rail m
    """,
)

# Unversioned license families and generic rights-reserved statements.
_MENTION_RULES = _parse_rules(
    1,
    0.6,
    """
    apache              @apache( software)? LICENSE
    gpl                 (gnu )?@general public LICENSE
    gpl                 (gnu|under the|under) @gpl
    gpl                 @gpl licen[sc]ed?
    lgpl                (gnu )?(lesser|library) @general public LICENSE
    lgpl                @lgpl
    agpl                (gnu )?@affero (general public LICENSE|gpl)
    agpl                @agpl
    gfdl                gnu free @documentation LICENSE
    gfdl                @gfdl
    bsd                 @bsd( style)? licen[sc]ed?
    mpl                 @mozilla public LICENSE
    epl                 @eclipse public LICENSE
    cddl                common @development and distribution LICENSE
    eupl                @european union public LICENSE
    cecill              @cecill
    artistic            (under the|perl) @artistic LICENSE
    afl                 @academic free LICENSE
    ofl                 open @font LICENSE
    ogl                 open @government LICENSE
    creative-commons    creative @commons
    creative-commons    some rights @reserved
    all-rights-reserved all rights @reserved
    all-rights-reserved alle rechte @vorbehalten
    all-rights-reserved tous @droits r[eé]serv[eé]s
    all-rights-reserved todos los @derechos reservados
    all-rights-reserved todos os @direitos reservados
    all-rights-reserved tutti i @diritti( sono)? riservati
    all-rights-reserved alle rechten @voorbehouden
    proprietary         @proprietary and confidential
    proprietary         confidential and @proprietary
    proprietary         end @user LICENSE agreement
    non-commercial      for (personal (and )?)?NC (use|purposes) @only
    """,
)

RULES = (
    *BASE_RULES,
    *_NEGATION_RULES,
    *_LICENSE_TEXT_RULES,
    *_LICENSE_NAME_RULES,
    *_MENTION_RULES,
)

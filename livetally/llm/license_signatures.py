"""Signatures for detecting licenses and rights-reserved notices.

Each pattern is a regular expression over a text's lowercased words joined by single spaces, so
"v2.0" becomes "v2 0". It must match whole words and must not have a space in a character class.
A signature's keyword is a word that appears in every match.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Confidence with which a match identifies its license."""

    HINT = 1
    NAME = 2
    WORDING = 3
    VERSION = 4


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: Priority


def _parse_signatures(priority: Priority, spec: str) -> list[Signature]:
    """Parse a label, keyword and pattern per line, expanding "{v}" to an optional version prefix."""
    rows = (line.split(maxsplit=2) for line in spec.strip().splitlines())
    return [
        Signature(
            label, keyword, pattern.replace("{v}", "(?:version |ver |v |v)?"), priority
        )
        for label, keyword, pattern in rows
    ]


# Unversioned names of the four most common license families. These come first in rule order.
BASE_SIGNATURES = _parse_signatures(
    Priority.NAME,
    """
    gpl      gnu      gnu general public license
    apache   apache   apache license
    cc-by    cc       cc by
    mit      license  mit license
    """,
)

_VERSION_SIGNATURES = _parse_signatures(
    Priority.VERSION,
    r"""
    gpl-1.0        general      (?:gnu )?general public licen[sc]e {v}1(?: 0)?
    gpl-2.0        general      (?:gnu )?general public licen[sc]e {v}2(?: 0)?
    gpl-3.0        general      (?:gnu )?general public licen[sc]e {v}3(?: 0)?
    gpl-2.0        gpl          (?:gnu )?gpl {v}2(?: 0)?(?: only| or later)?
    gpl-3.0        gpl          (?:gnu )?gpl {v}3(?: 0)?(?: only| or later)?
    gpl-2.0        gplv2        (?:gnu )?gplv2
    gpl-3.0        gplv3        (?:gnu )?gplv3
    gpl-2.0        gnu          gnu general public licen[sc]e as published(?: \S+){5,6} version 2
    gpl-3.0        gnu          gnu general public licen[sc]e as published(?: \S+){5,6} version 3
    lgpl-2.0       library      (?:gnu )?library general public licen[sc]e {v}2(?: 0)?
    lgpl-2.1       lesser       (?:gnu )?lesser general public licen[sc]e {v}2 1
    lgpl-3.0       lesser       (?:gnu )?lesser general public licen[sc]e {v}3(?: 0)?
    lgpl-2.1       lesser       lesser general public licen[sc]e as(?: \S+){6,7} version 2 1
    lgpl-3.0       lesser       lesser general public licen[sc]e as(?: \S+){6,7} version 3
    lgpl-2.0       lgpl         (?:gnu )?lgpl {v}2(?: 0)?
    lgpl-2.1       lgpl         (?:gnu )?lgpl {v}2 1
    lgpl-3.0       lgpl         (?:gnu )?lgpl {v}3(?: 0)?
    lgpl-2.1       lgplv2       lgplv2 1
    lgpl-3.0       lgplv3       lgplv3
    agpl-1.0       affero       affero general public licen[sc]e {v}1(?: 0)?
    agpl-3.0       affero       (?:gnu )?affero general public licen[sc]e {v}3(?: 0)?
    agpl-3.0       affero       affero general public licen[sc]e as(?: \S+){6,7} version 3
    agpl-3.0       agpl         (?:gnu )?agpl {v}3(?: 0)?
    agpl-3.0       agplv3       agplv3
    gfdl-1.1       gnu          gnu free documentation licen[sc]e {v}1 1
    gfdl-1.2       gnu          gnu free documentation licen[sc]e {v}1 2
    gfdl-1.3       gnu          gnu free documentation licen[sc]e {v}1 3
    gfdl-1.2       gfdl         gfdl {v}1 2
    gfdl-1.3       gfdl         gfdl {v}1 3
    apache-1.0     apache       apache (?:software )?licen[sc]e {v}1 0
    apache-1.1     apache       apache (?:software )?licen[sc]e {v}1 1
    apache-2.0     apache       apache (?:software )?licen[sc]e {v}2(?: 0)?
    apache-2.0     apache       apache {v}2(?: 0)? licen[sc]ed?
    apache-2.0     apache       (?:licen[sc]es?|identifier|under|under the) apache {v}2 0
    mpl-1.0        mozilla      mozilla public licen[sc]e {v}1 0
    mpl-1.1        mozilla      mozilla public licen[sc]e {v}1 1
    mpl-2.0        mozilla      mozilla public licen[sc]e {v}2(?: 0)?
    mpl-1.1        mpl          mpl {v}1 1
    mpl-2.0        mpl          mpl {v}2 0
    epl-1.0        eclipse      eclipse public licen[sc]e {v}1 0
    epl-2.0        eclipse      eclipse public licen[sc]e {v}2 0
    epl-1.0        epl          epl (?:{v}1 0|v10)
    epl-2.0        epl          epl (?:{v}2 0|v20)
    cddl-1.0       cddl         cddl {v}1 0
    cddl-1.1       cddl         cddl {v}1 1
    eupl-1.1       eupl         eupl {v}1 1
    eupl-1.2       eupl         eupl {v}1 2
    eupl-1.2       european     european union public licen[sc]e {v}1 2
    bsd-2-clause   bsd          bsd (?:2|two) clause|(?:2|two) clause bsd
    bsd-3-clause   bsd          bsd (?:3|three) clause|(?:3|three) clause bsd
    bsd-4-clause   bsd          bsd (?:4|four) clause|(?:4|four) clause bsd
    bsd-2-clause   bsd          simplified bsd licen[sc]e
    bsd-3-clause   bsd          (?:new|revised|modified) bsd licen[sc]e
    bsd-4-clause   bsd          (?:old|original) bsd licen[sc]e
    0bsd           bsd          bsd zero clause|zero clause bsd
    0bsd           0bsd         0bsd
    mit            spdx         spdx license identifier mit
    mit-0          spdx         spdx license identifier mit 0
    mit-0          attribution  mit no attribution
    isc            spdx         spdx license identifier isc
    zlib           spdx         spdx license identifier zlib
    artistic-1.0   artistic     artistic (?:licen[sc]e )?{v}1 0
    artistic-2.0   artistic     artistic (?:licen[sc]e )?{v}2 0
    afl-2.1        academic     academic free licen[sc]e {v}2 1
    afl-3.0        academic     academic free licen[sc]e {v}3 0
    afl-3.0        afl          afl {v}3 0
    osl-3.0        osl          osl {v}3 0
    bsl-1.0        boost        boost software licen[sc]e {v}1 0
    bsl-1.0        bsl          bsl 1 0
    busl-1.1       busl         busl 1 1
    ofl-1.1        font         open font licen[sc]e {v}1 1
    ofl-1.1        ofl          ofl {v}1 1
    lppl-1.3       lppl         lppl {v}1 3[abc]?
    cecill-2.1     cecill       cecill {v}2 1
    cecill-b       cecill       cecill b
    cecill-c       cecill       cecill c
    ecl-2.0        educational  educational community licen[sc]e {v}2 0
    elastic-2.0    elastic      elastic licen[sc]e {v}2(?: 0)?
    zpl-2.1        zpl          zpl {v}2 1
    upl-1.0        upl          upl {v}1 0
    mulanpsl-2.0   mulan        mulan psl {v}2
    odbl-1.0       odbl         odbl {v}1 0
    ogl-uk-2.0     government   open government licen[sc]e {v}2(?: 0)?
    ogl-uk-3.0     government   open government licen[sc]e {v}3(?: 0)?
    cc0-1.0        cc0          cc0 {v}1 0
    cc0-1.0        publicdomain publicdomain zero 1 0
    public-domain  publicdomain publicdomain mark 1 0
    """,
)

# Phrases from the license texts themselves, to detect copies that omit the title.
_WORDING_SIGNATURES = _parse_signatures(
    Priority.WORDING,
    r"""
    mit            hereby          hereby granted free of charge to any person obtaining a copy
    mit            substantial     included in all copies or substantial portions of the software
    bsl-1.0        hereby          hereby granted free of charge to any person or organization
    isc            hereby          software for any purpose with or without fee is hereby granted
    bsd            redistribution  redistribution and use in source and binary forms
    bsd            redistributions redistributions of source code must retain the above copyright
    bsd-3-clause   endorse         may be used to endorse or promote products derived from this
    bsd-4-clause   advertising     all advertising materials mentioning features or use of this
    apache-2.0     asf             licensed to the apache software foundation asf under one or more
    gpl            foundation      general public licen[sc]e as published by(?: \S+){3} foundation
    gpl-3.0        copyleft        is a free copyleft license for software and other kinds of works
    agpl           cooperation     cooperation with the community in the case of network server
    lgpl           lesser          lesser general public licen[sc]e as published by(?: \S+){4}
    agpl           affero          affero general public licen[sc]e as published by(?: \S+){4}
    gfdl           invariant       with no invariant sections no front cover texts
    mpl            mpl             if a copy of the mpl was not distributed with this file
    epl            eclipse         program is provided under the terms of this eclipse public
    cddl           cddl            include this cddl header in each file
    zlib           misrepresented  the origin of this software must not be misrepresented
    unlicense      unencumbered    free and unencumbered software released into the public domain
    cc0            waived          has waived all copyright and related or neighbou?ring rights
    ofl            font            neither the font software nor any of its individual components
    json           evil            the software shall be used for good not evil
    beerware       beer            you can buy me a beer in return
    postgresql     hereby          without fee and without a written agreement is hereby granted
    artistic       semblance       some semblance of artistic control over the development
    ms-pl          accompanying    this license governs use of the accompanying software
    fsfap          royalty         are permitted in any medium without royalty provided
    ogl-uk         sector          contains public sector information licensed under
    proprietary    reproduced      no part of this \S+ may be reproduced
    proprietary    prohibited      unauthori[sz]ed (?:copying|reproduction)(?: \S+){1,9} prohibited
    proprietary    rewritten       may not be published broadcast rewritten or redistributed
    """,
)

_NAME_SIGNATURES = _parse_signatures(
    Priority.NAME,
    r"""
    gpl            general      general public licen[sc]e
    gpl            gpl          gnu gpl|gpl licen[sc]ed?|under (?:the )?gpl
    gpl            gnu          licence publique générale gnu
    gpl            gnu          licencia pública general (?:de )?gnu
    lgpl           lesser       (?:gnu )?lesser (?:general public licen[sc]e|gpl)
    lgpl           library      (?:gnu )?library general public licen[sc]e
    lgpl           lgpl         lgpl
    agpl           affero       (?:gnu )?affero (?:general public licen[sc]e|gpl)
    agpl           agpl         agpl
    gfdl           gnu          gnu (?:free documentation licen[sc]e|fdl)
    gfdl           gfdl         gfdl
    apache         apache       apache (?:software licen[sc]e|licence|licensed|lizenz)
    apache         apache       licen(?:ce|cia) apache
    mit            licence      mit licence|licence mit
    mit            licensed     mit licensed|licensed under (?:the )?mit
    mit            lizenz       der mit lizenz
    mit            licencia     licencia mit
    mit            opensource   opensource org licenses? mit
    mit            expat        expat licen[sc]e
    x11            x11          x11 licen[sc]e
    bsd            bsd          bsd (?:style |like )?licen[sc]ed?
    bsd-2-clause   freebsd      freebsd licen[sc]e
    isc            isc          isc licen[sc]ed?
    mpl            mozilla      mozilla public licen[sc]e
    npl            netscape     netscape public licen[sc]e
    epl            eclipse      eclipse public licen[sc]e
    edl            eclipse      eclipse distribution licen[sc]e
    cpl            license      common public license
    ipl            ibm          ibm public licen[sc]e
    cddl           distribution common development and distribution licen[sc]e
    eupl           european     european union public licen[sc]e
    eupl           eupl         eupl
    cecill         cecill       cecill
    artistic       artistic     artistic licen[sc]e (?:agreement|as)|perl artistic licen[sc]e
    artistic       perl         under the same terms as perl itself
    afl            academic     academic free licen[sc]e
    osl            license      open software license
    bsl            boost        boost software licen[sc]e
    busl           license      business source license
    sspl           license      server side public license
    sspl           sspl         sspl
    elastic        elastic      elastic licen[sc]e
    commons-clause clause       commons clause
    polyform       polyform     polyform (?:noncommercial|shield|strict|small business)
    zlib           zlib         zlib (?:libpng )?licen[sc]e
    openssl        openssl      openssl licen[sc]e
    psf            python       python software foundation licen[sc]e
    php            php          php licen[sc]e
    ruby           ruby         ruby licen[sc]e
    vim            vim          vim licen[sc]e
    postgresql     postgresql   postgresql licen[sc]e
    sleepycat      sleepycat    sleepycat licen[sc]e
    ncsa           ncsa         ncsa open source licen[sc]e
    zpl            zope         zope public licen[sc]e
    upl            permissive   universal permissive licen[sc]e
    apsl           apple        apple public source licen[sc]e
    ms-pl          microsoft    microsoft public licen[sc]e
    ms-rl          microsoft    microsoft reciprocal licen[sc]e
    nasa           nasa         nasa open source agreement
    w3c            w3c          w3c (?:software|document) (?:notice and )?licen[sc]e
    unicode        unicode      unicode (?:inc )?licen[sc]e
    lppl           latex        latex project public licen[sc]e
    ofl            font         (?:sil )?open font licen[sc]e
    cern-ohl       cern         cern (?:open hardware licen[sc]e|ohl)
    blueoak        oak          blue oak model licen[sc]e
    hippocratic    hippocratic  hippocratic licen[sc]e
    unlicense      unlicense    the unlicense|unlicense org|identifier unlicense
    wtfpl          wtfpl        wtfpl
    beerware       beerware     beerware
    openrail       openrail     openrail(?: m)?
    odbl           database     open database licen[sc]e
    odbl           odbl         odbl
    odc-by         commons      open data commons attribution licen[sc]e
    odc-by         odc          odc by
    pddl           dedication   public domain dedication and licen[sc]e
    cdla           agreement    community data licen[sc]e agreement
    cdla           cdla         cdla (?:permissive|sharing)
    ogl            government   open government licen[sc]e
    etalab         ouverte      licence ouverte
    dl-de          datenlizenz  datenlizenz deutschland
    free-art       license      free art license
    free-art       libre        licence art libre
    opl            publication  open publication licen[sc]e
    cc0            cc0          cc0
    cc0            zero         (?:creative commons|cc) zero
    public-domain  domain       (?:released|dedicated|placed) (?:in|into|to) the public domain
    public-domain  domain       public domain (?:mark|dedication)
    public-domain  gemeinfrei   gemeinfrei
    """,
)

_HINT_SIGNATURES = _parse_signatures(
    Priority.HINT,
    r"""
    all-rights-reserved  reserved        all rights reserved
    all-rights-reserved  vorbehalten     alle rechte vorbehalten
    all-rights-reserved  réservés        tous droits réservés
    all-rights-reserved  reservados      todos los derechos reservados
    all-rights-reserved  reservados      todos os direitos reservados
    all-rights-reserved  riservati       tutti i diritti (?:sono )?riservati
    all-rights-reserved  voorbehouden    alle rechten voorbehouden
    all-rights-reserved  zastrzeżone     wszelkie prawa zastrzeżone
    creative-commons     commons         creative commons
    creative-commons     reserved        some rights reserved
    public-domain        domain          is in the public domain
    public-domain        domaine         dans le domaine public
    public-domain        dominio         (?:de|en el) dominio público
    proprietary          confidential    proprietary and confidential|confidential and proprietary
    proprietary          agreement       end user licen[sc]e agreement
    non-commercial       commercial      for non commercial (?:use|purposes) only
    non-commercial       noncommercial   for noncommercial (?:use|purposes) only
    non-commercial       personal        for personal use only
    research-only        research        for (?:academic )?research (?:use|purposes) only
    no-redistribution    redistribute    do not redistribute
    no-data-mining       mining          text and data mining (?:is )?(?:prohibited|not permitted)
    copyright            copyright       copyright (?:c |© )?(?:19|20)\d\d
    copyright            ©               © (?:19|20)\d\d
    other-license        spdx            spdx license identifier \S+
    other-license        licensed        licensed under (?:the|a|an)(?: \S+){1,6}? licen[sc]e
    """,
)


def _generate_creative_commons_signatures() -> Iterator[Signature]:
    """Yield versioned and unversioned signatures for the six CC licenses by code, name and URL."""
    term_patterns = {
        "by": "attribution",
        "nc": "non(?: )?commercial",
        "nd": "no(?: )?deriv(?:s|atives|ative works)",
        "sa": "share(?: )?alike",
    }
    for code in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        label = f"cc-{code.replace(' ', '-')}"
        patterns_by_keyword = {
            "cc": f"cc {code}",
            "commons": f"creative commons (?:{code}|{' '.join(map(term_patterns.get, code.split()))})",
            "creativecommons": f"creativecommons org licenses {code}",
        }
        for keyword, base_pattern in patterns_by_keyword.items():
            if (
                signature := Signature(label, keyword, base_pattern, Priority.NAME)
            ) not in BASE_SIGNATURES:
                yield signature
            for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
                pattern = f"{base_pattern} (?:licen[sc]e )?(?:version |v)?{version.replace('.', ' ')}"
                yield Signature(
                    f"{label}-{version}", keyword, pattern, Priority.VERSION
                )


SIGNATURES = (
    *BASE_SIGNATURES,
    *_VERSION_SIGNATURES,
    *_generate_creative_commons_signatures(),
    *_WORDING_SIGNATURES,
    *_NAME_SIGNATURES,
    *_HINT_SIGNATURES,
)

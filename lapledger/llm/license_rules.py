"""Signature rules for license detection.

A rule has a label, a keyword and a pattern. Patterns run on text normalized to lower-case words
separated by single spaces, so "GPL-2.0+" becomes "gpl 2 0", and they match whole words only. Every
match of a pattern must contain its keyword, because the rule is skipped for texts without it.

Labels follow the SPDX short identifiers where available. Patterns use the wording of the
licenses' own names, notices and grants.
"""

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. When matches overlap, the higher ``priority`` takes precedence."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(table: str, priority: int, confidence: float) -> Iterator[Rule]:
    """Parse lines of label, keyword and pattern. ``<v>`` expands to an optional version prefix."""
    for line in table.strip().splitlines():
        label, keyword, pattern = line.split(maxsplit=2)
        pattern = pattern.replace("<v>", "(?:version |ver |v ?)?")
        yield Rule(label, keyword, pattern, priority, confidence)


NOT_A_LICENSE = "none"
"""The label of rules that only exist to suppress others."""

_PLAIN_NAMES = """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     mit     mit license
"""

_HINTS = r"""
copyright      copyright    copyright (?:c |© )?(?:19|20)\d\d(?: (?:19|20)\d\d)?
copyright      ©            © (?:19|20)\d\d
copyright      copyright    protected by copyright
copyright      copyrighted  copyrighted (?:material|work|content)
copyright      urheberrechtlich  urheberrechtlich geschützt
copyleft       copyleft     copyleft
fair-use       fair         fair (?:use|dealing) (?:notice|statement|disclaimer)
open-access    access       open access article distributed under
open-source    osi          osi approved
open-source    source       open source licen[sc]e
public-domain  domain       in the public domain
unspecified    licensed     (?:is|are) licensed under
unspecified    license      see (?:the )?(?:file )?license (?:file |txt |md )?for (?:more )?details
unspecified    spdx         spdx license identifier
"""

_FAMILIES = r"""
afl            academic     academic free licen[sc]e
agpl           affero       (?:gnu )?affero (?:general public licen[sc]e|gpl)
agpl           agpl         (?:gnu )?agpl
apache         apache       apache (?:software licen[sc]e|licence|licensed)
apsl           apple        apple public source licen[sc]e
artistic       artistic     (?:perl|clarified|under the) artistic license
artistic       perl         under the same terms as perl itself
beerware       beerware     beerware
beerware       beer         beer ware licen[sc]e
bitstream-vera bitstream    bitstream vera (?:fonts? )?licen[sc]e
blueoak-1.0.0  oak          blue oak model licen[sc]e
bsd            bsd          bsd (?:style |like )?licen[sc]ed?
bsd            bsd          (?:licence|licencia) bsd|bsd lizenz
bsl-1.0        boost        boost software licen[sc]e
busl           business     business source licen[sc]e
cc             commons      creative commons (?:public )?(?:licen[sc]e|lizenz)
cc             commons      (?:licence|licencia) creative commons
cc-by          commons      creative commons (?:attribution|namensnennung|atribución|paternité)
cddl           cddl         cddl
cddl           distribution common development and distribution licen[sc]e
cdla           community    community data licen[sc]e agreement
cecill         cecill       cecill
cern-ohl       cern         cern (?:open hardware licen[sc]e|ohl)
cpal           attribution  common public attribution licen[sc]e
cpl            common       common public licen[sc]e
cpol           project      code project open licen[sc]e
dl-de          datenlizenz  datenlizenz deutschland
ecl            educational  educational community licen[sc]e
efl            eiffel       eiffel forum licen[sc]e
elastic        elastic      elastic licen[sc]e
epl            eclipse      eclipse public licen[sc]e
etalab         ouverte      licence ouverte
eupl           union        european union public licen[sc]e
eupl           eupl         eupl
ftl            freetype     freetype (?:project )?licen[sc]e
gfdl           gnu          gnu (?:free documentation licen[sc]e|fdl)
gfdl           gfdl         gfdl
gfdl           gnu          gnu lizenz für freie dokumentation
gpl            gpl          gnu gpl|gpl licen[sc]ed?|under (?:the )?gpl
gpl            gnu          gnu (?:general public licence|public licen[sc]e)
gpl            gnu          licence publique générale gnu
gpl            gnu          licencia pública general (?:de )?gnu
hippocratic    hippocratic  hippocratic licen[sc]e
hpnd           historical   historical permission notice and disclaimer
ipl            ibm          ibm public licen[sc]e
isc            isc          isc licen[sc]ed?
lal            art          licence art libre|free art licen[sc]e
lgpl           lesser       (?:gnu )?lesser (?:general public licen[sc]e|gpl)
lgpl           library      (?:gnu )?library general public licen[sc]e
lgpl           lgpl         (?:gnu )?lgpl
lpl            lucent       lucent public licen[sc]e
lppl           latex        latex project public licen[sc]e
mit            licence      mit licence|licence mit
mit            licensed     mit licensed|licensed under (?:the )?mit
mit            licencia     licencia mit
mit            lizenz       unter der mit lizenz
mit            expat        expat licen[sc]e
mpl            mozilla      mozilla public licen[sc]e
ms-pl          microsoft    microsoft public licen[sc]e
ms-rl          microsoft    microsoft reciprocal licen[sc]e
mulanpsl       mulan        mulan (?:permissive software licen[sc]e|psl)
nasa           nasa         nasa open source agreement
ncsa           ncsa         ncsa (?:open source )?licen[sc]e
npl            netscape     netscape public licen[sc]e
odbl           database     open database licen[sc]e
odbl           odbl         odbl
odc-by         commons      open data commons attribution licen[sc]e
ofl            font         (?:sil )?open font licen[sc]e
ogl            government   open government licen[sc]e
oldap          openldap     openldap public licen[sc]e
openrail       openrail     (?:creativeml )?openrail(?: m)?
openssl        openssl      openssl licen[sc]e
opubl          publication  open publication licen[sc]e
osl            software     open software licen[sc]e
php            php          php licen[sc]e
postgresql     postgresql   postgresql licen[sc]e
proprietary    reserved     all rights reserved
proprietary    vorbehalten  alle rechte vorbehalten
proprietary    droits       tous droits r[ée]serv[ée]s
proprietary    reservados   todos los derechos reservados|reservados todos los derechos
proprietary    reservados   todos os direitos reservados
proprietary    riservati    tutti i diritti (?:sono )?riservati
proprietary    voorbehouden alle rechten voorbehouden
proprietary    proprietary  proprietary and confidential|confidential and proprietary
proprietary    agreement    end user licen[sc]e agreement
psf            python       python software foundation licen[sc]e
qpl            q            q public licen[sc]e
rpl            reciprocal   reciprocal public licen[sc]e
ruby           ruby         ruby licen[sc]e|under the same terms as ruby
sissl          sun          sun industry standards source licen[sc]e
sleepycat      sleepycat    sleepycat licen[sc]e
spl            sun          sun public licen[sc]e
sspl           server       server side public licen[sc]e
sspl           sspl         sspl
unicode        unicode      unicode (?:inc )?licen[sc]e
unlicense      unlicense    the unlicense|unlicense org|identifier unlicense
upl            permissive   universal permissive licen[sc]e
vim            vim          vim licen[sc]e
w3c            w3c          w3c (?:software |document )(?:notice and |and document )?licen[sc]e
wtfpl          wtfpl        wtfpl
x11            x11          x11 licen[sc]e
zlib           zlib         zlib (?:libpng )?licen[sc]e
zpl            zope         zope public licen[sc]e
"""

_VARIANTS = r"""
0bsd           0bsd         0bsd
0bsd           bsd          (?:zero|0) clause bsd|bsd (?:zero|0) clause
bsd-2-clause   bsd          bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd
bsd-2-clause   freebsd      freebsd licen[sc]e
bsd-3-clause   bsd          bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause   bsd          (?:new|modified|revised) bsd licen[sc]e
bsd-3-clause   eclipse      eclipse distribution licen[sc]e
bsd-4-clause   bsd          bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[sc]e
cc-by-nc       cc           cc by nc
cc-by-nc       attribution  attribution non ?commercial
cc-by-nc       namensnennung  namensnennung nicht ?kommerziell
cc-by-nc       atribución   atribución no ?comercial
cc-by-nc-nd    cc           cc by nc nd
cc-by-nc-nd    attribution  attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa    cc           cc by nc sa
cc-by-nc-sa    attribution  attribution non ?commercial share ?alike
cc-by-nd       cc           cc by nd
cc-by-nd       attribution  attribution no ?deriv(?:s|atives|ative works)
cc-by-nd       namensnennung  namensnennung keine bearbeitung(?:en)?
cc-by-sa       cc           cc by sa
cc-by-sa       attribution  attribution share ?alike
cc-by-sa       attribution  attribution partage dans les mêmes conditions
cc-by-sa       namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by-sa       atribución   atribución compartir ?igual
cc0-1.0        cc0          cc0(?: 1 0)?
cc0-1.0        zero         (?:creative commons|cc) zero
cdla-permissive  cdla       cdla permissive
cdla-sharing   cdla         cdla sharing
cecill-b       cecill       cecill b
cecill-c       cecill       cecill c
mit-0          attribution  mit no attribution
pddl-1.0       dedication   public domain dedication and licen[sc]e
polyform-noncommercial  polyform  polyform non ?commercial
polyform-shield  polyform   polyform shield
polyform-small-business  polyform  polyform small business
public-domain  domain       (?:released|placed|dedicated|put) (?:in|to|into) the public domain
public-domain  domain       public domain mark
public-domain  gemeinfrei   (?:ist|sind) gemeinfrei
"""

_VERSIONS = r"""
afl-2.1        academic     academic free licen[sc]e <v>2 1
afl-3.0        academic     academic free licen[sc]e <v>3 0
agpl-3.0       affero       (?:gnu )?affero general public licen[sc]e <v>3(?: 0)?
agpl-3.0       agpl         agpl <v>3(?: 0)?
agpl-3.0       agplv3       agplv3
apache-1.1     apache       apache (?:software )?licen[sc]e <v>1 1
apache-2.0     apache       apache (?:software )?licen[sc]e <v>2(?: 0)?
apache-2.0     apache       apache <v>2(?: 0)? licen[sc]ed?
apache-2.0     apache       (?:identifier|licen[sc]e|under) apache 2 0
apache-2.0     apache       apache org licenses license 2 0
apsl-2.0       apsl         apsl <v>2 0
artistic-1.0   artistic     artistic (?:licen[sc]e )?<v>1 0
artistic-2.0   artistic     artistic (?:licen[sc]e )?<v>2 0
bsl-1.0        boost        boost org license 1 0
busl-1.1       busl         busl 1 1
cc-by-2.0      cc           cc by 2 0
cc-by-2.5      cc           cc by 2 5
cc-by-3.0      cc           cc by 3 0
cc-by-3.0      attribution  attribution 3 0 unported
cc-by-3.0      creativecommons  creativecommons org licenses by 3 0
cc-by-4.0      cc           cc by 4 0
cc-by-4.0      attribution  attribution 4 0 international
cc-by-4.0      creativecommons  creativecommons org licenses by 4 0
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nc-3.0   cc           cc by nc 3 0
cc-by-nc-4.0   cc           cc by nc 4 0
cc-by-nc-4.0   attribution  attribution non ?commercial 4 0
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-nd-3.0  cc         cc by nc nd 3 0
cc-by-nc-nd-4.0  cc         cc by nc nd 4 0
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc-sa-3.0  cc         cc by nc sa 3 0
cc-by-nc-sa-4.0  cc         cc by nc sa 4 0
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-nd-4.0   cc           cc by nd 4 0
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by-sa-3.0   cc           cc by sa 3 0
cc-by-sa-3.0   attribution  attribution share ?alike 3 0
cc-by-sa-4.0   cc           cc by sa 4 0
cc-by-sa-4.0   attribution  attribution share ?alike 4 0
cc0-1.0        publicdomain creativecommons org publicdomain zero
cddl-1.0       cddl         cddl <v>1 0
cddl-1.1       cddl         cddl <v>1 1
cecill-2.1     cecill       cecill <v>2 1
ecl-2.0        educational  educational community licen[sc]e <v>2 0
elastic-2.0    elastic      elastic licen[sc]e <v>2(?: 0)?
epl-1.0        eclipse      eclipse public licen[sc]e <v>1 0|eclipse org legal epl v10
epl-1.0        epl          epl <v>1 0
epl-2.0        eclipse      eclipse public licen[sc]e <v>2 0
epl-2.0        epl          epl <v>2 0
eupl-1.1       eupl         eupl <v>1 1
eupl-1.2       eupl         eupl <v>1 2
gfdl-1.2       gnu          gnu free documentation licen[sc]e <v>1 2
gfdl-1.3       gnu          gnu free documentation licen[sc]e <v>1 3
gfdl-1.3       gfdl         gfdl <v>1 3
gpl-1.0        gnu          gnu general public licen[sc]e <v>1(?: 0)?
gpl-2.0        gnu          gnu general public licen[sc]e <v>2(?: 0)?
gpl-2.0        gpl          gpl <v>2(?: 0)?
gpl-2.0        gplv2        gplv2
gpl-3.0        gnu          gnu general public licen[sc]e <v>3(?: 0)?
gpl-3.0        gpl          gpl <v>3(?: 0)?
gpl-3.0        gplv3        gplv3
lgpl-2.0       library      (?:gnu )?library general public licen[sc]e <v>2(?: 0)?
lgpl-2.1       lesser       (?:gnu )?lesser general public licen[sc]e <v>2 1
lgpl-2.1       lgpl         lgpl <v>2 1
lgpl-2.1       lgplv2       lgplv2 1
lgpl-3.0       lesser       (?:gnu )?lesser general public licen[sc]e <v>3(?: 0)?
lgpl-3.0       lgpl         lgpl <v>3(?: 0)?
lgpl-3.0       lgplv3       lgplv3
lppl-1.3c      lppl         lppl <v>1 3c
mit            opensource   opensource org licenses? mit
mit            spdx         spdx license identifier mit(?! 0)
mpl-1.1        mozilla      mozilla public licen[sc]e <v>1 1
mpl-1.1        mpl          mpl <v>1 1
mpl-2.0        mozilla      mozilla public licen[sc]e <v>2 0
mpl-2.0        mpl          mpl <v>2 0
odbl-1.0       odbl         odbl <v>1 0
ofl-1.1        font         open font licen[sc]e <v>1 1
ofl-1.1        ofl          ofl <v>1 1
ogl-uk-3.0     government   open government licence <v>3 0
osl-3.0        osl          osl <v>3 0
php-3.01       php          php licen[sc]e <v>3 01|version 3 01 of the php license
zpl-2.1        zope         zope public licen[sc]e <v>2 1
"""

_GRANTS = r"""
agpl-3.0       affero       affero general public license as published by(?: \w+){1,6} version 3
apache-2.0     asf          licensed to the apache software foundation asf under one or more
beerware       beer         you can buy me a beer in return
bsd            redistribution  redistribution and use in source and binary forms
bsd-3-clause   endorse      be used to endorse or promote products derived from this software
bsd-4-clause   advertising  all advertising materials mentioning features or use of this software
bsl-1.0        hereby       hereby granted free of charge to any person or organization obtaining
fsfap          royalty      are permitted in any medium without royalty provided the copyright
gfdl           invariant    with no invariant sections no front cover texts
gpl-2.0        gnu          gnu general public license as published by(?: \w+){1,6} version 2
gpl-3.0        gnu          gnu general public license as published by(?: \w+){1,6} version 3
isc            hereby       this software for any purpose with or without fee is hereby granted
json           evil         the software shall be used for good not evil
lgpl-2.1       lesser       lesser general public license as published by(?: \w+){1,6} version 2 1
lgpl-3.0       lesser       lesser general public license as published by(?: \w+){1,6} version 3
mit            hereby       permission is hereby granted free of charge to any person obtaining
mpl-2.0        mpl          if a copy of the mpl was not distributed with this file
no-training    mining       text and data mining (?:is |are )?(?:prohibited|reserved|not permitted)
no-training    train        (?:may|must) not be used to train(?: \w+){0,3} models?
non-commercial commercial   for non commercial (?:use|purposes) only|not for commercial use
non-commercial only         for (?:personal|academic|research|educational) use only
proprietary    reproduced   no part of this \w+ may be reproduced
proprietary    rewritten    may not be published broadcast rewritten or redistributed
proprietary    prohibited   unauthori[sz]ed (?:copying|reproduction)(?: \w+){1,9} prohibited
unlicense      unencumbered this is free and unencumbered software released into the public domain
zlib           misrepresented  the origin of this software must not be misrepresented
"""

_FALSE_POSITIVES = r"""
none  not      not (?:licensed|released|distributed|available) under (?:the |an? )?\S+
none  longer   no longer (?:licensed|released|distributed|available) under (?:the |an? )?\S+
none  domain   not (?:yet )?in the public domain
none  domain   (?:information|facts|news) (?:is |are |was |were )?already in the public domain
"""

PLAIN_NAMES = tuple(parse_rules(_PLAIN_NAMES, priority=2, confidence=0.6))
"""Rules matching the unversioned names of the four best-known licenses."""

RULES = (
    *PLAIN_NAMES,
    *parse_rules(_FALSE_POSITIVES, priority=6, confidence=0.0),
    *parse_rules(_GRANTS, priority=5, confidence=1.0),
    *parse_rules(_VERSIONS, priority=4, confidence=0.9),
    *parse_rules(_VARIANTS, priority=3, confidence=0.8),
    *parse_rules(_FAMILIES, priority=2, confidence=0.6),
    *parse_rules(_HINTS, priority=1, confidence=0.3),
)
"""All rules. If two rules of equal priority match the same span, the earlier takes precedence."""

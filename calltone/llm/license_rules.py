"""Signatures of software, data and content licenses, written for normalised text.

Normalised text is lower case, with one space for every run of ASCII characters that are neither
letters nor digits: ``Apache-2.0`` reads ``apache 2 0``.  Each line holds a label, a keyword
without which the signature can't match, and a regular expression for whole words; ``~`` stands
for an optional "version" or "v" before a number.
"""

#: Sentences found only in the license text itself or in its standard notice.
CLAUSES = r"""
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | merge publish | rights to use copy modify merge publish distribute sublicense and or sell copies of the software
mit-0 | no attribution | mit no attribution( license)?
isc | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | zero clause | (bsd )?zero clause( bsd)?( license)?
bsd-3-clause | endorse or promote | neither the names? of .{1,120}? nor the names of (its|any|the) contributors may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsd-2-clause | with or without modification | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | apache license | licensed under the apache license ~2( 0)? the license
apache-2.0 | except in compliance | you may not use this file except in compliance with the license
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl-3.0 | either version 3 | gnu general public license as published by the free software foundation either version 3
gpl-2.0 | either version 2 | gnu general public license as published by the free software foundation either version 2
lgpl-2.1 | either version 2 1 | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0 | either version 3 | gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.0 | library general public | gnu library general public license as published by the free software foundation
agpl-3.0 | affero general public | gnu affero general public license as published by the free software foundation
gpl-3.0 | free copyleft license | is a free copyleft license for software and other kinds of works
gpl-2.0 | share and change | intended to guarantee your freedom to share and change (it|free software)
agpl-3.0 | network server | cooperation with the community in the case of network server software
mpl-2.0 | mozilla public license | subject to the terms of the mozilla public license ~2 0
mpl-1.1 | mozilla public license | subject to the mozilla public license ~1 1
epl-1.0 | eclipse public license | made available under the terms of the eclipse public license ~1 0
epl-2.0 | eclipse public license | made available under the terms of the eclipse public license ~2 0
cddl-1.0 | development and distribution | subject to the terms of the common development and distribution license
unlicense | released into the public domain | this is free and unencumbered software released into the public domain
wtfpl | what the fuck | do what the fuck you want to( public license)?
zlib | origin of this software | the origin of this software must not be misrepresented
bsl-1.0 | boost software license | distributed under the boost software license ~1 0
cc0-1.0 | dedicated the work|no copyright | the person who associated a work with this deed has dedicated the work to the public domain|no copyright reserved cc0
cc-by | remix transform | (share|copy and redistribute) .{0,80}?remix transform and build upon the material
ofl-1.1 | font software | this font software is licensed under the sil open font license
beerware | buy me a beer | you can buy me a beer in return
json | good not evil | the software shall be used for good not evil
postgresql | postgresql | postgresql is released under the postgresql license
openssl | openssl toolkit | developed by the openssl project for use in the openssl toolkit
python-2.0 | python software foundation | this license agreement is between the python software foundation
curl | stenberg | copyright and permission notice copyright c .{1,60}? daniel stenberg
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used
gfdl-1.3 | free documentation | copy distribute and or modify this document under the terms of the gnu free documentation license
odbl-1.0 | open database | made available under the open database license
odc-by-1.0 | open data commons attribution | made available under the open data commons attribution license
pddl-1.0 | public domain dedication | made available under the public domain dedication and license
bsl-1.1 | change date|business source | effective on the change date|business source license ~1 1
sspl-1.0 | server side public | server side public license ~1
elastic-2.0 | elastic license | elastic license ~2( 0)?
openrail | use based restrictions | use based restrictions (set forth|as referenced) in
llama2 | llama 2 | llama 2 (is licensed under the llama 2 )?community license( agreement)?
llama3 | llama 3 | (meta )?llama 3( [0-9])? community license( agreement)?
gemma | gemma terms | gemma terms of use
"""

#: Names of licenses with their versions, as texts mention them.
NAMES = r"""
apache-2.0 | apache | apache( software)? licen[sc]e ~2( 0)?|apache ~2 0( licen[sc]e)?
apache-1.1 | apache | apache( software)? licen[sc]e ~1 1
apache-1.0 | apache | apache( software)? licen[sc]e ~1 0
gpl-3.0 | general public | gnu general public licen[sc]e ~3( 0)?( or( any)? later( version)?)?
gpl-2.0 | general public | gnu general public licen[sc]e ~2( 0)?( or( any)? later( version)?)?
gpl-1.0 | general public | gnu general public licen[sc]e ~1( 0)?
gpl-3.0 | gpl | (gnu )?gpl ?(~3( 0)?)( or later| only)?
gpl-2.0 | gpl | (gnu )?gpl ?(~2( 0)?)( or later| only)?
lgpl-3.0 | lesser general | gnu lesser general public licen[sc]e ~3( 0)?
lgpl-2.1 | lesser general | gnu lesser general public licen[sc]e ~2 1
lgpl-2.0 | library general | gnu library general public licen[sc]e ~2( 0)?
lgpl-3.0 | lgpl | (gnu )?lgpl ?~3( 0)?( or later| only)?
lgpl-2.1 | lgpl | (gnu )?lgpl ?~2 1( or later| only)?
agpl-3.0 | affero | gnu affero general public licen[sc]e( ~3( 0)?)?
agpl-3.0 | agpl | (gnu )?agpl ?~3( 0)?( or later| only)?
gfdl-1.3 | free documentation | gnu free documentation licen[sc]e ~1 3
gfdl-1.2 | free documentation | gnu free documentation licen[sc]e ~1 2
gfdl-1.1 | free documentation | gnu free documentation licen[sc]e ~1 1
mit | mit | (the )?mit licen[sc]ed?|mit x11 licen[sc]e|(licensed|released|distributed) under( the)?( terms of)?( the)? mit
x11 | x11 | x11 licen[sc]e
expat | expat | expat licen[sc]e
isc | isc | isc licen[sc]e
bsd-3-clause | bsd | (3|three) clause( new| modified)? bsd( licen[sc]e)?|bsd (3|three) clause( licen[sc]e)?|(new|modified|revised) bsd licen[sc]e
bsd-2-clause | bsd | (2|two) clause bsd( licen[sc]e)?|bsd (2|two) clause( licen[sc]e)?|(simplified|freebsd) bsd licen[sc]e
bsd-4-clause | bsd | (4|four) clause bsd( licen[sc]e)?|bsd (4|four) clause( licen[sc]e)?|original bsd licen[sc]e
bsd-2-clause | freebsd | freebsd licen[sc]e
mpl-2.0 | mozilla | mozilla public licen[sc]e ~2( 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e ~1 1
mpl-1.0 | mozilla | mozilla public licen[sc]e ~1 0
mpl-2.0 | mpl | mpl ~2 0
epl-2.0 | eclipse | eclipse public licen[sc]e ~2( 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e ~1( 0)?
edl-1.0 | eclipse | eclipse distribution licen[sc]e( ~1 0)?
eupl-1.2 | union public | european union public licen[sc]e ~1 2
eupl-1.1 | union public | european union public licen[sc]e ~1 1
eupl-1.2 | eupl | eupl ~1 2
cddl-1.1 | development and distribution | common development and distribution licen[sc]e ~1 1
cddl-1.0 | development and distribution | common development and distribution licen[sc]e ~1 0
cpl-1.0 | common public | common public licen[sc]e( ~1 0)?
ipl-1.0 | ibm public | ibm public licen[sc]e( ~1 0)?
artistic-2.0 | artistic | artistic licen[sc]e ~2( 0)?
artistic-1.0 | artistic | artistic licen[sc]e ~1( 0)?
bsl-1.0 | boost | boost software licen[sc]e( ~1( 0)?)?
zlib | zlib | zlib( libpng)? licen[sc]e
libpng | png | (png reference library|libpng) licen[sc]e( ~2)?
openssl | openssl | openssl licen[sc]e
ssleay | ssleay | (original )?ssleay licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
php-3.01 | php | php licen[sc]e( ~3( 01)?)?
ruby | ruby | ruby( s)? licen[sc]e
python-2.0 | python | python( software foundation)? licen[sc]e( ~2( 0)?)?
zpl-2.1 | zope | zope public licen[sc]e( ~2 1)?
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
mulanpsl-2.0 | mulan | mulan permissive software licen[sc]e( ~2)?
upl-1.0 | universal permissive | universal permissive licen[sc]e( ~1 0)?
ncsa | illinois | university of illinois( ncsa)? open source licen[sc]e
afl-3.0 | academic free | academic free licen[sc]e( ~3( 0)?)?
osl-3.0 | open software license | open software license( ~3( 0)?)?
cecill-2.1 | cecill | cecill( free software)?( licen[sc]e)? ~2 1
cecill-b | cecill | cecill b( licen[sc]e)?
cecill-c | cecill | cecill c( licen[sc]e)?
ecl-2.0 | educational community | educational community licen[sc]e( ~2 0)?
lppl-1.3c | latex project | latex project public licen[sc]e( ~1 3c?)?
ofl-1.1 | open font | (sil )?open font licen[sc]e( ~1 1)?
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[sc]e( ~1 0)?
vim | vim | vim licen[sc]e
w3c | w3c | w3c( software)?( notice and)?( document)? licen[sc]e
watcom-1.0 | watcom | sybase open watcom public licen[sc]e( ~1 0)?
qpl-1.0 | q public | q public licen[sc]e( ~1 0)?
sleepycat | sleepycat | sleepycat( public)? licen[sc]e
blueoak-1.0.0 | blue oak | blue oak model licen[sc]e( ~1 0 0)?
polyform-nc-1.0.0 | polyform | polyform noncommercial licen[sc]e( ~1 0 0)?
polyform-sb-1.0.0 | polyform | polyform small business licen[sc]e( ~1 0 0)?
commons-clause | commons clause | commons clause( licen[sc]e condition)?( ~1 0)?
hippocratic | hippocratic | hippocratic licen[sc]e( ~[23]( [0-9])?)?
parity-7.0.0 | parity public | parity public licen[sc]e( ~7 0 0)?
cc0-1.0 | cc0 | (creative commons )?cc0( ~?1 0)?( universal)?( public domain dedication)?
cc-by-4.0 | cc by | cc by ~4 0( international)?
cc-by-3.0 | cc by | cc by ~3 0( unported)?
cc-by-2.5 | cc by | cc by ~2 5
cc-by-2.0 | cc by | cc by ~2 0
cc-by-sa-4.0 | cc by sa | cc by sa ~4 0( international)?
cc-by-sa-3.0 | cc by sa | cc by sa ~3 0( unported)?
cc-by-sa-2.5 | cc by sa | cc by sa ~2 5
cc-by-sa-2.0 | cc by sa | cc by sa ~2 0
cc-by-nc-4.0 | cc by nc | cc by nc ~4 0( international)?
cc-by-nc-3.0 | cc by nc | cc by nc ~3 0( unported)?
cc-by-nc-2.0 | cc by nc | cc by nc ~2 0
cc-by-nd-4.0 | cc by nd | cc by nd ~4 0( international)?
cc-by-nd-3.0 | cc by nd | cc by nd ~3 0( unported)?
cc-by-nc-sa-4.0 | cc by nc sa | cc by nc sa ~4 0( international)?
cc-by-nc-sa-3.0 | cc by nc sa | cc by nc sa ~3 0( unported)?
cc-by-nc-sa-2.0 | cc by nc sa | cc by nc sa ~2 0
cc-by-nc-nd-4.0 | cc by nc nd | cc by nc nd ~4 0( international)?
cc-by-nc-nd-3.0 | cc by nc nd | cc by nc nd ~3 0( unported)?
cc-by-4.0 | attribution 4 0 | creative commons attribution 4 0( international)?( public)?( licen[sc]e)?
cc-by-3.0 | attribution 3 0 | creative commons attribution 3 0( unported)?( licen[sc]e)?
cc-by-sa-4.0 | share ?alike 4 0 | creative commons attribution share ?alike 4 0( international)?( public)?( licen[sc]e)?
cc-by-sa-3.0 | share ?alike 3 0 | creative commons attribution share ?alike 3 0( unported)?( licen[sc]e)?
cc-by-nc-4.0 | commercial 4 0 | creative commons attribution non ?commercial 4 0( international)?( public)?( licen[sc]e)?
cc-by-nc-3.0 | commercial 3 0 | creative commons attribution non ?commercial 3 0( unported)?( licen[sc]e)?
cc-by-nd-4.0 | attribution no ?deriv | creative commons attribution no ?deriv(atives|s)? 4 0( international)?( licen[sc]e)?
cc-by-nc-sa-4.0 | commercial share ?alike 4 0 | creative commons attribution non ?commercial share ?alike 4 0( international)?( public)?( licen[sc]e)?
cc-by-nc-nd-4.0 | commercial no ?deriv | creative commons attribution non ?commercial no ?deriv(atives|s)? 4 0( international)?( licen[sc]e)?
odbl-1.0 | odbl | (odc )?odbl( ~1 0)?
odbl-1.0 | database licen | open( data commons)? database licen[sc]e( ~1 0)?
odc-by-1.0 | odc by | odc by( ~1 0)?
cdla-permissive-2.0 | community data | community data licen[sc]e agreement permissive( ~2 0)?
cdla-sharing-1.0 | community data | community data licen[sc]e agreement sharing( ~1 0)?
ogl-uk-3.0 | open government | open government licen[sc]e( ~3( 0)?)?
etalab-2.0 | licence ouverte | licence ouverte( open licence)?( ~2 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung( ~2 0)?
openrail | open ?rail | (creativeml |bigscience |bigcode )?open ?rail( \+?\+?m| m| s)?( licen[sc]e)?
"""

#: Mentions that leave the version open, in several languages.
MENTIONS = r"""
gpl | general public | (gnu )?general public licen[sc]e
gpl | gpl | (licensed|released|distributed|available|published) under( the)?( terms of)?( the)?( gnu)? gpl
gpl | gpl | gnu gpl|gpl licen[sc]ed?
lgpl | lesser general | (gnu )?lesser general public licen[sc]e
lgpl | lgpl | gnu lgpl|lgpl licen[sc]ed?
gfdl | free documentation | (gnu )?free documentation licen[sc]e
apache | apache | apache( software)? licen[sc]ed?|(licensed|released|distributed) under( the)?( terms of)?( the)? apache
bsd | bsd | bsd( style| like)? licen[sc]ed?
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
eupl | union public | european union public licen[sc]e
cddl | development and distribution | common development and distribution licen[sc]e
artistic | artistic | (perl )?artistic licen[sc]e
cc-by | cc by | cc by
cc-by-sa | cc by sa | cc by sa
cc-by-nc | cc by nc | cc by nc
cc-by-nd | cc by nd | cc by nd
cc-by-nc-sa | cc by nc sa | cc by nc sa
cc-by-nc-nd | cc by nc nd | cc by nc nd
creative-commons | creative commons | creative commons( attribution)?( public)? licen[sc]e
creative-commons | creative commons | creative commons lizenz|licence creative commons|licencia creative commons
public-domain | public domain | (is|are|placed|released|dedicated)( in| into| to)? the public domain
"""

#: Identifiers as they stand in license tags and at the end of license addresses.
IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0
CC-BY-3.0 CC-BY-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0
CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0
EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0
MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0 OFL-1.1 OSL-3.0 OpenSSL PDDL-1.0 PHP-3.01 PostgreSQL Python-2.0
QPL-1.0 Ruby SSPL-1.0 UPL-1.0 Unlicense Vim W3C WTFPL X11 ZPL-2.1 Zlib
""".split()

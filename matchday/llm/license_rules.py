"""Signatures of software, data and document licences.

One rule per line: the label it gives, a keyword, and a pattern. Patterns are
regular expressions over a text's lower-case words with one space between them,
so punctuation never matters: ``GPL-3.0`` reads ``gpl 3 0``. ``{2.0}`` stands
for a version number, written ``2``, ``2 0``, ``v2`` or ``version 2 0``. A rule
is tried only on texts that have its keyword as a word.

The four groups go from the surest signs of a licence to the weakest.
"""

#: Sentences and clauses of the licences themselves, and machine-readable tags.
NOTICES = r"""
mit                 documentation   permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0               furnished       permission is hereby granted free of charge .{0,400} to permit persons to whom the software is furnished to do so the software is provided
isc                 fee             permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd                fee             permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd-2-clause        redistributions redistributions of source code must retain .{0,300} redistributions in binary form must reproduce .{0,300} distribution this software is provided
bsd-3-clause        endorse         neither the name of .{1,120} may be used to endorse or promote products derived from this software
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software must display
zlib                misrepresented  the origin of this software must not be misrepresented you must not claim that you wrote the original software
apache-2.0          apache          licensed under the apache license version 2 0 the license you may not use this (?:file|work) except in compliance
apache-2.0          unless          unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1          apache          this product includes software developed by the apache software foundation
gpl-2.0-or-later    redistribute    redistribute it and or modify it under the terms of the gnu general public license .{0,80} either version 2 of the license or at your option any later version
gpl-3.0-or-later    redistribute    redistribute it and or modify it under the terms of the gnu general public license .{0,80} either version 3 of the license or at your option any later version
gpl-2.0-only        redistribute    redistribute it and or modify it under the terms of the gnu general public license version 2 (?:only )?as published by the free software foundation
lgpl-2.1-or-later   redistribute    redistribute it and or modify it under the terms of the gnu lesser general public license .{0,80} either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later   redistribute    redistribute it and or modify it under the terms of the gnu lesser general public license .{0,80} either version 3 of the license or at your option any later version
lgpl-2.0-or-later   redistribute    redistribute it and or modify it under the terms of the gnu library general public license .{0,80} either version 2 of the license or at your option any later version
agpl-3.0-or-later   redistribute    redistribute it and or modify it under the terms of the gnu affero general public license .{0,80} either version 3 of the license or at your option any later version
gfdl                document        permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0             mozilla         this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1             mozilla         the contents of this file are subject to the mozilla public license version 1 1
epl-2.0             accompanying    the accompanying materials are made available under the terms of the eclipse public license (?:{2.0})
epl-1.0             accompanying    the accompanying materials are made available under the terms of the eclipse public license (?:{1.0})
cddl-1.0            development     the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0             boost           distributed under the boost software license {1.0}
bsl-1.0             organization    permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense           unencumbered    this is free and unencumbered software released into the public domain
wtfpl               fuck            you just do what the fuck you want to
beerware            beer            if we meet some day and you think this stuff is worth it you can buy me a beer
cc0-1.0             deed            the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0             waived          has waived all copyright and related or neighboring rights
ofl-1.1             font            this font software is licensed under the sil open font license {1.1}
json                evil            the software shall be used for good not evil
perl                perl            under the same terms as (?:the )?perl(?: 5)?(?: programming language)?(?: system)? itself
ms-pl               accept          if you use the software you accept this license if you do not accept the license do not use the software
postgresql          california      in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages
openssl             openssl         this product includes software developed by the openssl project for use in the openssl toolkit
ssleay              eric            this product includes cryptographic software written by eric young
php-3.01            php             this product includes php software freely available from
hpnd                permission      permission to use copy modify and distribute this software and its documentation for any purpose .{0,40}without fee is hereby granted
w3c                 w3c             permission to copy modify and distribute this (?:work|software and its documentation) .{0,160} w3c
ijg                 jpeg            this software is based in part on the work of the independent jpeg group
ftl                 freetype        portions of this software are copyright .{0,40} the freetype project
unicode             unicode         distributed under the terms of use in (?:http|https) www unicode org copyright html
upl-1.0             larger          subject to the condition set forth below permission is hereby granted .{0,200} larger works
ncsa                contributors    neither the names of .{1,120} nor the names of its contributors may be used to endorse
curl                curl            permission to use copy modify and distribute this software for any purpose with or without fee .{0,400} curl
all-rights-reserved confidential    this (?:document|file|software) (?:is|contains) (?:the )?(?:proprietary and confidential|confidential and proprietary)
mit                 spdx            spdx license identifier mit
apache-2.0          spdx            spdx license identifier apache {2.0}
gpl-2.0-only        spdx            spdx license identifier gpl {2.0}(?: only)?
gpl-2.0-or-later    spdx            spdx license identifier gpl {2.0} or later
gpl-3.0-only        spdx            spdx license identifier gpl {3.0}(?: only)?
gpl-3.0-or-later    spdx            spdx license identifier gpl {3.0} or later
lgpl-2.1-only       spdx            spdx license identifier lgpl {2.1}(?: only)?
lgpl-2.1-or-later   spdx            spdx license identifier lgpl {2.1} or later
lgpl-3.0-only       spdx            spdx license identifier lgpl {3.0}(?: only)?
lgpl-3.0-or-later   spdx            spdx license identifier lgpl {3.0} or later
agpl-3.0-only       spdx            spdx license identifier agpl {3.0}(?: only)?
agpl-3.0-or-later   spdx            spdx license identifier agpl {3.0} or later
bsd-2-clause        spdx            spdx license identifier bsd 2 clause
bsd-3-clause        spdx            spdx license identifier bsd 3 clause
mpl-2.0             spdx            spdx license identifier mpl {2.0}
epl-2.0             spdx            spdx license identifier epl {2.0}
isc                 spdx            spdx license identifier isc
bsl-1.0             spdx            spdx license identifier bsl {1.0}
zlib                spdx            spdx license identifier zlib
unlicense           spdx            spdx license identifier unlicense
cc0-1.0             spdx            spdx license identifier cc0 {1.0}
cc-by-4.0           spdx            spdx license identifier cc by {4.0}
cc-by-sa-4.0        spdx            spdx license identifier cc by sa {4.0}
ofl-1.1             spdx            spdx license identifier ofl {1.1}
"""

#: Titles with their version, and the addresses of licence texts.
TITLES = r"""
gpl-1.0             gnu             gnu general public license {1.0}
gpl-2.0             gnu             gnu general public license {2.0}
gpl-2.0-or-later    gnu             gnu general public license {2.0} or (?:at your option )?(?:any )?later
gpl-3.0             gnu             gnu general public license {3.0}
gpl-3.0-or-later    gnu             gnu general public license {3.0} or (?:at your option )?(?:any )?later
gpl-2.0             gplv2           gplv2
gpl-3.0             gplv3           gplv3
gpl-2.0             gpl             gpl {2.0}
gpl-3.0             gpl             gpl {3.0}
gpl-2.0-or-later    gpl             gpl {2.0} or later
gpl-3.0-or-later    gpl             gpl {3.0} or later
lgpl-2.0            library         gnu library general public license {2.0}
lgpl-2.1            lesser          gnu lesser general public license {2.1}
lgpl-3.0            lesser          gnu lesser general public license {3.0}
lgpl-2.1            lgpl            lgpl {2.1}
lgpl-3.0            lgpl            lgpl {3.0}
lgpl-3.0            lgplv3          lgplv3
agpl-3.0            affero          gnu affero general public license {3.0}
agpl-1.0            affero          affero general public license {1.0}
agpl-3.0            agpl            agpl {3.0}
agpl-3.0            agplv3          agplv3
gfdl-1.1            documentation   gnu free documentation license {1.1}
gfdl-1.2            documentation   gnu free documentation license {1.2}
gfdl-1.3            documentation   gnu free documentation license {1.3}
apache-1.0          apache          apache (?:software )?license {1.0}
apache-1.1          apache          apache (?:software )?license {1.1}
apache-2.0          apache          apache (?:software )?license {2.0}
apache-2.0          apache          apache {2.0}
apache-2.0          apache          apache org licenses license 2 0
bsd-0-clause        bsd             (?:0|zero) clause bsd(?: license)?
bsd-1-clause        bsd             (?:1|one) clause bsd(?: license)?
bsd-2-clause        bsd             (?:2|two) clause bsd(?: license)?
bsd-2-clause        bsd             bsd (?:2|two) clause(?: license)?
bsd-2-clause        simplified      simplified bsd license
bsd-2-clause        freebsd         freebsd license
bsd-3-clause        bsd             (?:3|three) clause bsd(?: license)?
bsd-3-clause        bsd             bsd (?:3|three) clause(?: license)?
bsd-3-clause        bsd             (?:new|revised|modified) bsd license
bsd-4-clause        bsd             (?:4|four) clause bsd(?: license)?
bsd-4-clause        bsd             bsd (?:4|four) clause(?: license)?
bsd-4-clause        bsd             (?:original|old) bsd license
mpl-1.0             mozilla         mozilla public license {1.0}
mpl-1.1             mozilla         mozilla public license {1.1}
mpl-2.0             mozilla         mozilla public license {2.0}
mpl-2.0             mpl             mpl {2.0}
epl-1.0             eclipse         eclipse public license {1.0}
epl-2.0             eclipse         eclipse public license {2.0}
cpl-1.0             common          common public license {1.0}
ipl-1.0             ibm             ibm public license {1.0}
cddl-1.0            distribution    common development and distribution license(?: cddl)? {1.0}
cddl-1.1            distribution    common development and distribution license(?: cddl)? {1.1}
eupl-1.1            union           european union public licen[cs]e {1.1}
eupl-1.2            union           european union public licen[cs]e {1.2}
eupl-1.2            eupl            eupl {1.2}
cecill-2.1          cecill          cecill {2.1}
cecill-b            cecill          cecill b
cecill-c            cecill          cecill c
artistic-1.0        artistic        artistic license {1.0}
artistic-2.0        artistic        artistic license {2.0}
python-2.0          python          python (?:software foundation )?license {2.0}
php-3.0             php             php license {3.0}
php-3.01            php             php license {3.01}
osl-3.0             open            open software license {3.0}
afl-2.1             academic        academic free license {2.1}
afl-3.0             academic        academic free license {3.0}
ofl-1.0             font            sil open font license {1.0}
ofl-1.1             font            sil open font license {1.1}
zpl-2.1             zope            zope public license {2.1}
apsl-2.0            apple           apple public source license {2.0}
lppl-1.3c           latex           latex project public license {1.3}c?
ecl-2.0             educational     educational community license {2.0}
bsl-1.0             boost           boost software license {1.0}
busl-1.1            business        business source license {1.1}
sspl-1.0            server          server side public license {1.0}
elastic-2.0         elastic         elastic license {2.0}
mulan-psl-2.0       mulan           mulan (?:permissive software license|psl) {2.0}
polyform-nc-1.0     polyform        polyform noncommercial license {1.0}
polyform-sb-1.0     polyform        polyform small business license {1.0}
hippocratic-2.1     hippocratic     hippocratic license {2.1}
blueoak-1.0         oak             blue oak model license {1.0}
cern-ohl-1.2        hardware        cern open hardware licen[cs]e {1.2}
cern-ohl-2.0        hardware        cern open hardware licen[cs]e {2.0}
odbl-1.0            database        open database license {1.0}
odc-by-1.0          attribution     open data commons attribution license {1.0}
pddl-1.0            dedication      public domain dedication and license {1.0}
ogl-uk-3.0          government      open government licen[cs]e {3.0}
etalab-2.0          etalab          (?:licence ouverte )?etalab {2.0}
cc0-1.0             cc0             cc0 {1.0}
cc-by-2.0           cc              cc by {2.0}
cc-by-2.5           cc              cc by {2.5}
cc-by-3.0           cc              cc by {3.0}
cc-by-4.0           cc              cc by {4.0}
cc-by-sa-2.0        cc              cc by sa {2.0}
cc-by-sa-2.5        cc              cc by sa {2.5}
cc-by-sa-3.0        cc              cc by sa {3.0}
cc-by-sa-4.0        cc              cc by sa {4.0}
cc-by-nc-2.0        cc              cc by nc {2.0}
cc-by-nc-2.5        cc              cc by nc {2.5}
cc-by-nc-3.0        cc              cc by nc {3.0}
cc-by-nc-4.0        cc              cc by nc {4.0}
cc-by-nd-3.0        cc              cc by nd {3.0}
cc-by-nd-4.0        cc              cc by nd {4.0}
cc-by-nc-sa-2.0     cc              cc by nc sa {2.0}
cc-by-nc-sa-3.0     cc              cc by nc sa {3.0}
cc-by-nc-sa-4.0     cc              cc by nc sa {4.0}
cc-by-nc-nd-3.0     cc              cc by nc nd {3.0}
cc-by-nc-nd-4.0     cc              cc by nc nd {4.0}
cc-by-3.0           attribution     (?:creative commons )?attribution {3.0} (?:unported|international)(?: license)?
cc-by-4.0           attribution     (?:creative commons )?attribution {4.0} international(?: license)?
cc-by-sa-3.0        sharealike      attribution sharealike {3.0}
cc-by-sa-4.0        sharealike      attribution sharealike {4.0}
cc-by-nc-4.0        noncommercial   attribution noncommercial {4.0}
cc-by-nc-sa-4.0     noncommercial   attribution noncommercial sharealike {4.0}
cc-by-nc-nd-4.0     noncommercial   attribution noncommercial noderivatives {4.0}
cc-by-nd-4.0        noderivatives   attribution noderivatives {4.0}
cc-by-4.0           creativecommons creativecommons org licenses by 4 0
cc-by-3.0           creativecommons creativecommons org licenses by 3 0
cc-by-sa-4.0        creativecommons creativecommons org licenses by sa 4 0
cc-by-sa-3.0        creativecommons creativecommons org licenses by sa 3 0
cc-by-nc-4.0        creativecommons creativecommons org licenses by nc 4 0
cc-by-nd-4.0        creativecommons creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0     creativecommons creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0     creativecommons creativecommons org licenses by nc nd 4 0
cc0-1.0             creativecommons creativecommons org publicdomain zero 1 0
mit                 opensource      opensource org licenses mit(?: license)?
gpl-3.0             gnu             gnu org licenses gpl 3 0
lgpl-3.0            gnu             gnu org licenses lgpl 3 0
agpl-3.0            gnu             gnu org licenses agpl 3 0
mpl-2.0             mozilla         mozilla org (?:en us )?mpl 2 0
"""

#: Names without a version.
NAMES = r"""
gpl                 gnu             gnu (?:general public licen[cs]e|gpl)
gpl                 gpl             gpl(?: licen[cs]e)?
lgpl                lesser          (?:gnu )?lesser general public licen[cs]e
lgpl                library         (?:gnu )?library general public licen[cs]e
lgpl                lgpl            lgpl(?: licen[cs]e)?
agpl                affero          (?:gnu )?affero general public licen[cs]e
agpl                agpl            agpl(?: licen[cs]e)?
gfdl                documentation   (?:gnu )?free documentation licen[cs]e
gfdl                gfdl            gfdl
apache              apache          apache (?:software )?licen[cs]e
mit                 mit             mit licen[cs]ed?
mit                 expat           expat licen[cs]e
mit-0               attribution     mit no attribution(?: licen[cs]e)?
x11                 x11             x11 licen[cs]e
bsd                 bsd             bsd(?: style)? licen[cs]ed?
isc                 isc             isc licen[cs]e
zlib                zlib            zlib(?: libpng)? licen[cs]e
libpng              libpng          libpng licen[cs]e
bsl-1.0             boost           boost (?:software )?licen[cs]e
unlicense           unlicense       the unlicense
wtfpl               wtfpl           wtfpl
beerware            beerware        beerware licen[cs]e
mpl                 mozilla         mozilla public licen[cs]e
epl                 eclipse         eclipse public licen[cs]e
edl-1.0             eclipse         eclipse distribution licen[cs]e
cpl                 common          common public licen[cs]e
cddl                cddl            cddl
eupl                eupl            eupl
cecill              cecill          cecill
artistic            artistic        artistic licen[cs]e
psf                 python          python software foundation licen[cs]e
ruby                ruby            ruby licen[cs]e
php                 php             php licen[cs]e
openssl             openssl         openssl licen[cs]e
sleepycat           sleepycat       sleepycat licen[cs]e
postgresql          postgresql      postgresql licen[cs]e
ncsa                ncsa            (?:university of illinois )?ncsa open source licen[cs]e
upl-1.0             universal       universal permissive licen[cs]e
ms-pl               microsoft       microsoft public licen[cs]e
ms-rl               microsoft       microsoft reciprocal licen[cs]e
osl                 open            open software licen[cs]e
afl                 academic        academic free licen[cs]e
ofl                 font            (?:sil )?open font licen[cs]e
qpl                 public          q public licen[cs]e
vim                 vim             vim licen[cs]e
w3c                 w3c             w3c software (?:notice and )?licen[cs]e
zpl                 zope            zope public licen[cs]e
json                json            json licen[cs]e
ftl                 freetype        freetype (?:project )?licen[cs]e
icu                 icu             icu licen[cs]e
unicode             unicode         unicode (?:dfs )?licen[cs]e(?: agreement)?
imagemagick         imagemagick     imagemagick licen[cs]e
lppl                latex           latex project public licen[cs]e
nasa                nasa            nasa open source agreement
ntp                 ntp             ntp licen[cs]e
sissl               sun             sun industry standards source licen[cs]e
spl                 sun             sun public licen[cs]e
tcl                 tcl             tcl tk licen[cs]e
wxwindows           wxwindows       wxwindows (?:library )?licen[cs]e
busl                business        business source licen[cs]e
sspl                sspl            sspl
sspl                server          server side public licen[cs]e
elastic             elastic         elastic licen[cs]e
commons-clause      commons         commons clause
openrail            openrail        (?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: licen[cs]e)?
llama-community     llama           llama(?: \d)*(?: community)? licen[cs]e(?: agreement)?
odbl                database        open database licen[cs]e
odbl                odbl            odbl
odc-by              commons         open data commons attribution licen[cs]e
pddl                pddl            pddl
ogl-uk              government      open government licen[cs]e
cc0                 cc0             cc0
cc-by-nc-nd         cc              cc by nc nd
cc-by-nc-sa         cc              cc by nc sa
cc-by-nc            cc              cc by nc
cc-by-nd            cc              cc by nd
cc-by-sa            cc              cc by sa
cc-by               cc              cc by
cc-by-nc-sa         attribution     attribution non ?commercial share ?alike
cc-by-nc            attribution     attribution non ?commercial
cc-by-sa            attribution     attribution share ?alike
cc-by               attribution     creative commons attribution(?: licen[cs]e)?
"""

#: Hints at a licence that name none.
HINTS = r"""
creative-commons    creative        creative commons(?: licen[cs]e)?
public-domain       domain          (?:in|into|to) the public domain
public-domain       domain          public domain (?:work|software|dedication)
all-rights-reserved reserved        all rights reserved
all-rights-reserved permission      may not be reproduced .{0,80}without (?:prior )?(?:written )?permission
proprietary         proprietary     proprietary licen[cs]e
proprietary         commercial      commercial licen[cs]e(?: agreement)?
proprietary         eula            eula
proprietary         user            end user licen[cs]e agreement
open-source         source          open source licen[cs]e
open-source         free            free software licen[cs]e
copyleft            copyleft        copyleft
non-commercial      commercial      (?:for )?non commercial use only
research-only       research        (?:for )?research (?:purposes|use) only
dual-licence        dual            dual licen[cs]ed
"""

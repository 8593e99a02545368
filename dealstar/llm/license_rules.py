"""Signatures of licence statements.

Texts are matched as lower-cased words with one space between them, so
``Apache License, Version 2.0`` reads ``apache license version 2 0``.
"""

from __future__ import annotations

#: label, keyword that the licence's name holds, regex of its name, its SPDX identifier as words, the first one fixed.
LICENSES = (
    ("mit", "mit", r"mit(?: x11)?", r"mit"),
    ("mit-0", "mit", r"mit no attribution|mit 0", r"mit 0"),
    ("apache-1", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?1(?: [01])?", r"apache 1 [01]"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?", r"apache 2 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd|bsd 3 clause", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd|bsd 4 clause", r"bsd 4 clause"),
    ("bsd-zero", "0bsd", r"0bsd", r"0bsd"),
    ("isc", "isc", r"isc", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?", r"zlib"),
    ("gpl", "gnu", r"gnu (?:general public license|gpl)", r"gpl"),
    ("gpl-2", "gnu", r"gnu (?:general public license|gpl)(?: version| v)? ?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3", "gnu", r"gnu (?:general public license|gpl)(?: version| v)? ?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl-2", "gpl", r"gpl(?: version| v)? ?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3", "gpl", r"gpl(?: version| v)? ?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl-2", "gplv2", r"gplv2", r"gplv2"),
    ("gpl-3", "gplv3", r"gplv3", r"gplv3"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license", r"lgpl"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2(?: 1)?", r"lgpl 2 1"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?", r"lgpl 3 0"),
    ("lgpl-2.1", "lgpl", r"lgpl(?: version| v)? ?2(?: 1)?", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", r"lgpl(?: version| v)? ?3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?(?:3(?: 0)?)?", r"agpl 3 0"),
    ("agpl-3", "agpl", r"agpl(?: version| v)? ?3?(?: 0)?", r"agpl 3 0(?: only| or later)?"),
    ("gfdl", "documentation", r"gnu free documentation license", r"gfdl 1 [123]"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1(?: [01])?", r"mpl 1 [01]"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? ?(?:2(?: 0)?)?", r"mpl 2 0"),
    ("mpl-2", "mpl", r"mpl(?: version| v)? ?2(?: 0)?", r"mpl 2 0"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?", r"epl 1 0"),
    ("epl-2", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?", r"epl 2 0"),
    ("edl-1", "eclipse", r"eclipse distribution license(?: version| v)? ?1(?: 0)?", r"edl 1 0"),
    ("cddl-1", "cddl", r"cddl(?: version| v)? ?1?(?: [01])?", r"cddl 1 [01]"),
    ("cddl-1", "distribution", r"common development and distribution license", r"cddl 1 [01]"),
    ("cpl-1", "common", r"common public license(?: version| v)? ?1?(?: 0)?", r"cpl 1 0"),
    ("artistic-1", "artistic", r"artistic license(?: version| v)? ?1(?: 0)?", r"artistic 1 0(?: perl)?"),
    ("artistic-2", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?", r"artistic 2 0"),
    ("boost-1", "boost", r"boost(?: software)?(?: license)?(?: version| v)? ?1?(?: 0)?", r"bsl 1 0"),
    ("unlicense", "unlicense", r"unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    ("cc0", "zero", r"creative commons zero", r"cc0 1 0"),
    ("public-domain", "domain", r"public domain", r"public domain"),
    ("cc-by", "cc", r"cc by(?: [1234] [05])?(?! nc| sa| nd)", r"cc by [1234] [05]"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1234] [05])?", r"cc by sa [1234] [05]"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1234] [05])?", r"cc by nd [1234] [05]"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1234] [05])?(?! sa| nd)", r"cc by nc [1234] [05]"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1234] [05])?", r"cc by nc sa [1234] [05]"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1234] [05])?", r"cc by nc nd [1234] [05]"),
    ("cc-by", "creative", r"creative commons attribution(?! non| share| no)", r"cc by"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike", r"cc by sa"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:s|atives)", r"cc by nd"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?! share| no)", r"cc by nc"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike", r"cc by nc sa"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:s|atives)", r"cc by nc nd"),
    ("odbl-1", "odbl", r"odbl(?: 1 0)?", r"odbl 1 0"),
    ("odbl-1", "database", r"open (?:data commons open )?database license", r"odbl 1 0"),
    ("odc-by-1", "odc", r"odc by(?: 1 0)?", r"odc by 1 0"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version| v)? ?1?(?: 1)?", r"ofl 1 1"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("eupl-1.2", "eupl", r"eupl(?: version| v)? ?1?(?: [12])?", r"eupl 1 [12]"),
    ("eupl-1.2", "european", r"european union public licen[cs]e", r"eupl 1 [12]"),
    ("psf-2", "python", r"python software foundation license(?: version 2)?", r"psf 2 0"),
    ("php-3", "php", r"php license(?: version| v)? ?3?(?: 0| 01)?", r"php 3 (?:0|01)"),
    ("openssl", "openssl", r"openssl", r"openssl"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?", r"ncsa"),
    ("upl-1", "universal", r"universal permissive license(?: version| v)? ?1?(?: 0)?", r"upl 1 0"),
    ("busl-1.1", "business", r"business source license(?: version| v)? ?1?(?: 1)?", r"busl 1 1"),
    ("sspl-1", "sspl", r"sspl(?: version| v)? ?1?", r"sspl 1 0"),
    ("openrail", "openrail", r"(?:creativeml )?openrail(?: m)?", r"openrail"),
)

#: How a licence is granted, perhaps without the word licence.
GRANT = r"(?:licen[sc]ed|released|distributed|published|available|provided|shared) (?:for use )?(?:under|with) "
_GNU = r"under the terms of the gnu {kind}general public licen[sc]e(?: as published by the free software foundation)?"
_VERSION = r"(?: either)? version {n}"
#: label, keyword and regex of the notices by which licences are known, whether or not they name themselves.
NOTICES = (
    ("gpl", "gnu", _GNU.format(kind="")),
    ("gpl-2", "gnu", _GNU.format(kind="") + _VERSION.format(n=2)),
    ("gpl-3", "gnu", _GNU.format(kind="") + _VERSION.format(n=3)),
    ("lgpl", "lesser", _GNU.format(kind="lesser ")),
    ("lgpl-2.1", "lesser", _GNU.format(kind="lesser ") + _VERSION.format(n="2 1")),
    ("lgpl-3", "lesser", _GNU.format(kind="lesser ") + _VERSION.format(n=3)),
    ("agpl-3", "affero", _GNU.format(kind="affero ") + f"(?:{_VERSION.format(n=3)})?"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification(?: are permitted)?"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by(?: [1234] [05])?(?! nc| sa| nd)"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa(?: [1234] [05])?"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd(?: [1234] [05])?"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc(?: [1234] [05])?(?! sa| nd)"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd(?: [1234] [05])?"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero(?: 1 0)?"),
)
#: Something that every statement or notice holds.
STATED = rf"licen[sc]|{GRANT}|hereby granted|redistribution and use|creativecommons"
#: How a licence is stated: priority over overlapping statements, strength from 0 to 1, regex around its name.
STATEMENTS = (
    (4, 1.0, r"spdx license identifier (?:{spdx})"),
    (3, 0.95, GRANT + r"(?:the )?(?:terms (?:of|and conditions of) )?(?:the |an? )?(?:{name})(?: (?:public )?licen[sc]e)?"),
    (2, 0.8, r"(?:under )?(?:the )?(?:{name}) licen[sc]e"),
    (1, 0.6, r"licen[sc]e (?:is )?(?:the )?(?:{name})"),
)


def signatures() -> dict[str, list[tuple[int, float, str, str]]]:
    """(priority, strength, label, regex) of every statement and notice of every licence, by keyword."""
    by_keyword: dict[str, list[tuple[int, float, str, str]]] = {}
    for label, keyword, name, spdx in LICENSES:
        for priority, strength, around in STATEMENTS:
            pattern = around.replace("{name}", name).replace("{spdx}", spdx)
            own = by_keyword.setdefault(spdx.split()[0] if "{spdx}" in around else keyword, [])
            if (rule := (priority, strength, label, f"(?<= ){pattern}(?= )")) not in own:
                own.append(rule)
    for label, keyword, notice in NOTICES:
        by_keyword.setdefault(keyword, []).append((3, 0.95, label, f"(?<= ){notice}(?= )"))
    return by_keyword

"""Signature rules for licences and rights notices, over lower-cased words joined by one space.

``FAMILIES`` holds hand-written name patterns with a keyword that every match contains; the
suffix ``-full`` marks a second name of a licence. Short identifiers such as ``MPL-2.0`` are names
too. ``WORDINGS`` holds the ways in which texts refer to a licence, strongest first. Each pair of
name and wording is one rule. ``TITLES`` are names complete enough to mean a licence on their own.
``TEXTS`` are sentences that only one licence's own text or standard notice has. ``NOTICES`` are
complete phrases that name no licence.

Rules of names and titles don't match across the end of a sentence, where a line break stands
instead of the space. Those of texts and notices do.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# label: (keyword, name of the licence)
FAMILIES = {
    "apache": ("apache", r"apache"),
    "bsd": ("bsd", r"bsd"),
    "0bsd": ("bsd", r"(?:0bsd|bsd zero clause)"),
    "afl-3.0": ("academic", r"academic free(?: license)?(?: v?3 0)?"),
    "agpl-3.0": ("agpl", r"agpl(?: ?v?3(?: 0)?)?"),
    "agpl-3.0-full": ("affero", r"(?:gnu )?affero general public"),
    "apache-1.1": ("apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    "apache-2.0": ("apache", r"apache(?: software)?(?: license)?(?: version)? ?v?2(?: 0)?"),
    "artistic-2.0": ("artistic", r"artistic(?: license)?(?: 2 0)?"),
    "blueoak-1.0": ("blue oak", r"blue oak model"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|simplified bsd|freebsd)"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|new bsd|modified bsd)"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|original bsd)"),
    "bsl-1.0": ("boost", r"boost(?: software)?"),
    "busl-1.1": ("business source", r"business source(?: license)?(?: 1 1)?"),
    "cc-by": ("cc by", r"cc by(?: [1-4] 0)?"),
    "cc-by-full": ("creative", r"creative commons attribution(?: [1-4] 0)?(?: international)?"),
    "cc-by-nc": ("cc by nc", r"cc by nc(?: [1-4] 0)?"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd(?: [1-4] 0)?"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa(?: [1-4] 0)?"),
    "cc-by-nd": ("cc by nd", r"cc by nd(?: [1-4] 0)?"),
    "cc-by-nc-full": ("noncommercial", r"creative commons attribution noncommercial(?: [1-4] 0)?(?: international)?"),
    "cc-by-nc-nd-full": ("noderiv", r"creative commons attribution noncommercial noderiv(?:ative)?s(?: [1-4] 0)?(?: international)?"),
    "cc-by-nc-sa-full": ("sharealike", r"creative commons attribution noncommercial sharealike(?: [1-4] 0)?(?: international)?"),
    "cc-by-nd-full": ("noderiv", r"creative commons attribution noderiv(?:ative)?s(?: [1-4] 0)?(?: international)?"),
    "cc-by-sa": ("cc by sa", r"cc by sa(?: [1-4] 0)?"),
    "cc-by-sa-full": ("sharealike", r"creative commons attribution sharealike(?: [1-4] 0)?(?: international)?"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cddl-1.0": ("cddl", r"cddl(?: 1 [01])?"),
    "cddl-1.0-full": ("common development", r"common development and distribution"),
    "cecill-2.1": ("cecill", r"cecill(?: [abc])?(?: 2 [01])?"),
    "cpl-1.0": ("common public", r"common public(?: license)?(?: 1 0)?"),
    "ecl-2.0": ("educational", r"educational community"),
    "elastic-2.0": ("elastic", r"elastic(?: license)?(?: 2 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public(?: license)?(?: version| v)? ?1(?: 0)?"),
    "epl-2.0": ("eclipse", r"eclipse public(?: license)?(?: version| v)? ?2(?: 0)?"),
    "eupl-1.2": ("european union", r"european union public"),
    "fair": ("fair license", r"fair license"),
    "gfdl-1.3": ("free documentation", r"(?:gnu )?free documentation(?: license)?(?: 1 [123])?"),
    "gpl": ("gpl", r"(?:gnu )?gpl"),
    "gpl-2.0": ("gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    "gpl-3.0": ("gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    "gpl-2.0-full": ("general public", r"(?:gnu )?general public license(?: as published by the free software foundation)? (?:version|v) ?2"),
    "gpl-3.0-full": ("general public", r"(?:gnu )?general public license(?: as published by the free software foundation)? (?:version|v) ?3"),
    "isc": ("isc", r"isc"),
    "lgpl-2.1": ("lgpl", r"(?:gnu )?lgpl(?: ?v?2(?: 1)?)?"),
    "lgpl-3.0": ("lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    "lgpl-full": ("lesser", r"(?:gnu )?lesser general public"),
    "llama": ("llama", r"llama [23] community"),
    "lppl-1.3c": ("latex", r"latex project public"),
    "mit": ("mit", r"mit"),
    "mit-full": ("expat", r"expat"),
    "mit-0": ("mit no", r"mit no attribution"),
    "mpl-1.1": ("mozilla", r"mozilla public(?: license)?(?: version| v)? ?1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public(?: license)?(?: version| v)? ?2(?: 0)?"),
    "ms-pl": ("microsoft", r"microsoft public"),
    "ms-rl": ("microsoft", r"microsoft reciprocal"),
    "mulan-psl-2.0": ("mulan", r"mulan permissive software"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "odbl-1.0": ("database", r"open (?:data commons open )?database"),
    "odc-by-1.0": ("open data commons", r"open data commons attribution"),
    "ofl-1.1": ("font", r"(?:sil )?open font"),
    "openrail": ("openrail", r"(?:creativeml )?openrail(?: m)?"),
    "openssl": ("openssl", r"openssl"),
    "osl-3.0": ("open software", r"open software(?: license)?(?: 3 0)?"),
    "php-3.01": ("php", r"php(?: license)?(?: 3 0 ?1?)?"),
    "polyform": ("polyform", r"polyform (?:noncommercial|small business|perimeter|shield)"),
    "postgresql": ("postgresql", r"postgresql"),
    "psf-2.0": ("python", r"python software foundation"),
    "ruby": ("ruby", r"ruby"),
    "sspl-1.0": ("server side", r"server side public"),
    "unlicense": ("unlicense", r"unlicense"),
    "upl-1.0": ("universal permissive", r"universal permissive"),
    "vim": ("vim", r"vim"),
    "w3c": ("w3c", r"w3c(?: software(?: notice)?(?: and)?)?"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "x11": ("x11", r"x11"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "zpl-2.1": ("zope", r"zope public"),
}

# (priority, wording around the name)
WORDINGS = [
    (90, r"spdx license identifier {name}"),
    (70, r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (65, r"licen[sc]e(?: type| name| is)?(?: the)? {name}(?: licen[sc]e)?"),
    (60, r"{name} licen[sc]ed"),
    (55, r"{name}(?= (?:or|and) (?:the )?{choice}(?![^ \n]))"),
    (55, r"(?={name}){after_choice}{name}(?: licen[sc]e)?"),
    (50, r"(?:the )?{name} licen[sc]e"),
]

# Identifiers beside which "or" and "and" join another licence: "MIT OR Apache-2.0"
CHOICES = ["mit", "isc", "apache 2 0", "apache license 2 0", "bsd 2 clause", "bsd 3 clause", "0bsd", "mpl 2 0", "epl 2 0",
           "gpl 2 0", "gpl 2 0 only", "gpl 2 0 or later", "gpl 3 0", "gpl 3 0 only", "gpl 3 0 or later", "lgpl 2 1",
           "lgpl 3 0", "agpl 3 0", "bsl 1 0", "cc0 1 0", "unlicense", "zlib", "mit license"]

_OR_LATER = r"(?: only| or (?:any )?(?:later|newer)(?: version)?)?"

# (label, keyword, title)
TITLES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl-3.0", "afl", r"afl v?3 0"),
    ("agpl-3.0", "agpl", r"agpl ?v?3(?: 0)?" + _OR_LATER),
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e(?: version| v)? ?3(?: 0)?" + _OR_LATER),
    ("apache-2.0", "apache", r"apache v?2 0"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("blueoak-1.0", "blue oak", r"blue oak model licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cddl-1.0", "cddl", r"cddl(?: v?1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: v?2 [01])?"),
    ("epl-1.0", "epl", r"epl v?1 0"),
    ("epl-2.0", "epl", r"epl v?2 0"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "eupl", r"eupl(?: version| v)?(?: ?1 [012])?" + _OR_LATER),
    ("gfdl-1.3", "gfdl", r"(?:gnu )?gfdl(?: v?1 [123])?" + _OR_LATER),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version)? ?v?2(?: 0)?" + _OR_LATER),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version)? ?v?3(?: 0)?" + _OR_LATER),
    ("gpl-2.0", "general public", r"gnu general public licen[sc]e(?: version| v)? ?2(?: 0)?" + _OR_LATER),
    ("gpl-3.0", "general public", r"gnu general public licen[sc]e(?: version| v)? ?3(?: 0)?" + _OR_LATER),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2(?: [01])?" + _OR_LATER),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?" + _OR_LATER),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e(?: version| v)? ?2(?: 1)?" + _OR_LATER),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?" + _OR_LATER),
    ("mpl-1.1", "mpl", r"mpl v?1 1"),
    ("mpl-2.0", "mpl", r"mpl v?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("odbl-1.0", "odbl", r"odbl(?: v?1 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: v?1 1)"),
    ("ofl-1.1", "open font", r"sil open font licen[sc]e"),
    ("osl-3.0", "osl", r"osl v?3 0"),
    ("sspl-1.0", "sspl", r"sspl(?: v?1(?: 0)?)?"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("upl-1.0", "upl", r"upl v?1 0"),
    ("wtfpl", "wtfpl", r"wtfpl"),
]

_GPL = r"{} general public license (?:as published by the free software foundation (?:either )?version {}|version {} as published by the free software foundation)"

# (label, keyword, sentence); the first of two that match the same words wins
TEXTS = [
    ("0bsd", "with or without fee", r"for any purpose with or without fee is hereby granted the software is provided as is"),
    ("agpl-3.0", "affero", r"gnu affero general public license version 3 19 november 2007"),
    ("agpl-3.0", "affero", _GPL.format("affero", 3, 3)),
    ("apache-2.0", "january 2004", r"apache license version 2 0 january 2004"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"
     r"(?: [^ ]+){1,80}? may be used to endorse or promote products derived from this software"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "provided with the distribution", r"materials provided with the distribution this software is provided by"),
    ("bsl-1.0", "accompanying documentation", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1.0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("gpl-2.0", "june 1991", r"gnu general public license version 2 june 1991"),
    ("gpl-2.0", "free software foundation", _GPL.format("gnu", 2, 2)),
    ("gpl-3.0", "june 2007", r"gnu general public license version 3 29 june 2007"),
    ("gpl-3.0", "free software foundation", _GPL.format("gnu", 3, 3)),
    ("isc", "with or without fee", r"for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-2.1", "february 1999", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-2.1", "lesser", _GPL.format("lesser", "2 1", "2 1")),
    ("lgpl-3.0", "june 2007", r"gnu lesser general public license version 3 29 june 2007"),
    ("lgpl-3.0", "lesser", _GPL.format("lesser", 3, 3)),
    ("mit", "substantial portions", r"this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("mit-0", "is furnished to do so", r"to whom the software is furnished to do so the software is provided as is"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ncsa", "deal with the software", r"to deal with the software without restriction"),
    ("ofl-1.1", "font software", r"obtaining a copy of the font software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
    ("zlib", "held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
]

# label: (priority, keyword, phrase)
NOTICES = {
    "public-domain": (60, "public domain", r"(?:in|into|to) the public domain"),
    "copyright": (40, "copyright", r"copyright(?: c)? (?:19|20)[0-9][0-9]"),
    "no-warranty": (30, "warranty", r"without (?:any )?warranty(?: of any kind)?"),
    "as-is": (30, "as is", r"provided as is"),
    "redistribution": (35, "redistribution", r"redistribution and use in source and binary forms"),
    "permission-notice": (35, "permission", r"permission is hereby granted free of charge"),
    "proprietary": (45, "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
}

# The phrases that count as base places, whatever else covers them.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern
    in_sentence: bool = False


def whole_words(pattern: str) -> re.Pattern:
    """The pattern between spaces, line breaks or the ends of the text."""
    return re.compile(rf"(?<![^ \n]){pattern}(?![^ \n])".encode())


def signature_rules() -> list[Rule]:
    """All rules, the strongest first; equal priorities keep the order of the tables."""
    names = [(label.removesuffix("-full"), keyword, name) for label, (keyword, name) in FAMILIES.items()]
    short = {label: re.sub("[-.]", " ", label) for label, _, _ in names if "-" in label}
    names += [(label, words, words) for label, words in short.items()]
    after = "|".join(rf"(?<=(?<![^ \n]){choice} {word} )" for choice in CHOICES for word in ("or", "and"))
    beside = {"choice": f"(?:{'|'.join(CHOICES)})", "after_choice": f"(?:{after})"}
    rules = [Rule(label, priority, keyword.encode(), whole_words(wording.format(name=name, **beside)), True)
             for label, keyword, name in names for priority, wording in WORDINGS]
    rules += [Rule(label, 62, keyword.encode(), whole_words(title), True) for label, keyword, title in TITLES]
    rules += [Rule(label, 80, keyword.encode(), whole_words(sentence)) for label, keyword, sentence in TEXTS]
    rules += [Rule(label, priority, keyword.encode(), whole_words(phrase))
              for label, (priority, keyword, phrase) in NOTICES.items()]
    return sorted(rules, key=lambda rule: -rule.priority)

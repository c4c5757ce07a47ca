"""Detection rules for licenses and other terms of use.

Patterns match whole words in normalized text: lowercase words joined by single spaces. For example, "CC BY-NC 4.0"
becomes ``cc by nc 4 0``, and a URL becomes ``opensource org licenses mit``. Every match of a pattern contains one of
the rule's keywords as a whole word, so the scan can skip rules whose keywords are absent.
"""

from typing import NamedTuple

# Priority of each type of evidence, from 0 (weakest) to 100 (strongest).
MENTION = 40
NAME = 70
ADDRESS = 80
WORDING = 90
TAG = 100

# Regex fragments substituted for the placeholders in patterns.
PLACEHOLDERS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |v |v)?",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?",
    "<spdx>": "spdx licen[cs]e identifier",
    "<osi>": "opensource org licenses?",
    "<cc>": "creativecommons org licenses",
    "<attribution>": "(?:creative commons |cc )attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<release>": "(?: [1-4] [05])?",
}


class LicenseRule(NamedTuple):
    """A detection rule with a license label, priority, space-separated trigger keywords and pattern."""

    label: str
    priority: int
    keywords: str
    pattern: str

    @property
    def regex(self) -> str:
        """The pattern with its placeholders expanded."""
        regex = self.pattern
        for placeholder, replacement in PLACEHOLDERS.items():
            regex = regex.replace(placeholder, replacement)
        return regex


# The published names, URLs and distinctive wording of each license, as (priority, keywords, pattern).
SIGNATURES = {
    "mit": [
        (TAG, "spdx", "<spdx> mit"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a copy",
        ),
        (
            WORDING,
            "substantial",
            "this permission notice shall be included in all copies or substantial portions",
        ),
        (ADDRESS, "mit", "(?:<osi> mit|mit license org)"),
        (NAME, "mit", "mit (?:x11 |style )?<license>d?"),
        (NAME, "mit", "<under>mit"),
        (NAME, "expat", "expat <license>"),
        (MENTION, "mit", "<license> mit"),
    ],
    "mit-0": [
        (TAG, "spdx", "<spdx> mit 0"),
        (NAME, "mit", "(?:<under>)?mit (?:no attribution|0 <license>)"),
    ],
    "apache": [
        (TAG, "spdx", "<spdx> apache [12] [01]"),
        (
            WORDING,
            "asf",
            "licensed to the apache software foundation asf under one or more contributor",
        ),
        (
            WORDING,
            "apache",
            "includes software developed (?:at|by) the apache software foundation",
        ),
        (
            ADDRESS,
            "apache",
            "(?:apache org licenses(?: license [12] [01])?|<osi> apache)",
        ),
        (NAME, "apache", "apache (?:software )?<license>(?: <v>[12](?: [01])?)?"),
        (NAME, "apache", "apache <v>[12](?: [01])? <license>d?"),
        (NAME, "apache", "<under>apache(?: <v>2(?: 0)?)?"),
        (MENTION, "asl", "asl <v>2 0"),
    ],
    "gpl": [
        (TAG, "spdx", "<spdx> gpl [123] 0(?: only| or later)?"),
        (
            WORDING,
            "redistribute",
            "you can redistribute it and or modify it under the terms of the gnu general public",
        ),
        (
            WORDING,
            "gnu",
            "you should have received a copy of the gnu general public <license>",
        ),
        (
            ADDRESS,
            "gpl",
            "(?:gnu org (?:licenses|copyleft)(?: old licenses)?|<osi>) gpl",
        ),
        (NAME, "general", "(?:gnu )?general public <license>"),
        (
            NAME,
            "gpl",
            "(?:gnu gpl|<under>(?:gnu )?gpl|gpl <v>[123](?: 0)?|gpl <license>d?)",
        ),
        (MENTION, "gplv2 gplv3 gpl2 gpl3", "gplv?[23]"),
    ],
    "lgpl": [
        (TAG, "spdx", "<spdx> lgpl [23] [01](?: only| or later)?"),
        (ADDRESS, "lgpl", "(?:gnu org licenses(?: old licenses)?|<osi>) lgpl"),
        (
            NAME,
            "lesser library",
            "(?:gnu )?(?:lesser|library) (?:general public <license>|gpl(?: <v>[23])?)",
        ),
        (
            NAME,
            "lgpl",
            "(?:gnu lgpl|<under>lgpl|lgpl <v>[23](?: [01])?|lgpl <license>d?)",
        ),
        (MENTION, "lgplv2 lgplv3", "lgplv[23]"),
    ],
    "agpl": [
        (TAG, "spdx", "<spdx> agpl [13] 0(?: only| or later)?"),
        (
            WORDING,
            "remotely",
            "offer all users interacting with it remotely through a computer network",
        ),
        (ADDRESS, "agpl", "(?:gnu org licenses|<osi>) agpl"),
        (NAME, "affero", "(?:gnu )?affero (?:general public <license>|gpl(?: <v>3)?)"),
        (NAME, "agpl", "(?:gnu agpl|<under>agpl|agpl <v>3(?: 0)?|agpl <license>d?)"),
        (MENTION, "agplv3", "agplv3"),
    ],
    "gpl-exception": [
        (
            TAG,
            "classpath",
            "<spdx> gpl 2 0 (?:only |or later )?with classpath exception",
        ),
        (NAME, "classpath", "(?:with|subject to) (?:the )?classpath exception"),
        (NAME, "gcc", "gcc runtime library exception"),
    ],
    "gfdl": [
        (TAG, "spdx", "<spdx> gfdl 1 [123]"),
        (
            WORDING,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (ADDRESS, "fdl", "gnu org (?:licenses|copyleft) fdl"),
        (NAME, "documentation", "(?:gnu )?free documentation <license>"),
        (MENTION, "gfdl", "gfdl"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (
            WORDING,
            "redistributions",
            "redistributions of source code must retain the (?:above )?copyright notice",
        ),
        (NAME, "bsd", "bsd (?:style |like )?<license>d?"),
        (MENTION, "bsd", "<under>bsd"),
    ],
    "bsd-2-clause": [
        (TAG, "spdx", "<spdx> bsd 2 clause"),
        (
            NAME,
            "bsd",
            "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: <license>)?",
        ),
        (NAME, "freebsd", "freebsd <license>"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", "<spdx> bsd 3 clause"),
        (
            WORDING,
            "endorse",
            "be used to endorse or promote products derived from this software without specific",
        ),
        (
            NAME,
            "bsd",
            "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?",
        ),
        (NAME, "bsd", "(?:new|revised|modified) bsd <license>"),
    ],
    "bsd-4-clause": [
        (TAG, "spdx", "<spdx> bsd 4 clause"),
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this software",
        ),
        (
            NAME,
            "bsd",
            "(?:bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd <license>)",
        ),
    ],
    "0bsd": [
        (NAME, "bsd", "(?:bsd zero clause|zero clause bsd)(?: <license>)?"),
        (MENTION, "0bsd", "0bsd"),
    ],
    "isc": [
        (TAG, "spdx", "<spdx> isc"),
        (
            WORDING,
            "fee",
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
        (NAME, "isc", "(?:isc <license>d?|<under>isc|<osi> isc)"),
    ],
    "mpl": [
        (TAG, "spdx", "<spdx> mpl [12] [01]"),
        (WORDING, "mpl", "if a copy of the mpl was not distributed with this file"),
        (ADDRESS, "mozilla", "mozilla org (?:en us )?mpl"),
        (NAME, "mozilla", "mozilla public <license>"),
        (MENTION, "mpl", "mpl <v>[12] [01]"),
    ],
    "epl": [
        (TAG, "spdx", "<spdx> epl [12] 0"),
        (ADDRESS, "eclipse", "eclipse org legal epl"),
        (NAME, "eclipse", "eclipse public <license>"),
        (MENTION, "epl", "epl <v>[12] 0"),
    ],
    "edl": [(NAME, "eclipse", "eclipse distribution <license>")],
    "cddl": [
        (TAG, "spdx", "<spdx> cddl 1 [01]"),
        (NAME, "development", "common development and distribution <license>"),
        (MENTION, "cddl", "(?:cddl (?:header start|<v>1 [01]|<license>)|<under>cddl)"),
    ],
    "cpl": [
        (TAG, "spdx", "<spdx> cpl 1 0"),
        (NAME, "common", "common public <license>"),
    ],
    "cpal": [(NAME, "attribution", "common public attribution <license>")],
    "eupl": [
        (TAG, "spdx", "<spdx> eupl 1 [012]"),
        (NAME, "european", "european union public <license>"),
        (MENTION, "eupl", "eupl"),
    ],
    "artistic": [
        (TAG, "spdx", "<spdx> artistic [12] 0"),
        (
            WORDING,
            "perl",
            "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
        ),
        (NAME, "artistic", "artistic <license> <v>[12] 0"),
    ],
    "zlib": [
        (TAG, "spdx", "<spdx> zlib"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", "zlib (?:libpng )?<license>"),
    ],
    "boost": [
        (TAG, "spdx", "<spdx> bsl 1 0"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person or organization",
        ),
        (ADDRESS, "boost", "boost org license 1 0"),
        (NAME, "boost", "boost software <license>"),
    ],
    "unlicense": [
        (TAG, "spdx", "<spdx> unlicense"),
        (
            WORDING,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", "(?:the unlicense|unlicense org)"),
    ],
    "wtfpl": [
        (NAME, "want", "do what the [a-z ]{1,8} you want to public <license>"),
        (MENTION, "wtfpl", "wtfpl"),
    ],
    "psf": [
        (TAG, "spdx", "<spdx> (?:psf|python) 2 0"),
        (NAME, "python", "python software foundation <license>"),
        (NAME, "psf", "psf <license>(?: agreement)?"),
    ],
    "php": [
        (ADDRESS, "php", "php net license"),
        (NAME, "php", "php <license> <v>[23] 0[12]?"),
    ],
    "ruby": [(NAME, "ruby", "(?:ruby (?:s )?<license>|under the same terms as ruby)")],
    "postgresql": [(NAME, "postgresql", "(?:postgresql <license>|<spdx> postgresql)")],
    "openssl": [
        (
            WORDING,
            "openssl",
            "developed by the openssl project for use in the openssl toolkit",
        ),
        (NAME, "openssl ssleay", "(?:openssl|ssleay) <license>"),
    ],
    "openldap": [(NAME, "openldap", "openldap public <license>")],
    "ncsa": [(NAME, "ncsa", "(?:university of illinois )?ncsa open source <license>")],
    "x11": [
        (WORDING, "consortium", "the name of the x consortium shall not be used"),
        (NAME, "x11", "x11 <license>"),
    ],
    "hpnd": [(NAME, "historical", "historical permission notice and disclaimer")],
    "afl": [
        (NAME, "academic", "academic free <license>"),
        (MENTION, "afl", "afl <v>[123] [012] <license>"),
    ],
    "osl": [
        (NAME, "software", "open software <license>"),
        (MENTION, "osl", "osl <v>[123] [01]"),
    ],
    "ecl": [(NAME, "educational", "educational community <license>")],
    "ms-pl": [
        (NAME, "microsoft", "microsoft public <license>"),
        (MENTION, "pl", "(?:<under>|<spdx> )ms pl"),
    ],
    "ms-rl": [
        (NAME, "reciprocal", "microsoft reciprocal <license>"),
        (MENTION, "rl", "(?:<under>|<spdx> )ms rl"),
    ],
    "upl": [
        (NAME, "permissive", "universal permissive <license>"),
        (MENTION, "upl", "upl <v>1 0"),
    ],
    "apsl": [
        (NAME, "apple", "apple public source <license>"),
        (MENTION, "apsl", "apsl <v>[12] [012]"),
    ],
    "ipl": [(NAME, "ibm", "ibm public <license>")],
    "npl": [(NAME, "netscape", "netscape public <license>")],
    "zpl": [(NAME, "zope", "zope public <license>"), (MENTION, "zpl", "zpl <v>2 [01]")],
    "lppl": [
        (NAME, "latex", "latex project public <license>"),
        (MENTION, "lppl", "lppl"),
    ],
    "cecill": [
        (NAME, "cecill", "(?:cecill(?: [bc])? <license>|<license> cecill|cecill info)")
    ],
    "mulan": [
        (NAME, "mulan", "mulan (?:permissive software <license>|psl)"),
        (MENTION, "mulanpsl", "mulanpsl"),
    ],
    "blue-oak": [
        (NAME, "oak", "blue oak model <license>"),
        (ADDRESS, "blueoakcouncil", "blueoakcouncil org license"),
    ],
    "sleepycat": [(NAME, "sleepycat", "sleepycat (?:public )?<license>")],
    "vim": [(NAME, "vim", "(?:vim <license>|under the same terms as vim itself)")],
    "nasa": [(NAME, "nasa", "nasa open source agreement")],
    "w3c": [
        (
            NAME,
            "w3c",
            "w3c (?:software (?:and document )?(?:notice and )?|document )<license>",
        )
    ],
    "unicode": [
        (NAME, "unicode", "unicode (?:inc )?<license>"),
        (ADDRESS, "unicode", "unicode org copyright html"),
    ],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    "beerware": [
        (WORDING, "beer", "you can buy me a beer in return"),
        (NAME, "beerware ware", "beer ?ware <license>"),
    ],
    "ofl": [
        (TAG, "spdx", "<spdx> ofl 1 [01]"),
        (ADDRESS, "sil", "scripts sil org ofl"),
        (NAME, "font", "(?:sil )?open font <license>"),
    ],
    "cc-by": [
        (TAG, "spdx", "<spdx> cc by [1-4] [05]"),
        (ADDRESS, "creativecommons", "<cc> by<release>"),
        (NAME, "attribution", "<attribution><release>"),
        (NAME, "cc", "cc by<release>"),
        (NAME, "namensnennung", "creative commons namensnennung"),
    ],
    "cc-by-sa": [
        (TAG, "spdx", "<spdx> cc by sa<release>"),
        (ADDRESS, "creativecommons", "<cc> by sa<release>"),
        (NAME, "attribution", "(?:<attribution>|attribution) <sa><release>"),
        (NAME, "cc", "cc by sa<release>"),
        (
            NAME,
            "weitergabe",
            "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            NAME,
            "partage",
            "(?:<attribution>|attribution) partage dans les mêmes conditions",
        ),
        (NAME, "atribución", "atribución compartir ?igual"),
    ],
    "cc-by-nd": [
        (TAG, "spdx", "<spdx> cc by nd<release>"),
        (ADDRESS, "creativecommons", "<cc> by nd<release>"),
        (NAME, "attribution", "(?:<attribution>|attribution) <nd><release>"),
        (NAME, "cc", "cc by nd<release>"),
    ],
    "cc-by-nc": [
        (TAG, "spdx", "<spdx> cc by nc<release>"),
        (ADDRESS, "creativecommons", "<cc> by nc<release>"),
        (NAME, "attribution", "(?:<attribution>|attribution) <nc><release>"),
        (NAME, "cc", "cc by nc<release>"),
        (NAME, "kommerziell", "(?:creative commons )?namensnennung nicht kommerziell"),
        (
            NAME,
            "commerciale",
            "(?:<attribution>|attribution) pas d utilisation commerciale",
        ),
        (NAME, "atribución", "atribución no ?comercial"),
    ],
    "cc-by-nc-sa": [
        (TAG, "spdx", "<spdx> cc by nc sa<release>"),
        (ADDRESS, "creativecommons", "<cc> by nc sa<release>"),
        (NAME, "attribution", "(?:<attribution>|attribution) <nc> <sa><release>"),
        (NAME, "cc", "cc by nc sa<release>"),
    ],
    "cc-by-nc-nd": [
        (TAG, "spdx", "<spdx> cc by nc nd<release>"),
        (ADDRESS, "creativecommons", "<cc> by nc nd<release>"),
        (NAME, "attribution", "(?:<attribution>|attribution) <nc> <nd><release>"),
        (NAME, "cc", "cc by nc nd<release>"),
    ],
    "cc0": [
        (TAG, "spdx", "<spdx> cc0 1 0"),
        (
            WORDING,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (ADDRESS, "publicdomain", "creativecommons org publicdomain zero"),
        (NAME, "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
        (NAME, "zero", "(?:creative commons|cc) zero"),
    ],
    "creative-commons": [
        (
            MENTION,
            "commons",
            "(?:creative commons <license>|(?:licence|licencia) creative commons)",
        )
    ],
    "public-domain": [
        (WORDING, "disclaims", "the author disclaims copyright to this source code"),
        (ADDRESS, "publicdomain", "creativecommons org publicdomain mark"),
        (
            NAME,
            "domain",
            "(?:released|placed|dedicated|donated) (?:in|into|to) the public domain",
        ),
        (
            NAME,
            "domain",
            "this (?:work|file|code|text|image|software) is in the public domain",
        ),
        (NAME, "domain", "public domain (?:mark|dedication)"),
        (
            NAME,
            "government",
            "is a work of the (?:united states|u s) (?:federal )?government",
        ),
    ],
    "odbl": [(NAME, "database", "open database <license>"), (MENTION, "odbl", "odbl")],
    "odc-by": [
        (NAME, "commons", "open data commons attribution <license>"),
        (MENTION, "odc", "odc by"),
    ],
    "pddl": [
        (NAME, "dedication", "public domain dedication (?:and )?<license>"),
        (MENTION, "pddl", "pddl <v>1 0"),
    ],
    "cdla": [
        (NAME, "community", "community data <license> agreement"),
        (MENTION, "cdla", "cdla (?:permissive|sharing)"),
    ],
    "ogl": [
        (NAME, "government", "open government <license>"),
        (MENTION, "ogl", "ogl (?:uk |canada )?<v>[123] 0"),
    ],
    "etalab": [(NAME, "ouverte etalab", "(?:licence ouverte|etalab 2 0)")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "free-art": [(NAME, "art", "(?:free art <license>|licence art libre)")],
    "open-publication": [(NAME, "publication", "open publication <license>")],
    "open-game": [(NAME, "game", "open game <license>")],
    "gutenberg": [(NAME, "gutenberg", "project gutenberg (?:tm )?<license>")],
    "busl": [
        (TAG, "spdx", "<spdx> busl 1 1"),
        (NAME, "business", "business source <license>"),
    ],
    "sspl": [
        (NAME, "server", "server side public <license>"),
        (MENTION, "sspl", "sspl"),
    ],
    "elastic": [(NAME, "elastic", "elastic <license>"), (MENTION, "elv2", "elv2")],
    "fsl": [(NAME, "functional", "functional source <license>")],
    "commons-clause": [(NAME, "clause", "commons clause(?: <license> condition)?")],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (?:<nc>|shield|strict|perimeter|small business|free trial)",
        )
    ],
    "hippocratic": [(NAME, "hippocratic", "hippocratic <license>")],
    "rail": [
        (NAME, "responsible", "responsible ai <license>"),
        (MENTION, "openrail", "openrail"),
    ],
    "non-commercial": [
        (
            NAME,
            "commercial noncommercial",
            "for (?:personal (?:and |or )?)?<nc> (?:use|purposes) only",
        ),
        (
            NAME,
            "commercial",
            "(?:not for commercial use|commercial use is (?:strictly )?(?:prohibited|not permitted))",
        ),
        (
            MENTION,
            "research academic",
            "for (?:research|academic) (?:use|purposes) only",
        ),
    ],
    "no-ai-training": [
        (WORDING, "mining", "including (?:those|rights) for text and data mining"),
        (
            NAME,
            "train training",
            "(?:may|must|shall) not be used (?:to train|for training) (?:ai|machine learning)",
        ),
        (MENTION, "noai noimageai", "no(?:image)?ai"),
    ],
    "all-rights-reserved": [
        (NAME, "reserved", "all rights reserved"),
        (NAME, "vorbehalten", "alle rechte vorbehalten"),
        (NAME, "droits", "tous droits r[éÉe]serv[éÉe]s"),
        (
            NAME,
            "derechos",
            "(?:todos los derechos reservados|reservados todos los derechos)",
        ),
        (NAME, "direitos", "todos os direitos reservados"),
        (NAME, "diritti", "tutti i diritti (?:sono )?riservati"),
        (NAME, "voorbehouden", "alle rechten voorbehouden"),
    ],
    "proprietary": [
        (
            WORDING,
            "reproduced",
            "no part of this (?:publication|book|document|work) may be reproduced",
        ),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            WORDING,
            "copying",
            "unauthori[sz]ed copying of this (?:file|software) via any medium",
        ),
        (
            NAME,
            "confidential",
            "(?:proprietary and confidential|confidential and proprietary)",
        ),
        (NAME, "agreement", "end user <license> agreement"),
        (
            MENTION,
            "written",
            "without (?:the )?(?:prior|express) written (?:permission|consent)",
        ),
    ],
}

RULES = [
    LicenseRule(label, *signature)
    for label, signatures in SIGNATURES.items()
    for signature in signatures
]

"""Finding licences named in texts, by ordered signature rules.

A rule is a pattern over the words of a text, with a keyword, a priority and a
score. Only texts that hint at a licence are looked at, and there only the
rules whose keyword occurs. Of overlapping detections, one that lies within
another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import bind, text_or_empty
from quotewise.llm.spans import find_spans

#: Phrases that stand for a licence whatever surrounds them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, keyword, and a pattern for the licence's name in lower-case words.
#: A dot in a version is no word, so "2.0" reads "2 0".
LICENSES = (
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation licen[cs]e(?: version| v)?(?: 1 3)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e(?: version| v)? ?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mit", "mit", r"(?:mit|expat) licen[cs]e"),
    ("mit-0", "no attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("0bsd", "bsd", r"(?:bsd zero clause|zero clause bsd) licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd) licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd) licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("cpl-1.0", "common public", r"common public licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: version| v)?(?: 1 2)?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software licen[cs]e)?(?: agreement)?(?: v?2 1)?"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "what the", r"do what the f\S* you want to public licen[cs]e"),
    ("beerware", "beer", r"beer ?ware licen[cs]e"),
    ("psf-2.0", "python software", r"python software foundation licen[cs]e(?: version 2)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e(?: version| v)?(?: 1 1)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("php-3.01", "php", r"php licen[cs]e(?: version| v)?(?: 3 01)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("zpl-2.1", "zope", r"zope public licen[cs]e(?: version| v)?(?: 2 1)?"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source licen[cs]e"),
    ("afl-3.0", "academic free", r"academic free licen[cs]e(?: version| v)?(?: 3 0)?"),
    ("osl-3.0", "open software", r"open software licen[cs]e(?: version| v)?(?: 3 0)?"),
    ("qpl-1.0", "q public", r"q public licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("sleepycat", "sleepycat", r"sleepycat licen[cs]e"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer licen[cs]e"),
    ("curl", "curl", r"curl licen[cs]e"),
    ("odbl-1.0", "open database", r"open database licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("pddl-1.0", "public domain dedication", r"(?:open data commons )?public domain dedication and licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-3.0", "by 3 0", r"(?:cc by|creative commons attribution) 3 0"),
    ("cc-by-4.0", "by 4 0", r"(?:cc by|creative commons attribution) 4 0"),
    ("cc-by-sa-3.0", "sa 3 0", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "sa 4 0", r"cc by sa 4 0"),
    ("cc-by-nd-4.0", "by nd", r"cc by nd(?: 4 0)?"),
    ("cc-by-nc-4.0", "by nc", r"cc by nc(?: 4 0)?"),
    ("cc-by-nc-sa-4.0", "nc sa", r"cc by nc sa(?: 4 0)?"),
    ("cc-by-nc-nd-4.0", "nc nd", r"cc by nc nd(?: 4 0)?"),
    ("busl-1.1", "business source", r"business source licen[cs]e(?: version| v)?(?: 1 1)?"),
    ("sspl-1.0", "server side public", r"server side public licen[cs]e(?: version| v)?(?: 1)?"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e(?: version| v)?(?: 2 0)?"),
)

#: The same for names without a version.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("bsd", "berkeley", r"berkeley software distribution licen[cs]e"),
    ("cc", "creative commons", r"creative commons (?:public )?licen[cs]e"),
)

#: Creative Commons licences by the words of their full names.
CC_KINDS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution share ?alike",
    "cc-by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "cc-by-nc": "attribution non ?commercial",
    "cc-by-nc-sa": "attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: The same for short names and web addresses, which need no "licence" beside them.
SHORT_NAMES = (
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "licenses agpl", r"gnu org licenses agpl(?: 3 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?v?1(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "licenses", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "licenses", r"gnu org licenses gpl 3 0"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl ?v?2(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("gfdl-1.3", "gfdl", r"(?:gnu )?gfdl(?: ?v?1 3)?"),
    ("apache-2.0", "apache", r"apache ?v?2(?: 0)?"),
    ("apache-2.0", "licenses license 2 0", r"apache org licenses license 2 0"),
    ("apache-2.0", "asl", r"asl ?v?2(?: 0)?"),
    ("mit", "mit", r"(?:licen[cs]ed?|released|distributed|available)(?: under)?(?: the)?(?: terms of)?(?: the)? mit"),
    ("mit", "licenses mit", r"opensource org licenses mit(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd)"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"(?:bsd(?: style)? licen[cs]ed?|licen[cs]ed under (?:the )?bsd)"),
    ("isc", "isc", r"(?:licen[cs]ed under (?:the )?isc|opensource org licenses isc)"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("mpl-2.0", "mpl", r"(?:mpl ?v?2(?: 0)?|mozilla org mpl 2 0)"),
    # A bare "EPL 2-0" is a football result.
    ("epl-1.0", "epl", r"(?:epl ?v1(?: 0)?|licen[cs]ed? (?:under )?(?:the )?epl 1 0|epl 1 0 licen[cs]ed?)"),
    ("epl-2.0", "epl", r"(?:epl ?v2(?: 0)?|licen[cs]ed? (?:under )?(?:the )?epl 2 0|epl 2 0 licen[cs]ed?)"),
    ("cddl-1.0", "cddl", r"cddl(?: ?v?1 0)?"),
    ("eupl-1.2", "eupl", r"eupl(?: ?v?1 2)?"),
    ("bsl-1.0", "boost", r"boost org license 1 0(?: txt)?"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("sspl-1.0", "sspl", r"sspl(?: ?v?1(?: 0)?)?"),
    ("busl-1.1", "busl", r"busl(?: 1 1)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
    ("cc0-1.0", "publicdomain zero", r"creativecommons org publicdomain zero 1 0"),
    *(
        (f"cc-{kind}-{version}", f"licenses {words}", f"creativecommons org licenses {words} {version.replace('.', ' ')}")
        for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for words in (kind.replace("-", " "),)
        for version in CC_VERSIONS
    ),
)

#: The same for sentences that stand in the text of one licence or family only.
SENTENCES = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of .{1,200}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("isc", "to use copy", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0 the license you may not use this file"),
    ("gpl", "free software", r"free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "free software", r"redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e"),
    ("agpl", "free software", r"redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what", r"you just do what the f\S* you want to"),
    ("beerware", "buy me a beer", r"you can buy me a beer in return"),
    ("postgresql", "without a written", r"without fee and without a written agreement is hereby granted"),
    ("ofl-1.1", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("cc0-1.0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
)

#: How a licence is referred to: a prefix pattern before the name, priority and score.
#: The first form takes the licence's identifier in place of its name.
FORMS = (
    (r"spdx licen[cs]e identifier ", 3, 1.0),
    (r"(?:licensed|released|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the )?", 2, 0.95),
    (r"(?:subject to|see|accept|governed by) (?:the )?(?:terms of )?(?:the )?", 2, 0.9),
    (r"", 1, 0.8),
)
PHRASE_SCORE = 0.7
#: What may not follow a name with a version: the rest of a longer version, as in "2.4".
LONGER_VERSION = r"(?! [0-9]{1,2}(?![^ ]))"
SHORT_NAME_SCORE, SENTENCE_SCORE = 0.75, 0.9

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[0-9A-Za-z\P{ASCII}]++"
#: Every phrase and rule needs one of these, ``CC_BY`` or ``SHORT_HINT`` in the lower-case text.
HINTS = (
    *("licen", "cc0", "cecill", "attribution", "apache", "publicdomain", "released", "distributed", "available"),
    *("hereby", "redistribut", "advertising", "endorse", "permission", "misrepresented", "unencumbered"),
    *("you just do", "beer", "waived"),
)
#: Short names count as whole words only, with or without a version: their letters are in many words.
SHORT_HINT = r"(?<![0-9a-z])(?:[al]?gpl|gfdl|asl|0?bsd|mpl|epl|cddl|eupl|wtfpl|sspl|busl|ofl)(?![a-uw-z])"
CC_BY = rf"cc{NOT_WORD}by"
RULE = "struct<keyword:string,pattern:string,priority:int,score:double,label:string>"


def _creative_commons() -> list[tuple[str, str, str]]:
    """Label, keyword and pattern of each Creative Commons licence's full name, with and without a version."""
    found = []
    for kind, words in CC_KINDS.items():
        name = f"(?:creative commons|cc) {words}"
        found.append((kind, "attribution", f"{name} licen[cs]e"))
        for version in CC_VERSIONS:
            place = "(?: (?:international|unported|generic))?(?: public)?(?: licen[cs]e)?"
            number = version.replace(".", " ")
            found.append((f"{kind}-{version}", f" {number}", f"{name}(?: licen[cs]e)?(?: version| v)? ?{number}{place}"))
    return found


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """Keyword, pattern, priority, score and label: one rule for each licence and form, short name and sentence."""
    rules = []

    def add(keyword: str, body: str, priority: int, score: float, label: str) -> None:
        end = LONGER_VERSION if label[-1].isdigit() else ""
        rules.append((keyword, f"(?<![^ ])(?:{body})(?![^ ]){end}", priority, score, label))

    full_names = (*LICENSES, *FAMILIES, *_creative_commons())
    for prefix, priority, score in FORMS:
        for label, keyword, name in LICENSES if priority == 3 else full_names:
            by_id = priority == 3
            body = label.replace(".", " ").replace("-", " ") if by_id else name
            add("spdx" if by_id else keyword, prefix + body, priority, score, label)
    for known, score in ((SHORT_NAMES, SHORT_NAME_SCORE), (SENTENCES, SENTENCE_SCORE)):
        for label, keyword, name in known:
            add(keyword, name, 1, score, label)
    return rules


def _hints_at_license(text: Column) -> Column:
    def any_of(lower: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.contains(lower, F.lit(h)) for h in HINTS]) | lower.rlike(f"{CC_BY}|{SHORT_HINT}")

    return bind(F.lower(text), any_of)


def _detections(line: Column, rules: list[tuple]) -> Column:
    """Every place in ``line`` (words joined by one space) where a rule matches."""
    table = F.array(*[F.struct(*map(F.lit, r)).cast(RULE) for r in rules])
    tried = F.filter(table, lambda r: F.contains(line, r["keyword"]) & F.rlike(line, r["pattern"]))
    return F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                find_spans(line, r["pattern"]),
                lambda s: F.struct(
                    s["start"].alias("start"),
                    (-s["end"]).alias("end"),  # longest first in sorting order
                    (-r["priority"]).alias("priority"),
                    r["score"].alias("score"),
                    r["label"].alias("label"),
                ),
            ),
        )
    )


def _without_contained(found: Column, levels: int) -> Column:
    """``found`` without the detections that lie in one of the same or a higher priority."""
    kept_type = "array<struct<start:int,end:int,priority:int,score:double,label:string>>"

    def step(seen: Column, x: Column) -> Column:
        level, end = -x["priority"], -x["end"]
        covered = F.exists(F.slice(seen["ends"], level, levels), lambda e: e >= end)
        ends = F.transform(seen["ends"], lambda e, i: F.when(i + 1 == level, F.greatest(e, end)).otherwise(e))
        kept = F.when(covered, seen["kept"]).otherwise(F.concat(seen["kept"], F.array(x)))
        return F.struct(ends.alias("ends"), kept.cast(kept_type).alias("kept"))

    # In this order whatever contains a detection comes before it.
    begin = F.struct(F.array(*[F.lit(-1)] * levels).alias("ends"), F.array().cast(kept_type).alias("kept"))
    return F.aggregate(F.sort_array(found), begin, step, lambda seen: seen["kept"])


def _phrase_places(words: Column) -> Column:
    """Index of the first word and label of every phrase of ``PHRASES`` in ``words``."""

    def places(phrase: str, label: str) -> Column:
        first, *rest = phrase.split(" ")

        def here(w: Column, i: Column) -> Column:
            return reduce(
                lambda yes, part: yes & (F.get(words, i + part[0]) == part[1]), enumerate(rest, 1), w == first
            )

        marked = F.transform(
            words, lambda w, i: F.when(here(w, i), F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))
        )
        return F.filter(marked, lambda x: x.isNotNull())

    return F.concat(*[places(*x) for x in PHRASES.items()])


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases``, ``detections``, ``license_labels`` and ``license_score``.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, A to Z in lower case. ``phrases`` holds the first word (from 0)
    and label of each fixed phrase; ``detections`` the label, score, and start
    and end word (exclusive) of each rule match left after suppression.
    ``license_score`` is the best score of either, 0 without any. Null and
    empty texts name no licence; an empty table gives an empty result;
    repeated rows get the same labels.
    """
    text = text_or_empty()
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, NOT_WORD), "")
    rules = signature_rules()

    def scan(w: Column) -> Column:
        def word_at(line: Column, place: Column) -> Column:
            before = F.substring(line, F.lit(1), place)
            return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("long")

        def in_words(line: Column) -> Column:
            kept = _without_contained(_detections(line, rules), len(FORMS) - 1)
            return F.transform(
                kept,
                lambda x: F.struct(
                    word_at(line, x["start"]).alias("start"),
                    (word_at(line, -x["end"]) + 1).alias("end"),
                    x["label"].alias("label"),
                    x["score"].alias("score"),
                ),
            )

        return F.struct(
            _phrase_places(w).alias("phrases"),
            bind(F.array_join(w, " "), in_words).alias("detections"),
        )

    found = F.col("_found")
    phrases = F.coalesce(found["phrases"], F.array().cast("array<struct<word:bigint,label:string>>"))
    detections = F.coalesce(
        found["detections"], F.array().cast("array<struct<start:bigint,end:bigint,label:string,score:double>>")
    )
    names = ("n_words", "phrases", "detections", "license_labels", "license_score")
    labels = F.array_distinct(F.concat(F.col("phrases")["label"], F.col("detections")["label"]))
    scores = F.concat(F.transform("phrases", lambda p: F.lit(PHRASE_SCORE)), F.col("detections")["score"])
    return (
        docs.drop("_found", *names)
        .withColumn("_found", F.when(_hints_at_license(text), bind(words, scan)))
        .withColumn("n_words", F.regexp_count(text, F.lit(WORD)).cast("long"))
        .withColumn("phrases", phrases)
        .withColumn("detections", detections)
        .drop("_found")
        .withColumn("license_labels", F.sort_array(labels))
        .withColumn("license_score", F.coalesce(F.array_max(scores), F.lit(0.0)))
    )

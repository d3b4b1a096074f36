"""Finding license notices in texts with ordered signature rules, in plain DataFrame functions.

A text is first reduced to its words in lower case, one space apart, and only if it has a keyword at all. Each rule is a
regular expression with a keyword of its own, which is looked for before the expression runs. Rules have priorities: a
sentence of a license text says more than the bare name of a license. What one rule has found, later ones do not see,
so that "gnu lesser general public license" is not reported as the general one too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Telling sentences of license texts, which need not name themselves: label, keyword, expression.
SENTENCES = r"""
mit-0 | without restriction | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
mit | free of charge | permission is hereby granted free of charge( to any person obtaining a copy)?
mit | above copyright notice | the above copyright notice and this permission notice shall be included in all copies
isc | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-3-clause | endorse or promote | neither the names? of .{1,120}? may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsd | source and binary | redistributions? and use in source and binary forms( with or without modification)?
bsd | binary form must | redistributions in binary form must reproduce the above copyright notice
apache-2.0 | in compliance with | you may not use this file except in compliance with the licen[cs]e
apache-2.0 | grant of copyright | subject to the terms and conditions of this licen[cs]e each contributor hereby grants to you a perpetual worldwide
gpl-any | redistribute it | (this program|it) is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl | redistribute it | (this library|it) is free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[cs]e
agpl | redistribute it | (this program|it) is free software you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
agpl | remotely through | interacting with it remotely through a computer network
gfdl | invariant sections | with no invariant sections( no front cover texts)?
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0
zlib | origin of this software | the origin of this software must not be misrepresented
zlib | express or implied | this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost | machine executable | machine executable object code generated by a source language processor
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | what the fuck | (do what the fuck you want to( public licen[cs]e)?|you just do what the fuck you want to)
ofl | reserved font | reserved font names?
cc0 | dedicated the work | has dedicated the work to the public domain
cc0 | waived all copyright | waived all copyright and related or neighboring rights
artistic | standard version | you may make and give away verbatim copies of the source form of the standard version
beerware | buy me a beer | you can buy me a beer in return
public-domain | no rights reserved | no rights reserved
proprietary | strictly prohibited | unauthorized copying of this file via any medium is strictly prohibited
proprietary | trade secret | contains (confidential and proprietary information|trade secrets) of
"""
#: Full names, and identifiers and abbreviations that mean nothing else; the more exact ones first.
NAMES = r"""
agpl | affero | (gnu )?affero general public licen[cs]e( (version |v )?\d( 0)?)?
agpl | agpl | (gnu )?agpl( ?v ?\d| \d)?( 0)?( only| or later)?
lgpl | lesser | (gnu )?lesser general public licen[cs]e( (version |v )?\d( \d)?)?
lgpl | library general | (gnu )?library general public licen[cs]e( version \d( \d)?)?
lgpl | lgpl | (gnu )?lgpl( ?v ?\d| \d)?( \d)?( only| or later)?
gpl-2.0 | general public | (gnu )?general public licen[cs]e (version |v ?)?2( 0)?
gpl-3.0 | general public | (gnu )?general public licen[cs]e (version |v ?)?3( 0)?
gpl-2.0 | gpl | (gnu )?gpl ?(version |v ?)?2( 0)?( only| or later)?
gpl-3.0 | gpl | (gnu )?gpl ?(version |v ?)?3( 0)?( only| or later)?
gpl-any | gnu | gnu (general public licen[cs]e|gpl)
gpl-any | gpl | gpl( licen[cs]ed?)?
gfdl | free documentation | (gnu )?free documentation licen[cs]e
gfdl | gfdl | gfdl( 1 \d)?( only| or later)?
apache-2.0 | apache | apache( software)?( licen[cs]e)?( version| v)? ?2 0
apache-2.0 | apache | apache( software)? licen[cs]e( version| v)? ?2
apache-1.1 | apache | apache( software)?( licen[cs]e)?( version)? 1 1
apache | apache | apache( software)? licen[cs]e
mit-0 | mit 0 | mit 0
mit | licen | (mit|expat|x11)( x11)? licen[cs]ed?
bsd-2-clause | bsd | (bsd 2 clause|2 clause bsd|simplified bsd|freebsd licen[cs]e)( licen[cs]e)?
bsd-3-clause | bsd | (bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)( licen[cs]e)?
bsd-4-clause | bsd | (bsd 4 clause|4 clause bsd|original bsd)( licen[cs]e)?
0bsd | bsd | (0bsd|zero clause bsd|bsd zero clause)( licen[cs]e)?
bsd | bsd | bsd( style)? licen[cs]ed?
isc | isc | isc licen[cs]ed?
mpl-2.0 | mozilla | mozilla public licen[cs]e( version| v)? ?2( 0)?
mpl-2.0 | mpl | mpl ?(v ?)?2( 0)?
mpl-1.1 | mpl | mpl 1 1
mpl | mozilla | mozilla public licen[cs]e
epl | eclipse | eclipse public licen[cs]e( (version |v )?\d( 0)?)?
epl | epl | epl \d 0
cddl | common development | common development and distribution licen[cs]e
cddl | cddl | cddl( 1 \d)?
eupl | european union | european union public licen[cs]e
eupl | eupl | eupl( 1 \d)?
artistic | artistic | artistic( licen[cs]e( 2 0)?| 2 0)
zlib | zlib | zlib( libpng)? licen[cs]e
boost | boost | boost software licen[cs]e
boost | bsl 1 0 | bsl 1 0
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
python | python | (python software foundation|psf) licen[cs]e
php | php | php licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa (open source )?licen[cs]e
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
ofl | open font | (sil )?open font licen[cs]e
ofl | ofl 1 | ofl 1 \d
odbl | database | open (data commons )?(open )?database licen[cs]e
odbl | odbl | odbl( 1 0)?
cc0 | cc0 | (creative commons )?cc0( 1 0)?( universal)?
cc-by-nc-nd | nc nd | cc by nc nd( \d \d)?
cc-by-nc-sa | nc sa | cc by nc sa( \d \d)?
cc-by-nc | by nc | cc by nc( \d \d)?
cc-by-nd | by nd | cc by nd( \d \d)?
cc-by-sa | by sa | cc by sa( \d \d)?
cc-attribution-nc-sa | commons | creative commons attribution non ?commercial share ?alike( \d \d)?
cc-attribution-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(ative|atives|s)( \d \d)?
cc-attribution-sa | commons | creative commons attribution share ?alike( \d \d)?
cc-attribution-nc | commons | creative commons attribution non ?commercial( \d \d)?
cc-attribution-nd | commons | creative commons attribution no ?deriv(ative|atives|s)( \d \d)?
cc-attribution | commons | creative commons attribution( \d \d)?
public-domain | public domain | (in|into|to) the public domain
proprietary | proprietary | (proprietary and confidential|confidential and proprietary)
"""
#: Identifiers that are also ordinary words: they count after "license", or next to another license.
IDENTIFIERS = {x: x for x in ("mit", "isc", "zlib", "ncsa", "php", "postgresql", "openssl", "x11", "beerware")} | {"ms-pl": "ms pl", "ms-rl": "ms rl", "python": "psf 2 0"}
#: How texts speak of a license, which stands as # here, from the most telling.
FORMS = (
    (r" spdx licen[cs]e identifier #", 1.0),
    (r" (licen[cs]ed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?#", 0.95),
    (r" under the (terms|conditions)( and conditions)? of (the )?#", 0.9),
    (r" copy of (the )?#", 0.85),
    (r"# (for more details|applies|as published by)", 0.8),
)
#: Any text with a license has one of these.
KEYWORDS = (
    "licen|reserved|cc|domain|proprietary|wtfpl|gnu|bsd|gpl|gfdl|apache|mpl|epl|cddl|eupl|artistic|bsl|ofl|odbl|commons|hereby|"
    "permission|redistribut|advertising|remotely|invariant|misrepresented|implied|executable|unencumbered|fuck|font|waived|"
    "dedicated|verbatim|beer|prohibited|confidential|secrets|endorse|mit.0"
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    weight: float


def signature_rules() -> list[Rule]:
    """All rules in the order of their priority, the first being the highest."""
    rules = []
    for table, weight in ((SENTENCES, 0.9), (NAMES, 0.6)):
        for line in table.strip().splitlines():
            label, keyword, pattern = line.split(" | ")
            rules.append(Rule(label, keyword, f"(?<= )(?:{pattern})(?= )", weight))
    near = "(?<= licen[cs]e | identifier |# or |# and )"
    return rules + [Rule(label, f" {x} ", f"{near}{x}(?= )|(?<= ){x}(?= (?:or|and) #)", 0.6) for label, x in IDENTIFIERS.items()]


def _detections(words: Column, rules: list[Rule]) -> Column:
    """(words, labels, weight) after all rules had their turn. Every place that a rule finds becomes a # in ``words``, so less
    telling rules do not see it, but do see all other places."""
    known = F.array(*(F.struct(*(F.lit(getattr(x, k)).alias(k) for k in ("label", "keyword", "pattern", "weight"))) for x in rules))
    near = F.filter(known, lambda r: words.contains(r["keyword"]))
    state = lambda text, labels, weight: F.struct(text.alias("words"), labels.alias("labels"), weight.alias("weight"))

    def turn(before: Column, rule: Column) -> Column:
        left = F.array(F.regexp_replace(before["words"], rule["pattern"], F.lit("#")))
        hit = lambda x: state(x, F.array_append(before["labels"], rule["label"]), F.greatest(before["weight"], rule["weight"]))
        return F.transform(left, lambda x: F.when(x == before["words"], before).otherwise(hit(x)))[0]

    return F.aggregate(near, state(words, F.array().cast("array<string>"), F.lit(0.0)), turn)


def scan_for_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_phrases (all places of ``PHRASES``), first_word and last_word (where
    the first and the last of them start, words from 0; null without any), phrase_labels, labels (also those of the rules;
    both sorted without repeats) and score, the weight of the most telling detection (0 to 1).

    Words are runs of digits, letters and all characters beyond ASCII, with A-Z in lower case. A null text counts as empty;
    ids are passed on as they are, null or repeated. Other columns of ``docs`` are ignored.
    """
    rules = signature_rules()
    word, other = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate("text", capitals, capitals.lower())
    padded = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), other, " ")
    rows = docs.select(
        "doc_id",
        F.regexp_count("text", F.lit(word)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(f"(?i){KEYWORDS}"), padded).alias("words"),
    )
    counts = [F.regexp_count("words", F.lit(f"(?<= ){x}(?= )")) for x in PHRASES]
    spaces = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    # A phrase's first word is the number of spaces before it; its last place is found from the end.
    first = [F.when(F.instr("words", f" {x} ") > 0, spaces(F.substring("words", F.lit(1), F.instr("words", f" {x} ") - 1))) for x in PHRASES]
    back = [F.instr(F.reverse("words"), f" {x[::-1]} ") for x in PHRASES]
    last = [F.when(at > 0, F.col("n_words") - spaces(F.substring(F.reverse("words"), F.lit(1), at - 1)) - len(x.split())) for x, at in zip(PHRASES, back, strict=True)]
    labels = F.array_compact(F.array(*(F.when(n > 0, F.lit(x)) for n, x in zip(counts, PHRASES.values(), strict=True))))
    rows = rows.select(
        "doc_id",
        "n_words",
        F.coalesce(sum(counts[1:], counts[0]), F.lit(0)).cast("long").alias("n_phrases"),
        F.least(*first).cast("long").alias("first_word"),
        F.greatest(*last).cast("long").alias("last_word"),
        F.when(F.col("words").isNotNull(), labels).otherwise(F.array().cast("array<string>")).alias("own"),
        F.when(F.col("words").isNotNull(), _detections(F.col("words"), rules)).alias("found"),
    )
    named = F.coalesce(F.col("found.labels"), F.array().cast("array<string>"))
    forms = [F.when(F.col("found.words").rlike(x), weight) for x, weight in FORMS]
    own = F.when(F.size("own") > 0, 0.5).otherwise(0.0)
    return rows.select(
        "doc_id",
        "n_words",
        "n_phrases",
        "first_word",
        "last_word",
        F.sort_array(F.array_distinct("own")).alias("phrase_labels"),
        F.sort_array(F.array_distinct(F.concat("own", named))).alias("labels"),
        F.greatest(own, "found.weight", *forms).alias("score"),
    )

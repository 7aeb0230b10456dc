"""License notices in texts, by ordered signature rules.

Each rule is a phrase pattern over the words of a text, with a label, a priority and a
keyword.  Texts without any keyword are passed over by one cheap test; in the others
only rules whose keyword occurs are tried.  Where detections overlap, one that lies
within another is suppressed, and of two that cross the one of the better priority
stays.  Everything is an expression that Spark runs itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters between words, once A-Z are in lower case, and before.
_GAP = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_RAW_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Phrases counted wherever their words stand together, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: License names as word patterns: (label, keyword, name).  More specific names come first.
LICENSES = (
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-1.0", "general", r"(?:gnu )?general public license(?: version| v)? ?1(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation license(?: version| v)? ?1 3"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("apache-2.0", "apache", r"apache(?: software)? license(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version| v)? ?1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit-0", "mit", r"mit no attribution license"),
    ("mit", "mit", r"mit(?: expat)? license"),
    ("x11", "x11", r"x11 license"),
    ("isc", "isc", r"isc license"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd license|bsd (?:4|four) clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd license|(?:new|modified|revised) bsd license|bsd (?:3|three) clause(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd license|(?:simplified|freebsd) bsd license|bsd (?:2|two) clause(?: license)?"),
    ("0bsd", "bsd", r"(?:zero|0) clause bsd license|0bsd license"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(?: version| v)? ?1(?: 0)?"),
    ("cpl-1.0", "common", r"common public license(?: version| v)?(?: 1 0)?"),
    ("ipl-1.0", "ibm", r"ibm public license(?: version| v)?(?: 1 0)?"),
    ("cddl-1.1", "distribution", r"common development and distribution license(?: version| v)? ?1 1"),
    ("cddl-1.0", "distribution", r"common development and distribution license(?: version| v)?(?: 1 0)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: version| v)? ?1 2"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("artistic-2.0", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("libpng", "libpng", r"libpng license"),
    ("bsl-1.0", "boost", r"boost software license(?: version| v)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source license(?: version| v)?(?: 1 1)?"),
    ("psf-2.0", "python", r"python software foundation license(?: version| v)?(?: 2(?: 0)?)?"),
    ("python", "python", r"python license"),
    ("php-3.01", "php", r"php license(?: version| v)?(?: 3 01)?"),
    ("ruby", "ruby", r"ruby license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("openssl", "openssl", r"openssl license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version| v)?(?: 1 1)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("afl-3.0", "academic", r"academic free license(?: version| v)?(?: 3 0)?"),
    ("osl-3.0", "open", r"open software license(?: version| v)?(?: 3 0)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: version| v)?(?: 1 0)?"),
    ("odc-by", "commons", r"open data commons attribution license"),
    ("pddl", "domain", r"public domain dedication and license"),
    ("qpl-1.0", "public", r"q public license(?: version| v)?(?: 1 0)?"),
    ("sspl-1.0", "side", r"server side public license(?: version| v)?(?: 1(?: 0)?)?"),
    ("upl-1.0", "universal", r"universal permissive license(?: version| v)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"unlicense(?: license)?"),
    ("wtfpl", "public", r"do what the [a-z]+ you want to public license"),
    ("cecill", "cecill", r"cecill(?: free software)? licen[cs]e(?: agreement)?"),
    ("cc-by-nc-nd", "by nc nd", r"(?:cc|creative commons) by nc nd(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "by nc sa", r"(?:cc|creative commons) by nc sa(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd(?: license)?(?: [1-4] [05])?"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa(?: license)?(?: [1-4] [05])?"),
    ("cc-by", "by", r"(?:cc|creative commons) by(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("creative-commons", "creative", r"creative commons(?: public)? license"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain"),
    ("reserved", "reserved", r"(?:some|no|all) rights reserved"),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
)

#: SPDX identifiers that are no names above, in lower case.
IDENTIFIERS = (
    "afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 bsl-1.0 busl-1.1 cddl-1.0 cddl-1.1 cpl-1.0 epl-1.0 epl-2.0 eupl-1.2 "
    "gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 ipl-1.0 lgpl-2.0 lgpl-2.1 lgpl-3.0 mit-0 mpl-1.1 mpl-2.0 odbl-1.0 ofl-1.1 osl-3.0 "
    "php-3.01 psf-2.0 qpl-1.0 sspl-1.0 upl-1.0 0bsd isc libpng mit ms-pl ms-rl ncsa openssl postgresql ruby wtfpl x11 zlib"
).split()

#: Sentences of license texts: (label, keyword, words).
SENTENCES = (
    ("bsl-1.0", "person or organization", r"permission is hereby granted free of charge to any person or organization"),
    ("mit", "hereby granted free of charge", r"permission is hereby granted free of charge"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("bsd-3-clause", "neither the name of", r"neither the name of(?: [^ ]+){1,12} nor the names of its contributors"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("apache-2.0", "each contributor hereby grants", r"subject to the terms and conditions of this license each contributor hereby grants to you"),
    ("lgpl", "library is free software", r"this library is free software you can redistribute it and or modify it"),
    ("gpl", "program is free software", r"this program is free software you can redistribute it and or modify it"),
    ("zlib", "express or implied warranty", r"this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
)

#: How a license may be named, best evidence first: (strength, words before the name).
FORMS = (
    (1.0, r"(?:spdx )?license identifier "),
    (0.9, r"(?:licensed|released|distributed|available|published|provided|covered|shared)(?: to you)? (?:under|by)(?: the)?(?: terms of(?: the)?)? "),
    (0.6, ""),
)


def _identifier(label: str) -> tuple[str, str, str]:
    words = label.replace("-", " ").replace(".", " ")
    return label, words, words + (r"(?: only| or later)?" if "gpl" in label or "gfdl" in label else "")


#: Identifiers without a version are common words or names, so they count only after words that announce a license.
_VERSIONED = tuple(_identifier(i) for i in IDENTIFIERS if i[-1].isdigit() and "-" in i)
_PLAIN = tuple(_identifier(i) for i in IDENTIFIERS if not (i[-1].isdigit() and "-" in i))

#: Every license in every form, and the sentences, in order of priority.
RULES = tuple(
    (keyword, rf"(?<![^ ])(?:{before}(?:{name}))(?![^ ])", label, strength)
    for strength, before, names in (
        *((strength, before, LICENSES + _VERSIONED + (_PLAIN if before else ())) for strength, before in FORMS),
        (0.8, "", SENTENCES),
    )
    for label, keyword, name in names
)


def _raw(words: str) -> str:
    return words.replace(" ", rf"[{_RAW_GAP}]+")


#: A text that holds none of these has no phrase and no rule: each of them contains one.
GATE = (
    rf"(?i)licen[cs]|rights[{_RAW_GAP}]+reserved|c(?:c|reative[{_RAW_GAP}]+commons)[{_RAW_GAP}]+(?:by|attribution)"
    rf"|cc0|public[{_RAW_GAP}]+domain|proprietary|bsd[{_RAW_GAP}]+(?:[2-4]|two|three|four)[{_RAW_GAP}]+clause|"
    + "|".join(_raw(keyword) for _, keyword, _ in SENTENCES)
    + rf"|(?<![A-Za-z0-9])(?:{'|'.join(_raw(words) for _, words, _ in _VERSIONED)})"
    + _raw(rf"|(?:under|by|the|of) (?:{'|'.join(words for _, words, _ in _PLAIN)})(?![A-Za-z0-9])")
)


def _marked(words: Column, pattern: str | Column, before: str, after: str = "") -> Column:
    return F.split(F.regexp_replace(words, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(f"{before}$0{after}")), " ")


def _places(words: Column, pattern: Column) -> Column:
    """array<struct<start, end>> of a pattern's matches, in words, the end exclusive."""

    def pair(marks: Column) -> Column:
        starts = F.filter(marks, lambda m: m["opens"])
        ends = F.filter(marks, lambda m: m["closes"])
        return F.zip_with(starts, ends, lambda a, b: F.struct(a["at"].alias("start"), (b["at"] + 1).alias("end")))

    marks = F.transform(
        _marked(words, pattern, "\x01", "\x02"),
        lambda w, i: F.struct(i.alias("at"), w.startswith("\x01").alias("opens"), w.endswith("\x02").alias("closes")),
    )
    # A one-element array binds the marks, so that they are computed once.
    return F.flatten(F.transform(F.array(F.filter(marks, lambda m: m["opens"] | m["closes"])), pair))


def _resolved(found: Column) -> Column:
    """Detections that stay, from array<struct<start, back, rank, ...>> sorted by those fields."""
    kind = "array<struct<start:int,back:int,rank:int,label:string,strength:double>>"

    def step(state: Column, d: Column) -> Column:
        end = -d["back"]
        crosses = d["start"] < state["reach"]
        kept = F.when(crosses, F.slice(state["kept"], 1, F.size(state["kept"]) - 1)).otherwise(state["kept"])
        taken = F.struct(F.concat(kept, F.array(d)).alias("kept"), end.alias("reach"), d["rank"].alias("rank"))
        return F.when((end <= state["reach"]) | (crosses & (d["rank"] > state["rank"])), state).otherwise(taken)

    start = F.struct(
        F.array().cast(kind).alias("kept"), F.lit(0).alias("reach"), F.lit(0).alias("rank")
    )
    return F.aggregate(found, start, step, lambda state: state["kept"])


def license_notices(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, phrases array<start, label> and notices array<start, end, label, strength>.

    Places are words from 0.  Null and empty texts have no words and nothing found;
    repeated rows get one result row each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lower = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.regexp_count("text", F.lit(rf"[^{_RAW_GAP}]+")).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(GATE), F.trim(F.regexp_replace(lower, rf"[{_GAP}]+", " "))).alias("words"),
    )

    marked = F.col("words")
    for phrase, _ in PHRASES:
        first, rest = phrase.split(" ", 1)
        marked = F.regexp_replace(marked, rf"(?<![^ ]){first}(?= {rest}(?![^ ]))", "\x01$0")
    named = F.transform(
        F.split(marked, " "),
        lambda w, i: F.when(w.startswith("\x01"), F.struct(i.cast("long").alias("start"), F.substring(w, 2, 100).alias("label"))),
    )
    label_of = F.create_map(*[F.lit(x) for phrase, label in PHRASES for x in (phrase.split(" ")[0], label)])
    phrases = F.transform(
        F.filter(named, lambda p: p.isNotNull()),
        lambda p: F.struct(p["start"].alias("start"), F.element_at(label_of, p["label"]).alias("label")),
    )

    rules = F.array(
        *[
            F.struct(
                F.lit(keyword).alias("keyword"),
                F.lit(pattern).alias("pattern"),
                F.lit(label).alias("label"),
                F.lit(strength).alias("strength"),
                F.lit(rank).alias("rank"),
            )
            for rank, (keyword, pattern, label, strength) in enumerate(RULES)
        ]
    )
    words = F.col("words")
    tried = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    hits = F.filter(tried, lambda r: F.regexp_like(words, r["pattern"]))
    found = F.flatten(
        F.transform(
            hits,
            lambda r: F.transform(
                _places(words, r["pattern"]),
                lambda p: F.struct(
                    p["start"].alias("start"),
                    (-p["end"]).alias("back"),
                    r["rank"].alias("rank"),
                    r["label"].alias("label"),
                    r["strength"].alias("strength"),
                ),
            ),
        )
    )
    notices = F.transform(
        _resolved(F.array_sort(found)),
        lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), d["strength"].alias("strength")),
    )
    return rows.select("doc_id", "n_words", phrases.alias("phrases"), F.when(words.isNotNull(), notices).alias("notices"))


def license_digests(docs: DataFrame) -> DataFrame:
    """Per document: words, places and labels of the phrases, all labels, and the strongest evidence as score."""
    phrases = F.coalesce("phrases", F.array().cast("array<struct<start:bigint,label:string>>"))
    notices = F.coalesce("notices", F.array().cast("array<struct<start:int,end:int,label:string,strength:double>>"))
    found = license_notices(docs).select("doc_id", "n_words", phrases.alias("phrases"), notices.alias("notices"))
    base, own = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.coalesce(F.array_max("notices.strength"), F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"),
        "notices",
    )

import re

from tests.llm.made import ODD, table
from tickflow.llm.licenses import GATE, LICENSES, PHRASES, RULES, license_digests, license_notices

TEXTS = [
    *ODD,
    "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved. ALL  RIGHTS-RESERVED!",
    "cc by cc by,cc_by ccby éCC by cc byé",
    "Released under the MIT License. SPDX-License-Identifier: Apache License 2.0",
    "The Lesser General Public License v2.1 and the general public licence",
    "all all rights reserved rights reserved",
    "cc by " * 3000,
    "BSD 3-clause, CC0 1.0 and some words",
]


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    words = words_of(text)
    found = []
    for phrase, label in PHRASES:
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


def test_phrases_equal_a_plain_search(spark):
    rows = {r["doc_id"]: r for r in license_digests(table(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == expected(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def test_overlaps_are_resolved(spark):
    rows = {r["doc_id"]: [tuple(n) for n in r["notices"] or []] for r in license_notices(table(spark, TEXTS)).collect()}
    first = len(ODD)
    assert rows[first] == [(0, 7, "cc-by-nc", 0.9)]
    assert rows[first + 1][0] == (3, 12, "gpl-3.0", 0.9)
    assert [n[2] for n in rows[first + 1]] == ["gpl-3.0", "reserved", "reserved"]
    assert [n[2:] for n in rows[first + 3]] == [("mit", 0.9), ("apache-2.0", 1.0)]
    assert [n[2] for n in rows[first + 4]] == ["lgpl-2.1"]
    assert len(rows[first + 6]) == 3000
    assert [n[2] for n in rows[first + 7]] == ["bsd-3-clause", "cc0"]


def test_rules_are_many_and_pass_the_gate(spark):
    assert len(RULES) > 200 and len({p for _, p, _, _ in RULES}) == len(RULES)
    for label, keyword, name in LICENSES:
        for plain in name.split("|") if "(?:" not in name else []:
            plain = plain.replace("[cs]", "s")
            assert re.search(GATE.replace("(?i)", ""), plain), label
            assert keyword in plain
    assert license_digests(table(spark, [])).count() == 0


def test_identifiers_and_license_texts_are_found(spark):
    wanted = {
        "SPDX-License-Identifier: MIT": "mit",
        "Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "GPL-3.0-or-later": "gpl-3.0",
        "Released under MIT.": "mit",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "Creative Commons BY-SA 4.0": "cc-by-sa",
        "We went to MIT and saw Ruby.": "",
    }
    rows = {r["doc_id"]: r["labels"] for r in license_digests(table(spark, list(wanted))).collect()}
    assert [rows[i] for i in range(len(wanted))] == list(wanted.values())

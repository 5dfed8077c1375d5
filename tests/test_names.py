"""Names as patterns and misspelt names, against plain versions that compare all pairs."""

from __future__ import annotations

import random
import re

from tessera.operators.similar_text import near_pairs, pattern_pairs
from tessera.plans import name_checks as nc
from tessera.plans.restaurant import RestaurantModel

# Made up for the tests: names that mean something else as a pattern, and invalid ones.
PATTERNS = ["Oak+Ember", "Fork & Knife (Annex)", "a.b", "caf.", "(ab|cd)e", "ab?c", "abc?", "ab{0}c", "x*", "", "é+t", "[a-c]at", "(", "*a",
            "a{2", "end$", "^the", r"a\.b", "(abc)?def", "abc(def){0}", "Abc", "ABC ", "İstan", "abcd{2}ef", None]
TEXTS = ["oakember", "oakkember", "Oak+Ember", "Fork & Knife Annex", "fork & knife (annex)", "a.b", "axb", "Café", "CAFE", "abe", "abc", "ac", "abbc",
         "ABÉÉT", "bat", "the end", "def", "abcdef", "ab", "", "istanbul", "abcddef", None]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def found(pattern: str, text: str) -> bool:
    try:
        return bool(re.search(pattern, text, re.IGNORECASE))
    except re.error:
        return False


def test_patterns_match_as_when_all_pairs_are_tried(spark):
    got = pattern_pairs(spark.createDataFrame([(p,) for p in PATTERNS + PATTERNS[:3]], "pattern string"),
                        spark.createDataFrame([(t,) for t in TEXTS + TEXTS[:3]], "text string")).collect()
    want = {(p, t) for p in PATTERNS if p is not None for t in TEXTS if t is not None and found(p, t)}
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_near_texts_match_as_when_all_pairs_are_compared(spark):
    rng = random.Random(6)
    texts = ["", "a", "ab", "abc", "é", "x" * 300, "x" * 299 + "y", None]
    for _ in range(120):
        text = "".join(rng.choices("abé", k=rng.randint(3, 12)))
        texts += [text, "".join(rng.choice([c, c, c, "", "b", c + "a"]) for c in text)]
    own, known = texts[::2] + texts[:9], texts[1::2] + texts[:9]
    for most in (1, 2):
        got = near_pairs(spark.createDataFrame([(1, t) for t in own], "kind int, text string"),
                         spark.createDataFrame([(1, t) for t in known] + [(2, "a")], "kind int, known_text string"), ["kind"], most).collect()
        want = {(1, a, b, edits(a, b)) for a in own for b in known if a is not None and b is not None and edits(a, b) <= most}
        assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_name_audit(spark):
    export = spark.createDataFrame([(i, name) for i, name in enumerate([*PATTERNS, "Abc"])], "line_no long, Restaurant string")
    entries = [(i, text) for i, text in enumerate([*TEXTS, "ABC"], 1) if text is not None]
    master = spark.createDataFrame(entries, "entry_no int, rname string")
    rows = {row.rest_name: row for row in nc.audit_name_patterns(export, master).collect()}
    assert set(rows) == set(PATTERNS) - {None}
    for name, row in rows.items():
        assert row.pattern_entries == [i for i, text in entries if found(name, text)]
        assert row.differs == (row.pattern_entries != row.literal_entries)
        if name != "İstan":  # its lower case has one more character
            assert row.literal_entries == [i for i, text in entries if name.lower() in text.lower()]


def test_suggestions(spark):
    export = spark.createDataFrame([(1, "Oak Hous"), (2, "Oak Hous"), (3, "oak house "), (4, "Elm"), (5, None)], "line_no long, Restaurant string")
    master = spark.createDataFrame([(1, "  Oak House", None, None, None), (2, "OAK HOUSE", None, None, None), (3, "Oak Mouse", None, None, None)],
                                   "entry_no int, rname string, city string, state string, hasService string")
    requests = spark.createDataFrame([("oak HOUSE ", "N/A"), ("Oka House", "Ann Lee"), ("Oak House", "ann li"), ("Oak House", None)],
                                     "rest_name string, server_name string")
    stored = {"restaurant": spark.createDataFrame([("Oak House",), ("Oak Houses",)], "rest_name string"),
              "server": spark.createDataFrame([("Ann Lee",), ("ANN LEE",), ("Bo",)], "server_name string")}
    model = RestaurantModel(**{name: stored.get(name) for name in RestaurantModel.__dataclass_fields__})
    rows = sorted(map(tuple, nc.suggest_known_names(export, master, requests, model).collect()))
    assert rows == [
        # "Oak Hous" is no part of "  Oak House" spelt otherwise, yet it is contained in it, so only "Elm" is unmatched.
        ("list", "Elm", 1, None, []),
        ("restaurant", "Oka House", 1, 2, ["Oak House"]),
        ("restaurant", "oak HOUSE ", 1, 0, ["Oak House", "Oak Houses"]),
        ("server", "ann li", 1, 2, ["ANN LEE", "Ann Lee"]),
    ]

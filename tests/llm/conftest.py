"""A table of documents with every oddity that the corpus operators must take."""

from __future__ import annotations

import pytest
from pyspark import cloudpickle

import tessera

from llm_texts import edited, prose

# The workers of a test session need not find the library on their own.
cloudpickle.register_pickle_by_value(tessera)

SCHEMA = "doc_id long, text string, lang string, source string, row string, unit string, node long, spans string"


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    base, long = prose(1, 120), prose(2, 9000)
    return {
        1: base, 2: base, 3: base.replace(" ", "\n\t", 5), 4: edited(base, [60]), 5: edited(base, [3, 60]),
        6: edited(base, [3, 30, 60, 90]), 7: "", 8: None, 9: " \n\t ", 10: "two words", 11: "Two Words", 12: "one",
        13: prose(3, 80) + " " + base[100:400] + " " + prose(4, 50), 14: long, 15: long + " end", 16: "ab " * 400,
        17: "\x00 nul \U0001f600 " + prose(5, 30), 18: prose(6, 200), 19: base[:199], 20: base[:200], None: prose(7, 40),
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts, plus columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, None if i == 5 else "xx", "s", "r", "u", 1, "p") for i, text in texts.items()], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)

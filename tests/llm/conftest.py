"""Rows that the tests of text operators share. All texts are made up."""

import random

import pytest

DOCS = "doc_id long, text string, lang string"


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ta", "ri", "mo", "ne", "lu", "ska", "ë"]) for _ in range(pick.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Plain, copied and odd texts by doc_id."""
    shared = prose(1, 120)
    return {
        1: prose(2, 200), 2: shared, 3: prose(3, 70) + "\n\n" + shared + "\t" + prose(4, 30), 4: shared,
        5: prose(5, 10) + " " + shared[:shared.index(" ", 300)] + " " + prose(6, 40), 6: None, 7: "", 8: " \n ",
        9: "short text", 10: "same " * 300, 11: "same " * 300, 12: "x" * 30_000, 13: prose(7, 20_000),
        14: "Ünïcode\x1cwörds and\xa0more 漢字 😀 <|endoftext|> don't",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None) for i, t in texts.items()]
    # columns whose names the operators use inside must not disturb them
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS start", "2 AS n", "'a' AS word", "3 AS count").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)

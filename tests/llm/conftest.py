"""Documents made up for the tests, odd rows included."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, position string, gone int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioumnrst", k=draw.randint(2, 8))) for _ in range(words))


def document_rows():
    texts = {
        1: prose(1, 80), 2: prose(1, 80), 3: prose(1, 80) + " end", 4: None, 5: "", 6: " \t\n ", 7: "word",
        8: prose(8, 30_000), 9: prose(9, 40) + " " + prose(1, 80)[:300], 10: "Ünïcode 😀 " + prose(10, 25),
        11: prose(11, 30) + " " + prose(11, 30), 12: "a b", 13: "same " * 50, 14: prose(14, 60), 15: prose(15, 60),
    }
    # The last three columns have names that operators use for their own results.
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x", None, i)
            for i, t in texts.items()]
    return rows + [rows[0]]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(document_rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)

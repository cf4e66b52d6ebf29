"""Documents made up for the tests, with odd rows: nulls, empty and long texts, ties, repeated passages."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text)"""
    pick = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "the an re tion St É漢 q7".split() for b in "sa li mo, ne. ku ti".split()]

    def prose(count):
        return " ".join(pick.choice(vocabulary) for _ in range(count))

    passage, base = prose(120), prose(300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [
        None, "", " \n\t ", "one", "Two words", "two WORDS", base, base.upper(), " ".join(near), prose(9),
        f"{prose(40)} {passage} {prose(30)}", f"{passage} {prose(20)}", f"{prose(70)}\n{passage[40:]}", prose(60), prose(8000), "!?, ...", "É é  x",
    ]
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The same rows with extra columns whose names the operators use themselves."""
    more = [(doc_id, text, "x", 1, "en" if doc_id % 2 else None) for doc_id, text in rows]
    return spark.createDataFrame(more, "doc_id long, text string, kept string, ids int, lang string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)

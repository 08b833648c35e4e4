"""Spark's whitespace strip and title case agree with Python's on random awkward text."""

from __future__ import annotations

import json
import random

from lodgekit.functions import labels as L
from lodgekit.functions.text import title_case

from . import bruteforce

# Letters, digits, punctuation and every kind of white space Python's strip removes,
# plus characters that look blank but are not white space (zero-width space, word joiner).
ALPHABET = list("aZ\u00e99\u00df-_/ ,") + [
    "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", "\u2000",
    "\u2003", "\u202f", "\u205f", "\u3000", "\u200b", "\u2060", "\u2167", "\u00b2",
]


def _texts(seed: int, n: int):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12))) for _ in range(n)]


def test_tokens_agree_with_python_strip(spark):
    rng = random.Random(11)
    docs = [json.dumps([t for t in _texts(rng.randrange(10**6), rng.randrange(0, 4))]) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(docs)), "i int, doc string")
    got = {r["i"]: r["t"] for r in df.select("i", L.tokens(L.labels("doc")).alias("t")).collect()}
    for i, doc in enumerate(docs):
        assert got[i] == bruteforce.tokens_of(doc), repr(doc)


def test_title_case_agrees_with_python(spark):
    texts = _texts(12, 400)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, c string")
    got = {r["i"]: r["t"] for r in df.select("i", title_case("c").alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == bruteforce.title_case(text), repr(text)

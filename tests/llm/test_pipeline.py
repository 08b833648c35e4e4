"""All stages of the corpus pipeline over a few made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from lodgekit.llm.tokens import BytePairCodec, rank_file, read_ranks

WORDS = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split()


def test_every_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of the tokenizer files")
    draw = random.Random(8)

    def prose(sentences):
        made = [" ".join([draw.choice(WORDS) if k % 2 else f"w{draw.randrange(10**6)}x" for k in range(12)]) for _ in range(sentences)]
        return " ".join(s.capitalize() + "." for s in made)

    passage, clean, secret = prose(3), prose(30), "password = abcdefghijkl0123"
    texts = {
        1: clean,
        2: clean + " One more sentence of the copy.",
        3: prose(15) + " " + passage + " " + prose(15),
        4: prose(20) + f" The {secret} is made up. " + prose(20),
        5: "# $ % & " * 100,
        6: None,
        7: "",
        8: prose(40),
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "the")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    codec = BytePairCodec(read_ranks(rank_file()))
    left = {r["doc_id"]: codec.decode(bytes(r["ids"])).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {1: texts[1], 4: texts[4].replace(secret, "[secret]"), 8: texts[8]}

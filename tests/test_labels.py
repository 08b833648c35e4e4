"""Label extraction, tokens, gates and title case on hand-made vectors."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lodgekit.functions import labels as L
from lodgekit.functions.text import title_case

from . import bruteforce

# [document text, labels]
LABEL_VECTORS = [
    [None, []],
    ["", []],
    ["North", []],
    ["null", []],
    ["7", []],
    ["['A']", []],
    ['["A"] x', []],
    ['["A"]]', []],
    ['[{"label":"A"}', []],
    ['"North"', ["North"]],
    ['  "North"\n', ["North"]],
    ['{"label":"A"}', ["A"]],
    ['[{"label":"B"},{"label":"A"}]', ["B", "A"]],
    ['["A",{"label":"B"},["C",[{"label":"D"}]]]', ["A", "B", "C", "D"]],
    ['["A","A",""," B "]', ["A", "A", "", " B "]],
    ['[{"label":null},{"Label":"A"},{"x":{"label":"A"}},3,true,null]', []],
    ['[{"label":0},{"label":""}]', ["0", ""]],
    ['{"label":"A","label":"B"}', ["B"]],
    ['"[\\"A\\"]"', ['["A"]']],
    ['[{"label":true},{"label":false},{"label":12}]', ["True", "False", "12"]],
    ['[NaN, {"label":"A"}, Infinity, -Infinity]', ["A"]],
    ['[[[[[["deep"]]]]]]', ["deep"]],
    ['[{"value":"x","label":"West, South ,"}]', ["West, South ,"]],
    ['["Jas\\u0142hamin"]', ["Jasłhamin"]],
]

FIRST_LABEL_VECTORS = [
    [None, None],
    ["[]", None],
    ['{"label":"City"}', None],
    ['["City"]', None],
    ['[{"label":"City"},{"label":"Other"}]', "City"],
    ['[{"value":"x"},{"label":"Other"}]', None],
    ['[{"label":7}]', "7"],
    ['[{"label":"City"}] trailing', None],
]

TITLE_VECTORS = [
    ["co-LIVING pg", "Co-Living Pg"],
    ["a_b/c", "A_B/C"],
    ["2bhk FLAT", "2bhk Flat"],
    ["", ""],
    [None, None],
    ["  student PG  ", "  Student Pg  "],
    ["élan VITAL-ünit", "Élan Vital-Ünit"],
]


@pytest.mark.parametrize("text,expected", LABEL_VECTORS)
def test_python_walk(text, expected):
    assert L.extract_labels(text) == expected


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, doc string")


def test_labels_column_matches_vectors(spark):
    df = _frame(spark, [t for t, _ in LABEL_VECTORS])
    got = {r["i"]: r["labels"] for r in df.select("i", L.labels("doc").alias("labels")).collect()}
    assert [got[i] for i in range(len(LABEL_VECTORS))] == [e for _, e in LABEL_VECTORS]


def test_first_label_matches_vectors(spark):
    df = _frame(spark, [t for t, _ in FIRST_LABEL_VECTORS])
    got = {r["i"]: r["f"] for r in df.select("i", L.first_label("doc").alias("f")).collect()}
    assert [got[i] for i in range(len(FIRST_LABEL_VECTORS))] == [e for _, e in FIRST_LABEL_VECTORS]


def test_label_paths_record_order_and_depth(spark):
    df = _frame(spark, ['["A",{"label":"B"},["C",[{"label":"D"}]]]', '"top"', "bad"])
    rows = df.select("i", F.inline(L.label_paths("doc"))).collect()
    got = sorted((r["i"], r["ordinal"], r["depth"], r["label"]) for r in rows)
    assert got == [(0, 1, 1, "A"), (0, 2, 1, "B"), (0, 3, 2, "C"), (0, 4, 3, "D"), (1, 1, 0, "top")]


def test_document_shape(spark):
    df = _frame(spark, [None, "[]", "[[[[[1]]]]]", "{\"a\":[[1]]}", "nope", "NaN"])
    got = {r["i"]: (r["s"]["well_formed"], r["s"]["max_depth"]) for r in df.select("i", L.document_shape_of("doc").alias("s")).collect()}
    assert got == {0: (None, None), 1: (True, 1), 2: (True, 5), 3: (True, 0), 4: (False, None), 5: (True, 0)}


# [joined label text, tokens]
TOKEN_VECTORS = [
    ["A, B", ["A", "B"]],
    ["A, A", ["A", "A"]],
    ["A,, B ,", ["A", "B"]],
    ["\tA , B\n", ["A", "B"]],
    [" , ", []],
    ["", []],
    [" A　,\x1cB\x1f", ["A", "B"]],
    ["Sector 2 ,  Old  Town", ["Sector 2", "Old  Town"]],
]


def test_tokens_match_python_strip(spark):
    docs = [json.dumps([text]) for text, _ in TOKEN_VECTORS]
    df = _frame(spark, docs).select("i", L.tokens(L.labels("doc")).alias("t"))
    got = {r["i"]: r["t"] for r in df.collect()}
    for i, (text, expected) in enumerate(TOKEN_VECTORS):
        assert got[i] == expected
        assert bruteforce.tokens_of(docs[i]) == expected


def test_gates_are_exact_and_keep_null(spark):
    # Invented booking documents covering look-alike labels.
    rows = [
        (0, '[{"label":"S21"},{"label":"Scholar"}]', "10.00", "20.00", "30.00", None),
        (1, '["S21, Scholar", "scholar", "Hydra "]', "10.00", "20.00", "30.00", "40.00"),
        (2, '["Coaching","Working Professional","Hydra"]', "10.00", "20.00", "30.00", None),
    ]
    df = spark.createDataFrame(rows, "i int, b string, scholar_pct string, wp_pct string, hydra_pct string, coaching_pct string")
    df = df.select("i", *[F.col(c).cast("decimal(5,2)").alias(c) for c in ["scholar_pct", "wp_pct", "hydra_pct", "coaching_pct"]], L.labels("b").alias("l"))
    out = df.select("i", *[c.alias(n) for n, c in L.gate_columns("l").items()]).collect()
    got = {r["i"]: tuple(r[1:]) for r in out}
    assert got[0] == ("100%", "10.00", "-", "-", "-")
    assert got[1] == ("-", "-", "-", "-", "-")
    assert got[2] == ("-", "-", "20.00", "30.00", None)


@pytest.mark.parametrize("text,expected", TITLE_VECTORS)
def test_title_case(spark, text, expected):
    got = spark.createDataFrame([(text,)], "c string").select(title_case("c").alias("t")).first()["t"]
    assert got == expected
    assert bruteforce.title_case(text) == expected


def test_no_depth_or_integer_length_loses_a_document():
    deep = "[" * 20_000 + '{"label":"A"}' + "]" * 20_000
    assert L.extract_labels(deep) == ["A"]
    assert L.document_shape(deep) == {"well_formed": True, "max_depth": 20_000}
    assert L.document_shape(deep + "]")["well_formed"] is False
    digits = "9" * 5_000
    assert L.extract_labels('[{"label":"A"}, ' + digits + ', {"label":' + digits + "}]") == ["A", digits]


@pytest.mark.parametrize("text,labels", [v for v in LABEL_VECTORS if v[0] is not None])
def test_reader_without_limits_agrees(text, labels):
    try:
        value = L.read_nested(text)
    except json.JSONDecodeError:
        assert labels == [] and not L.decode(text)[0]
    else:
        assert [label for _, label in L.walk_labels(value)] == labels

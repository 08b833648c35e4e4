"""Labels from irregular JSON documents, and what the reports build from them.

Sales staff store locations, location levels and booking types as JSON text of
many shapes: arrays of ``{label, value}`` objects, arrays of strings, a single
object, a bare JSON string, arrays nested at any depth, ``[]``, ``null``,
truncated or single-quoted text and bare words.  A document's labels are:

* nothing for SQL NULL or for text that is not exactly one JSON value
  (surrounding white space allowed; ``NaN`` and ``Infinity`` count as numbers);
* the string itself for a JSON string, which is not decoded again;
* an object's ``label`` member when present and not JSON null, as text
  (integers as digits, booleans as ``True``/``False``; the last duplicate key
  wins); nothing else of the object is searched;
* an array's elements' labels in order, depth first, at any nesting depth;
* nothing for bare numbers, booleans and null.

Parsing follows Python's JSON grammar, which no Spark built-in reproduces
(non-finite numbers, unbounded nesting), so the walk runs in an Arrow-batched
pandas UDF.  Each batch decodes every distinct document once, so a document
shared by many rows costs one parse per batch.  Everything downstream of the
label array (joining, splitting into tokens, trimming, gates) is built-in
column expressions that stay in the JVM.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Ship this module's code with its UDFs, so executors need no installed copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _clean(text: str) -> str:
    # JSON escapes can decode to lone surrogates, which UTF-8 cannot carry.
    if _LONE_SURROGATE.search(text):
        return _LONE_SURROGATE.sub("�", text)
    return text


# Python converts no longer digit strings to integers unless told to.
_INTEGER_DIGITS = 4_000
_JSON_SPACE = re.compile(r"[ \t\n\r]*")


class _LongInteger:
    """An integer kept as its digits; labels only ever print it."""

    def __init__(self, digits: str):
        self.digits = digits

    def __str__(self) -> str:
        return self.digits


def _integer(digits: str):
    return int(digits) if len(digits) <= _INTEGER_DIGITS else _LongInteger(digits)


def _read_key(read_scalar, text: str, at: int) -> tuple[str, int]:
    if text[at : at + 1] != '"':
        raise json.JSONDecodeError("Expecting a member name", text, at)
    key, at = read_scalar(text, at)
    at = _JSON_SPACE.match(text, at).end()
    if text[at : at + 1] != ":":
        raise json.JSONDecodeError("Expecting ':'", text, at)
    return key, at + 1


def read_nested(text: str):
    """The one JSON value in ``text``, read with a stack of its own, so that no depth is too great."""
    space, read_scalar = _JSON_SPACE.match, json.JSONDecoder(parse_int=_integer).raw_decode
    holders: list[list | dict] = []
    keys: list[str | None] = []
    at = 0
    while True:
        at = space(text, at).end()
        start = text[at : at + 1]
        if start == "[" or start == "{":
            value: object = [] if start == "[" else {}
            at = space(text, at + 1).end()
            if text[at : at + 1] != ("]" if start == "[" else "}"):
                key = None
                if start == "{":
                    key, at = _read_key(read_scalar, text, at)
                holders.append(value)
                keys.append(key)
                continue
            at += 1
        else:
            value, at = read_scalar(text, at)
        # The value is complete, and so is every holder that closes right after it.
        while holders:
            holder = holders[-1]
            if isinstance(holder, list):
                holder.append(value)
            else:
                holder[keys[-1]] = value
            at = space(text, at).end()
            after = text[at : at + 1]
            at += 1
            if after == ",":
                if isinstance(holder, dict):
                    keys[-1], at = _read_key(read_scalar, text, space(text, at).end())
                break
            if after != ("]" if isinstance(holder, list) else "}"):
                raise json.JSONDecodeError("Expecting ',' or the end", text, at - 1)
            value = holders.pop()
            keys.pop()
        else:
            if space(text, at).end() != len(text):
                raise json.JSONDecodeError("Extra data", text, at)
            return value


def decode(text) -> tuple[bool, object]:
    """``(True, value)`` when ``text`` is exactly one JSON value, else ``(False, None)``.

    The built-in reader gives up on very deep nesting and very long integers;
    such documents are read again without those limits.
    """
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except json.JSONDecodeError:
        return False, None
    except (ValueError, RecursionError):
        pass
    try:
        return True, read_nested(text)
    except json.JSONDecodeError:
        return False, None


def label_text(value) -> str:
    """An object's ``label`` member as text: strings as is, others as Python prints them."""
    return _clean(value if isinstance(value, str) else str(value))


def walk_labels(value):
    """Yield ``(depth, label)`` for every label of a decoded value, in document order.

    ``depth`` is the number of arrays enclosing the string or object that
    yields the label.  An explicit stack keeps any nesting depth safe.
    """
    stack = [(value, 0)]
    while stack:
        item, depth = stack.pop()
        if isinstance(item, str):
            yield depth, _clean(item)
        elif isinstance(item, dict):
            label = item.get("label")
            if label is not None:
                yield depth, label_text(label)
        elif isinstance(item, list):
            stack.extend((inner, depth + 1) for inner in reversed(item))


def array_depth(value) -> int:
    """Greatest nesting of arrays reached through arrays (a top-level array is 1)."""
    best = 0
    stack = [(value, 1)] if isinstance(value, list) else []
    while stack:
        item, depth = stack.pop()
        best = max(best, depth)
        stack.extend((inner, depth + 1) for inner in item if isinstance(inner, list))
    return best


def extract_labels(text) -> list[str]:
    ok, value = decode(text)
    if not ok:
        return []
    return [label for _, label in walk_labels(value)]


def extract_label_paths(text) -> list[dict]:
    ok, value = decode(text)
    if not ok:
        return []
    return [
        {"ordinal": i, "depth": depth, "label": label}
        for i, (depth, label) in enumerate(walk_labels(value), start=1)
    ]


def extract_places(text) -> list[dict]:
    """``label`` and ``value`` of every object that the label walk meets, in order; None where not a string."""
    ok, found = decode(text)
    places, stack = [], [found] if ok else []
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            members = {name: item.get(name) for name in ("label", "value")}
            places.append({name: _clean(m) if isinstance(m, str) else None for name, m in members.items()})
        elif isinstance(item, list):
            stack.extend(reversed(item))
    return places


def extract_first_label(text):
    """``label`` of element 0 when the document is an array whose first element is an object."""
    ok, value = decode(text)
    if ok and isinstance(value, list) and value and isinstance(value[0], dict):
        label = value[0].get("label")
        if label is not None:
            return label_text(label)
    return None


def document_shape(text) -> dict:
    if text is None:
        return {"well_formed": None, "max_depth": None}
    ok, value = decode(text)
    if not ok:
        return {"well_formed": False, "max_depth": None}
    return {"well_formed": True, "max_depth": array_depth(value)}


def _per_distinct(series: pd.Series, fn) -> list:
    """Apply ``fn`` once per distinct value of the batch; NULL maps to ``fn(None)``."""
    codes, uniques = pd.factorize(series, use_na_sentinel=True)
    results = [fn(v) for v in uniques]
    null_result = fn(None)
    return [results[c] if c >= 0 else null_result for c in codes]


LABEL_PATH_TYPE = ArrayType(
    StructType(
        [
            StructField("ordinal", IntegerType(), False),
            StructField("depth", IntegerType(), False),
            StructField("label", StringType(), False),
        ]
    ),
    containsNull=False,
)

PLACE_TYPE = ArrayType(
    StructType([StructField("label", StringType(), True), StructField("value", StringType(), True)]), containsNull=False
)

SHAPE_TYPE = StructType(
    [StructField("well_formed", BooleanType(), True), StructField("max_depth", IntegerType(), True)]
)


@pandas_udf(ArrayType(StringType(), containsNull=False))
def _labels_udf(docs: pd.Series) -> pd.Series:
    return pd.Series(_per_distinct(docs, extract_labels))


@pandas_udf(LABEL_PATH_TYPE)
def _label_paths_udf(docs: pd.Series) -> pd.Series:
    return pd.Series(_per_distinct(docs, extract_label_paths))


@pandas_udf(PLACE_TYPE)
def _places_udf(docs: pd.Series) -> pd.Series:
    return pd.Series(_per_distinct(docs, extract_places))


@pandas_udf(StringType())
def _first_label_udf(docs: pd.Series) -> pd.Series:
    return pd.Series(_per_distinct(docs, extract_first_label), dtype=object)


@pandas_udf(SHAPE_TYPE)
def _shape_udf(docs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(_per_distinct(docs, document_shape), columns=["well_formed", "max_depth"]).astype(
        {"max_depth": "Int32"}
    )


# The walks are deterministic, but marking them otherwise stops Catalyst from
# copying a walk into a filter it pushes down (which would run it twice).
_labels_udf = _labels_udf.asNondeterministic()
_label_paths_udf = _label_paths_udf.asNondeterministic()
_places_udf = _places_udf.asNondeterministic()
_first_label_udf = _first_label_udf.asNondeterministic()
_shape_udf = _shape_udf.asNondeterministic()


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def labels(col) -> Column:
    """array<string> of a document's labels, in order with repeats; never NULL."""
    return _labels_udf(_c(col))


def label_paths(col) -> Column:
    """array<struct<ordinal, depth, label>>: every label with its position and nesting depth."""
    return _label_paths_udf(_c(col))


def places(col) -> Column:
    """array<struct<label, value>>: the places a location document names, with their ids as ``value``."""
    return _places_udf(_c(col))


def first_label(col) -> Column:
    """The ``label`` of a document's first array element, as text; NULL otherwise."""
    return _first_label_udf(_c(col))


def document_shape_of(col) -> Column:
    """struct<well_formed, max_depth>: whether the text is one JSON value, and its array depth."""
    return _shape_udf(_c(col))


def labels_text(label_array) -> Column:
    """Labels joined with ', '; an empty array gives ''."""
    return F.array_join(_c(label_array), ", ")


# Python's str.strip() removes Unicode white space plus the separators U+001C-U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_space(col) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only ' ')."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def split_clean(col, sep: str = ",") -> Column:
    """Split text at ``sep``, strip each piece of Unicode white space, drop empty pieces."""
    pieces = F.split(_c(col), re.escape(sep))
    return F.filter(F.transform(pieces, strip_space), lambda p: p != F.lit(""))


def tokens(label_array) -> Column:
    """Location tokens: labels joined by ', ', split at commas, stripped, empties dropped.

    Joining first and splitting again is deliberate: a label holding commas
    becomes several tokens.
    """
    return split_clean(labels_text(label_array), ",")


# Booking labels that open a share column, and the share each one shows.
GATE_LABELS = ["S21", "Scholar", "Working Professional", "Hydra", "Coaching"]
SHARE_GATES = {
    "scholar": ("Scholar", "scholar_pct"),
    "working_professional": ("Working Professional", "wp_pct"),
    "hydra": ("Hydra", "hydra_pct"),
    "coaching": ("Coaching", "coaching_pct"),
}
PLACEHOLDER = "-"


def has_label(label_array, label: str) -> Column:
    """Exact, case-sensitive membership of ``label`` in the label array."""
    return F.array_contains(_c(label_array), F.lit(label))


def gate(label_array, label: str, value, placeholder: str = PLACEHOLDER) -> Column:
    """``value`` when ``label`` is present, else the placeholder; an open gate keeps NULL."""
    return F.when(has_label(label_array, label), _c(value)).otherwise(F.lit(placeholder))


def gate_columns(label_array) -> dict[str, Column]:
    """The five booking columns of the allocation report, keyed by output name."""
    out = {"s21": gate(label_array, "S21", F.lit("100%"))}
    for name, (label, pct) in SHARE_GATES.items():
        out[name] = gate(label_array, label, F.col(pct).cast("string"))
    return out

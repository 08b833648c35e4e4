"""Label-document audits against straightforward Python over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lodgekit.functions.labels import (
    array_depth,
    decode,
    extract_first_label,
    extract_label_paths,
    extract_labels,
)
from lodgekit.plans import documents

from . import bruteforce
from .helpers import as_counter, assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rules(source):
    return bruteforce.load(source, "allocation_rules")


def test_location_label_list(spark, source, rules):
    expected = [(r["id"], r["location"], extract_labels(r["location"])) for r in rules]
    assert_same_rows(rows_of(documents.location_label_list(spark, source)), as_counter(expected))


def test_booking_label_list(spark, source, rules):
    expected = [(r["id"], r["booking_type"], extract_labels(r["booking_type"])) for r in rules]
    assert_same_rows(rows_of(documents.booking_label_list(spark, source)), as_counter(expected))


def test_location_label_text(spark, source, rules):
    expected = [(r["id"], r["location"], ", ".join(extract_labels(r["location"]))) for r in rules]
    assert_same_rows(rows_of(documents.location_label_text(spark, source)), as_counter(expected))


def test_first_location_type(spark, source, rules):
    expected = [(r["id"], r["location_type"], extract_first_label(r["location_type"])) for r in rules]
    assert_same_rows(rows_of(documents.first_location_type(spark, source)), as_counter(expected))


def test_location_tokens(spark, source, rules):
    expected = [(r["id"], r["location"], bruteforce.tokens_of(r["location"])) for r in rules]
    assert_same_rows(rows_of(documents.location_tokens(spark, source)), as_counter(expected))


def test_location_fan_out(spark, source, rules):
    expected = [
        (r["id"], r["name"], r["location"], t) for r in rules for t in (bruteforce.tokens_of(r["location"]) or [""])
    ]
    assert_same_rows(rows_of(documents.location_fan_out(spark, source)), as_counter(expected))


def test_booking_gates(spark, source):
    assert_same_rows(rows_of(documents.booking_gates(spark, source)), as_counter(bruteforce.booking_gates(source)))


def test_location_label_paths(spark, source, rules):
    docs = {r["location"] for r in rules if r["location"] is not None}
    expected = [(d, p["ordinal"], p["depth"], p["label"]) for d in docs for p in extract_label_paths(d)]
    assert_same_rows(rows_of(documents.location_label_paths(spark, source)), as_counter(expected))


def test_malformed_label_documents(spark, source, rules):
    expected = [
        (r["id"], c, r[c])
        for r in rules
        for c in ["location", "location_type", "booking_type"]
        if r[c] is not None and not decode(r[c])[0]
    ]
    assert_same_rows(rows_of(documents.malformed_label_documents(spark, source)), as_counter(expected))


def test_deep_label_documents(spark, source, rules):
    counts = Counter((c, r[c]) for r in rules for c in ["location", "booking_type"] if r[c] is not None)
    expected = []
    for (c, doc), n in counts.items():
        ok, value = decode(doc)
        if ok and array_depth(value) > 4:
            expected.append((c, doc, array_depth(value), n))
    assert_same_rows(rows_of(documents.deep_label_documents(spark, source)), as_counter(expected))


def test_combined_booking_labels(spark, source):
    assert_same_rows(
        rows_of(documents.combined_booking_labels(spark, source)), as_counter(bruteforce.combined_booking_labels(source))
    )


def test_booking_label_coverage(spark, source, rules):
    kept = bruteforce.not_denied(rules, bruteforce.load(source, "deny_names"))
    counts = Counter(label for r in kept for label in set(extract_labels(r["booking_type"])))
    expected = [(label, n, label in bruteforce.GATES) for label, n in counts.items()]
    assert_same_rows(rows_of(documents.booking_label_coverage(spark, source)), as_counter(expected))


def test_location_spelling_variants(spark, source, rules):
    active = [r for r in rules if r["status"] == "ACTIVE" and r["location"] is not None]
    per_text = Counter(r["location"] for r in active)
    by_labels = defaultdict(list)
    for text in per_text:
        labels = tuple(extract_labels(text))
        if labels:
            by_labels[labels].append(text)
    expected = [
        (list(labels), sorted(texts), sum(per_text[t] for t in texts))
        for labels, texts in by_labels.items()
        if len(texts) >= 2
    ]
    assert_same_rows(rows_of(documents.location_spelling_variants(spark, source)), as_counter(expected))

"""Near-duplicate groups and repeated text against brute force, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodgekit.llm import jaccard_join, repeated_text
from lodgekit.llm.wordhash import mix

ODD = [(9000, None), (9001, ""), (9002, "one"), (9003, "One"), (9004, "a b"), (9005, " \n\t ")]


def _near_copies(count: int) -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    bases = [[draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(150)] for _ in range(3)]
    rows: list[tuple[int, str | None]] = []
    for i in range(count):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 4, 6])):
            words[draw.randrange(150)] = f"x{draw.randrange(40)}"
        rows.append((i, "a line that all of these texts have in common\n" + " ".join(words)))
    return rows + ODD


def _groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    near = defaultdict(set)
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 90 * len(a | b):
                near[i].add(j), near[j].add(i)
    least = {}
    for i in sorted(sets):
        queue = [i]
        while queue:
            at = queue.pop()
            if at not in least:
                least[at] = i
                queue += near[at]
    return {i: (len(s), least[i]) for i, s in sets.items()}


@pytest.mark.parametrize("task_members", [1000, 30])
def test_groups_equal_brute_force(spark, monkeypatch, task_members):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", task_members)
    rows = _near_copies(120)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == _groups(rows)


def test_work_grows_with_a_family_of_near_copies_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", 40)
    draw, written = random.Random(6), []

    def counted(df, folder, write=jaccard_join.materialize):
        table = write(df, folder)
        written[-1] += table.count()
        return table

    monkeypatch.setattr(jaccard_join, "materialize", counted)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    rows = []
    for i in range(480):
        words = list(base)
        for _ in range(draw.randint(1, 7)):
            words[draw.randrange(300)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    for some in (rows[:120], rows):
        written.append(0)
        docs = spark.createDataFrame(some, "doc_id long, text string")
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
        assert got == _groups(some)
    assert written[1] < 6 * written[0]


def _remainders(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        out[i] = (sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_remainders_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 20_000)
    rows = sorted(_near_copies(80) + [(9100, "a" * 300), (9101, "a" * 60), (9102, "a" * 49)])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_text.remove_repeated(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == _remainders(rows)


@pytest.mark.parametrize("similarity", [90, 80])
def test_similar_sets_meet_and_a_shared_passage_is_no_meeting(similarity):
    draw = np.random.default_rng(5)

    def lists(shingles):
        return set(jaccard_join._merged_lists(shingles, mix(shingles), similarity).tolist())

    for n in [*range(4, 40), 63, 64, 65, 120, 127, 128, 300, 1000]:
        for _ in range(20):
            base = np.unique(draw.integers(0, 1 << 64, n, np.uint64))
            gone, new = draw.integers(0, n // 4 + 1, 2)
            other = np.unique(np.concatenate([base[draw.permutation(n)[gone:]], draw.integers(0, 1 << 64, new, np.uint64)]))
            shared = len(np.intersect1d(base, other))
            if gone + new and 100 * shared >= similarity * (n + len(other) - shared):
                assert lists(base) & lists(other)
    passage = draw.integers(0, 1 << 64, 40, np.uint64)
    texts = [lists(np.unique(np.concatenate([passage, draw.integers(0, 1 << 64, 460, np.uint64)]))) for _ in range(50)]
    met = sum(len(a & b) for i, a in enumerate(texts) for b in texts[:i])
    assert met < 25


def test_lists_of_one_pivot_are_joined_while_a_task_can_hold_them(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", 20)
    rows = [(key, doc, pivot, 100) for pivot, members in ((1, 20), (2, 21)) for key in (10 * pivot, 10 * pivot + 1) for doc in range(100, 100 + members)]
    joined = jaccard_join._joint_lists(spark.createDataFrame(rows, "key long, doc_id long, pivot long, n long")).collect()
    keys = {pivot: Counter(r["key"] for r in joined if r["pivot"] == pivot) for pivot in (1, 2)}
    assert keys == {1: {None: 20}, 2: {20: 21, 21: 21}}

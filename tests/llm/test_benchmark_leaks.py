"""Benchmark items in documents against an alignment of every item with every text.

All texts and questions are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from tessera.llm import decontamination

QUESTION = "What is the capital of France?"


def least_edits(item: bytes, text: bytes) -> int:
    """Edits between the item and the substring of the text that is closest to it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            diagonal, row[j] = row[j], min(diagonal + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_match_full_alignment(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz     "
    items = ["".join(rng.choices(letters, k=k)).strip() + "." for k in (50, 64, 90, 130, 200)]
    docs = [None, "", "short"]
    for k in range(60):
        item = list(rng.choice(items))
        for _ in range(rng.randint(0, len(item) // 7)):
            at = rng.randrange(len(item))
            item[at:at + 1] = rng.choice(["", "x", item[at] + "y"])
        docs.append("".join(rng.choices(letters, k=rng.randint(0, 80))) + "".join(item).upper() + "".join(rng.choices(letters, k=rng.randint(0, 80))))
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    found = decontamination.leaks(frame, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    want = set()
    for i, item in enumerate(items):
        budget = min(int(len(item) * 0.1), (len(item) - 8) // 8)
        want |= {(d, i) for d, text in enumerate(docs) if least_edits(item.encode(), (text or "").lower().encode()) <= budget}
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and 10 < len(want) < 60


@pytest.mark.parametrize("text, leaks", [
    (f"Then he asked: {QUESTION} Nobody knew.", True), (QUESTION.upper(), True), ("x " + QUESTION.replace("?", "??"), True),
    ("So what is the capital of Frankonia?", False), ("SomeWhat is the capital of France?", False), ("What is the capital of Spain?", False)])
def test_short_items_are_found_as_whole_copies(spark, text, leaks):
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, "no"), (9, None)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()] == [(1, 7)] * leaks
    assert decontamination.without_leaks(docs, items).count() == 2 - leaks

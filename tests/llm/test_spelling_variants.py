"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from billtrail.llm import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts):
    forms, others = {}, {word: [other for other in counts if near(word, other)] for word in counts}
    for word, found in others.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, counts[word], len(others[word]), counts.get(form)))
    return out


@pytest.fixture(scope="module")
def counts():
    """Made-up words: few stems with many changes, so that halves are shared by many."""
    pick = random.Random(8)
    stems = ["".join(pick.choice("abcé") for _ in range(pick.randint(7, 12))) for _ in range(12)] + ["a" * 9, "ab" * 40]
    words = {}
    for stem in stems:
        words[stem] = 5000
        for _ in range(40):
            letters = list(pick.choice([stem, *words]))
            for _ in range(pick.randint(1, 2)):
                place = pick.randrange(len(letters))
                letters[place:place + pick.randint(0, 1)] = pick.choice(["", "a", "é", "ÿ"])
            if len(letters) >= 7:
                words.setdefault("".join(letters), pick.choice([2, 3, 40, 400]))
    return words


@pytest.mark.parametrize("cell", [spelling_variants.CELL, 90])
def test_variants_equal_brute_force(spark, counts, monkeypatch, cell):
    monkeypatch.setattr(spelling_variants.near_pairs, "__defaults__", (cell,))
    monkeypatch.setattr(spelling_variants, "BLOCK", 100)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    table = spelling_variants.group_variants(words)
    assert table.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in table.collect()]
    assert len(rows) == len(counts) and set(rows) == by_hand(counts)


def test_words_of_documents(spark):
    texts = ["Legislature legislature LEGISLATURE", "legislature " * 30, "legislatre, Legislatre", "ÉCOLIERS écoliers",
             None, "", "short words only", "legislature2legislature", "écoliers"]
    documents = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    assert set(map(tuple, spelling_variants.group_document_words(documents).collect())) == {
        ("legislature", None, "legislature", 35, 1, None),
        ("legislatre", "legislature", "legislature", 2, 1, 35),
        ("écoliers", None, "écoliers", 2, 0, None)}
    assert spelling_variants.group_document_words(documents.limit(0)).count() == 0

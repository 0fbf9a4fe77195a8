"""Near duplicates, repeated passages and benchmark items against brute force."""

import random
import re

import pytest

from billtrail.llm import contamination, near_duplicates, repeated_passages
from billtrail.llm.components import components

SCHEMA = "doc_id long, text string, node string, low int"


def words(pick, count):
    return ["".join(pick.choice("abcdef") for _ in range(4)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with few and many changes, shared passages, and odd rows."""
    pick = random.Random(2)
    texts = []
    passage = words(pick, 70)
    for _ in range(12):
        base = words(pick, pick.randint(30, 160))
        texts.append(base)
        for _ in range(pick.randint(0, 6)):
            copy = list(base)
            for _ in range(pick.randint(0, 6)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(copy)
        texts.append(words(pick, 20) + passage[pick.randint(0, 15):] + words(pick, 20))
    texts = [" ".join(text) for text in texts] + ["", None, None, "  \n ", "one two", "One TWO", "one two three",
                                                  " ".join(words(pick, 6000)), "same " * 200, "same " * 190]
    pick.shuffle(texts)
    return [(3 * i, text, "extra", 1) for i, text in enumerate(texts)]


def groups_by_hand(rows):
    sets = {}
    for name, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[name] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {name: name for name in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {name: low if r == high else r for name, r in root.items()}
    return {name: (len(sets[name]), root[name], name == root[name]) for name in sets}


@pytest.mark.parametrize("cell_sets", [2000, 3])
def test_near_duplicate_groups(spark, rows, monkeypatch, cell_sets):
    monkeypatch.setattr(near_duplicates.verified_links, "__defaults__", (cell_sets, 1))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == groups_by_hand(rows)


def test_one_document_of_each_group_stays(spark, rows):
    documents = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    kept = near_duplicates.one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [n for n, g in groups_by_hand(rows).items() if g[2]]
    assert near_duplicates.one_of_each(documents.limit(0)).count() == 0


def test_repeated_passages(spark, rows):
    whole, cut = repeated_passages.repeated_passages(spark.createDataFrame(rows, SCHEMA))
    cut = {row.doc_id: (row.n_removed, row.kept_text) for row in cut.collect()}
    seen, removals = set(), 0
    for row in whole.orderBy("doc_id").collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id) or ""
        parts = text.split()
        windows = [tuple(parts[i:i + 50]) for i in range(len(parts) - 49)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(50)}
        seen.update(windows)
        kept = " ".join(word for i, word in enumerate(parts) if i not in gone)
        expected = (len(gone), kept)
        assert ((row.n_words, "") if row.copied else cut.get(row.doc_id, (0, " ".join(parts)))) == expected
        removals += bool(gone)
    assert removals > 10


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5)]
    found = {row.node: row.root for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 30)}


def test_edit_distance_to_the_nearest_stretch():
    pick = random.Random(3)
    for _ in range(500):
        item, text = ("".join(pick.choice("abc") for _ in range(pick.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != other)))
            row = new
        assert contamination.Pattern(0, item, 8).distance(text) == min(row)


def test_benchmark_items_are_found_with_small_changes(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge."
    documents = spark.createDataFrame([
        (1, f"Before. {item} After.", "x", 1), (2, item.upper().replace(" ", "  "), "x", 1),
        (3, "Intro " + item.replace("seven", "eleven"), "x", 1), (4, "a quick brown fox and a lazy dog", "x", 1),
        (5, None, "x", 1), (6, "", "x", 1), (7, "word " * 30000 + item, "x", 1)], SCHEMA)
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (10, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(documents, benchmark).collect()}
    assert {(d, i) for d, i, _ in found} == {(1, 10), (2, 10), (3, 10), (7, 10)} and (1, 10, 0) in found
    assert sorted(r.doc_id for r in contamination.without_benchmark(documents, benchmark).collect()) == [4, 5, 6]
    assert contamination.contaminated(documents, benchmark.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    chinese = "水在标准大气压下加热到一百摄氏度时会沸腾并变成水蒸气"
    texts = ["Q: Who discovered radium? A: Curie", "who discovered radiums", "他问：" + chinese + "。", "who discovered, radium",
             "首都是哪里", "“Radium”", "who discovered radio", "水在标准大气压下加热到一百摄氏度时会沸腾，并变成水蒸气"]
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(10, "Who discovered radium?"), (11, chinese), (12, "首都"), (13, "radium"), (14, "?!")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(documents, benchmark).collect()}
    assert found == {(0, 10, 0), (3, 10, 0), (2, 11, 0), (7, 11, 1), (4, 12, 0), (0, 13, 0), (3, 13, 0), (5, 13, 0)}

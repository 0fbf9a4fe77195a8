"""Test items of a benchmark that stand in training documents, small changes included.

An item counts as found where a document holds a stretch within ``ERRORS``
percent of the item's length in single-character edits.  If an item is split
into one piece more than it may have edits, one piece at least is untouched in
any such stretch.  So all pieces of all items are looked for in one pass over
each text, and only around their places is the edit distance worked out, with
one machine operation per text character for all of the item's characters.
Items of fewer than ``LEAST_WORDS`` words resemble too many other phrases, so
they count only where they stand unchanged and as whole words.

Texts are compared in lower case with ASCII punctuation and white space as
single spaces.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.tables import stored, without_rows

ERRORS = 8               # percent of an item's characters
LEAST_WORDS = 5          # shorter items must stand unchanged and as whole words
BLOCK_CHARS = 1_000_000  # item characters that one pass looks for

# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# Each character of those scripts counts as a word.
_WORDS = re.compile(f"[{_UNSPACED}]|[^ {_UNSPACED}]+")
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return b" ".join(text.lower().encode().translate(_SPACED).split()).decode()


def _joined(left: str, right: str) -> bool:
    """Whether two neighbouring characters belong to one word."""
    return all(unicodedata.category(c)[0] in "LMN" and not re.match(f"[{_UNSPACED}]", c) for c in (left, right))


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether the stretch of ``text`` neither starts nor ends inside a word."""
    return not (start > 0 and _joined(text[start - 1], text[start])
                or end < len(text) and _joined(text[end - 1], text[end]))


class Pattern:
    """One item prepared for the bit-parallel edit distance."""

    def __init__(self, name, text: str, errors: int):
        self.name, self.text = name, text
        self.short = len(_WORDS.findall(text)) < LEAST_WORDS
        self.budget = 0 if self.short else len(text) * errors // 100
        self.masks: dict[str, int] = {}
        for place, letter in enumerate(text):
            self.masks[letter] = self.masks.get(letter, 0) | 1 << place

    def pieces(self) -> Iterator[tuple[int, str]]:
        """One piece more than the item may have edits, with the place where each starts."""
        parts = self.budget + 1
        cuts = [len(self.text) * part // parts for part in range(parts + 1)]
        for low, high in zip(cuts, cuts[1:]):
            yield low, self.text[low:high]

    def distance(self, text: str) -> int:
        """Fewest edits between the item and any stretch of ``text``.

        ``up`` and ``down`` hold, one bit per item character, where the column
        of edit distances rises or falls by one.
        """
        every = (1 << len(self.text)) - 1
        last = 1 << len(self.text) - 1
        up, down, now = every, 0, len(self.text)
        best, masks = now, self.masks
        for letter in text:
            equal = masks.get(letter, 0)
            level = (((equal & up) + up) ^ up) | equal | down
            rises, falls = down | (every & ~(level | up)), up & level
            if rises & last:
                now += 1
            elif falls & last:
                now -= 1
                best = min(best, now)
            rises, falls = rises << 1 & every, falls << 1 & every
            equal |= down
            up, down = falls | (every & ~(equal | rises)), rises & equal
        return best


def find_items(text: str, automaton) -> Iterator[tuple[Pattern, int, int]]:
    """Items in a plain text with their fewest edits and a character near their start."""
    tried: dict[int, list[int]] = {}
    best: dict[int, tuple[Pattern, int, int]] = {}
    for end, found in automaton.iter(text) if len(automaton) else ():
        for pattern, low, length in found:
            start = end + 1 - length - low
            if pattern.short:
                if id(pattern) not in best and whole_words(text, start, end + 1):
                    best[id(pattern)] = pattern, 0, start
                continue
            starts = tried.setdefault(id(pattern), [])
            if starts and abs(starts[-1] - start) <= pattern.budget:
                continue
            starts.append(start)
            # Twice the budget leaves room for a start that other pieces put a little off.
            near = text[max(0, start - 2 * pattern.budget):start + len(pattern.text) + 2 * pattern.budget]
            edits = 0 if pattern.text in near else pattern.distance(near)
            if edits <= pattern.budget and edits < best.get(id(pattern), (pattern, edits + 1))[1]:
                best[id(pattern)] = pattern, edits, max(0, start)
    yield from best.values()


def _search(documents: DataFrame, items: list[tuple[int, str]], errors: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for name, text in items:
            pattern = Pattern(name, text, errors)
            for low, piece in pattern.pieces():
                automaton.add_word(piece, [*automaton.get(piece, []), (pattern, low, len(piece))])
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(0), batch.column(1)):
                if text.is_valid:
                    words = plain(text.as_py())
                    rows += [(name.as_py(), pattern.name, edits, words.count(" ", 0, start))
                             for pattern, edits, start in find_items(words, automaton)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                             ["doc_id", "item_id", "edits", "near_word"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "doc_id bigint, item_id bigint, edits bigint, near_word bigint")


def contaminated(documents: DataFrame, benchmark: DataFrame, errors: int = ERRORS) -> DataFrame:
    """Every pair of a document and an item that stands in it.

    Columns: ``doc_id``, ``item_id``, ``edits`` (fewest, over all places) and
    ``near_word`` (number of the word, from 0, about where that place starts).
    Items are taken in blocks of at most about ``BLOCK_CHARS`` characters, each
    with its own pass over the documents, so a benchmark may have any size.
    Null texts hold nothing, and items without any word are not looked for.
    Repeated documents give repeated rows; items that share an
    ``item_id`` count as one row each.
    """
    texts = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text")
    total = texts.agg(F.sum(F.length("text"))).head()[0] or 0
    count = total // BLOCK_CHARS + 1
    found = []
    for block in range(count):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        items = [(row["item_id"], plain(row["text"])) for row in rows]
        found.append(_search(documents, [item for item in items if item[1]], errors))
    return reduce(DataFrame.union, found)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    leaks = contaminated(documents, benchmark).select("doc_id").distinct()
    return without_rows(documents, stored(leaks, "leaks"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

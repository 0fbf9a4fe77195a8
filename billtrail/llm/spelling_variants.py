"""Spelling variants of a collection's words, by a bit-sliced index of letter positions.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is a near word that occurs much more often.

The words of a cell are numbered, and for every position and letter one bitset
tells which of them have that letter there.  A word is compared with the whole
cell by walking over its letters: one bitset keeps the words without an error
so far, one those with a replaced letter, and one those with a letter too many,
which are looked up one position further on.  Each step handles 64 words per
machine word, and many words walk at once.

Which words meet in a cell follows from the pigeonhole principle: cut the
shorter of two near words in halves, and one half stands unchanged at the same
end of the other word.  So every word is dealt by its halves.  Words that share
a very common half are dealt over a grid of cells in which each two of them
meet once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtrail.llm.tables import stored

LEAST_LENGTH, LEAST_COUNT = 7, 2
LETTERS = f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}"
TIMES = 10               # a form occurs at least so many times as often as its variants
CELL = 1 << 16           # letters in a cell, give or take the hash and a word longer than that
BLOCK = 8192             # most words in one index
TOGETHER = 1 << 15       # machine words in each bitset operation, which bounds a walk's memory

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR = "word string, n bigint, near string, near_n bigint"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z; all other letters stay."""
    return F.when(text == F.lower(text), text).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words that are long and frequent enough."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.select(lower_ascii(F.col("word")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def deal(words: DataFrame, cell: int = CELL) -> DataFrame:
    """Every word once for each cell in which it may meet a near word.

    Columns beside the word's: ``short``, the length of the shorter word of
    the pairs wanted; ``front``, whether they share the first half or the
    last; ``bin`` and ``mixed``, which tell the cell; and ``home``, the word's
    own part of a common half.
    """
    length = F.length("word")
    halves = [F.struct(short.alias("short"), F.lit(front).alias("front"),
                       (F.substring("word", F.lit(1), F.floor(short / 2).cast("int")) if front else
                        F.substring("word", length - short + F.floor(short / 2).cast("int") + 1, length)).alias("half"))
              for short in (length, length - 1) for front in (True, False)]
    dealt = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    dealt = dealt.where(F.col("short") >= LEAST_LENGTH)
    cells = F.ceil(F.count("*") * F.col("short") / cell)
    common = (dealt.groupBy("short", "front", "half").agg(cells.alias("parts")).where(F.col("parts") > 1))
    sizes = dealt.groupBy("short", "front").agg(cells.alias("bins"))  # one row for each length and end
    dealt = (dealt.join(common, ["short", "front", "half"], "left").join(F.broadcast(sizes), ["short", "front"])
             .withColumn("home", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1)))))
    # Any two parts of a common half meet in a cell of their own, and each part in one by itself.
    grid = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("half", F.least("home", other), F.greatest("home", other)).alias("bin"),
        (other != F.col("home")).alias("mixed")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("half"), F.col("bins")).alias("bin"), F.lit(False).alias("mixed")))
    return dealt.select("word", "n", "short", "front", "home", F.inline(
        F.when(F.col("parts").isNotNull(), grid).otherwise(alone)).alias("bin", "mixed"))


class PositionIndex:
    """Bitsets over words of length ``short`` and one more: who has which letter where."""

    def __init__(self, letters: np.ndarray, longer: np.ndarray, short: int):
        """``letters`` has a row per word, with 0 after the end of the shorter ones."""
        count = len(letters)
        self.short, self.width = short, -(-count // 64)
        self.keys, rows = np.unique(letters + (np.arange(short + 1) << 8), return_inverse=True)
        self.table = np.zeros((len(self.keys) + 1, self.width), np.uint64)  # the last row is for letters nobody has
        word = np.repeat(np.arange(count), short + 1)
        bit = np.left_shift(np.uint64(1), (word % 64).astype(np.uint64))
        np.bitwise_or.at(self.table, (rows.ravel(), word // 64), bit)
        self.longer = np.packbits(np.pad(longer, (0, self.width * 64 - count)), bitorder="little").view(np.uint64)
        self.all = np.packbits(np.arange(self.width * 64) < count, bitorder="little").view(np.uint64)

    def rows(self, letters: np.ndarray, position: int) -> np.ndarray:
        """The bitsets of one letter per word asked for, at one position."""
        keys = letters.astype(np.int64) + (position << 8)
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.table[np.where(self.keys[found] == keys, found, len(self.keys))]

    def near(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: a word asked for, of length ``short``, and a word of the index with one error."""
        same = np.tile(self.all, (len(letters), 1))
        replaced, inserted = np.zeros_like(same), np.zeros_like(same)
        for i in range(self.short):
            here, ahead = self.rows(letters[:, i], i), self.rows(letters[:, i], i + 1)
            inserted = (inserted | same) & ahead
            replaced = (replaced & here) | (same & ~here)
            same &= here
        found = (replaced & ~self.longer) | ((inserted | same) & self.longer)
        asked, block = np.nonzero(found)
        bits = np.unpackbits(found[asked, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        return asked[row], 64 * block[row] + bit


def letter_rows(words: list[str], width: int) -> np.ndarray:
    """The words' letters as numbers, one row per word, filled up with 0."""
    flat = np.frombuffer("".join(word.ljust(width, "\0") for word in words).encode("latin-1"), np.uint8)
    return flat.reshape(len(words), width)


def near_words(cell: pa.Table) -> pa.Table:
    """Pairs of near words in one cell, each pair in this cell only, the shorter word first."""
    short, front = cell["short"][0].as_py(), cell["front"][0].as_py()
    words, counts = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
    home, mixed = cell["home"].to_numpy(), cell["mixed"][0].as_py()
    letters = letter_rows(words, short + 1)
    longer = letters[:, short] > 0
    asked = np.flatnonzero(~longer)
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    # Words are indexed in blocks, so that even very long ones need a bounded table.
    step = max(1, min(BLOCK, (1 << 23) // (short + 1)))
    for low in range(0, len(words), step):
        index = PositionIndex(letters[low:low + step], longer[low:low + step], short)
        many = max(1, TOGETHER // index.width)
        for start in range(0, len(asked), many):
            some = asked[start:start + many]
            a, b = index.near(letters[some])
            pairs.append((some[a], low + b))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    half = short // 2
    ends = letters[b][:, half:short] == letters[a][:, half:short]
    shifted = letters[b][:, half + 1:] == letters[a][:, half:short]
    same_front = (letters[a][:, :half] == letters[b][:, :half]).all(axis=1)
    same_back = np.where(longer[b], shifted.all(axis=1), ends.all(axis=1))
    # A pair that shares both halves counts where the first halves meet; parts of a grid meet in one cell.
    keep = same_front if front else same_back & ~same_front
    keep &= longer[b] | (a < b)
    if mixed:
        keep &= home[a] != home[b]
    a, b = a[keep], b[keep]
    return pa.table({"word": pa.array(words[a], pa.string()), "n": counts[a],
                     "near": pa.array(words[b], pa.string()), "near_n": counts[b]})


def near_pairs(words: DataFrame, cell: int = CELL) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all pairs of near words, each in both orders."""
    pairs = deal(words, cell).groupBy("short", "front", "bin", "mixed").applyInArrow(near_words, _PAIR)
    turned = [F.col(name).alias(to) for name, to in zip(["near", "near_n", "word", "n"], pairs.columns)]
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), F.struct(*turned))))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last form that following ``form`` leads to.

    Each turn doubles the steps taken.  As a form occurs much more often than
    its variants, chains are short and never lead back.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "word-roots")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Form and root of every word.

    ``words`` has distinct ``word`` of Latin letters and ``n``, how often it
    occurs.  Columns: ``word``; ``form``, its most frequent near word (of
    equally frequent ones the first in code-point order) if that occurs at
    least ``times`` times as often, else null; ``root``, the last word that
    forms lead to, or the word itself; ``n``; ``n_near``, how many near words
    it has; ``form_n``, how often the form occurs.
    """
    near = near_pairs(words).groupBy("word").agg(
        F.first("n").alias("n"), F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(enough, F.col("best.form")).alias("form"),
                              F.when(enough, -F.col("best.less")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))


def group_document_words(documents: DataFrame) -> DataFrame:
    """Variants among the words of ``documents``, which has a column ``text``; see ``group_variants``.

    Words are runs of Latin letters with A-Z in lower case that are long and
    frequent enough.  Null and empty texts have no words, and repeated rows
    count repeatedly.  Other columns are not read.
    """
    return group_variants(stored(count_words(documents), "words"))

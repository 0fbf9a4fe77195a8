"""License notices in texts, found by set containment and by fixed phrases.

A template is the wording of a notice.  ``license_matches`` finds every stretch
of a text that holds at least the given share of a template's distinct words,
in any order and across line breaks, and is at most ``STRETCH`` times as long
as the template.  It compares all stretches with all templates exactly, but
looks at few of them:

- all template words are put in one order, those that are rarest in the whole
  collection first;
- a stretch can only reach the share if it holds one of a template's first
  words in that order (prefix filter), and enough words at all (length filter);
- after each word in that order, stretches that the words left cannot bring to
  the share are dropped (positional filter).

Fixed phrases count wherever their words stand one after another.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
taken as a-z.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.words import LETTER_WORDS, WordTable, blocks, word_table

PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification,"
            " are permitted provided that the following conditions are met"),
]
# Share of a template's distinct words that a notice must hold.
CONTAINMENT = 0.9
# Most words of a notice, as a multiple of its template's: room for names, comment marks and other insertions.
STRETCH = 2

MATCHES = ("doc_id bigint, n_words bigint, phrases array<struct<label:string,start:bigint>>, "
           "notices array<struct<label:string,line:bigint,containment:double>>")


def _hashes(text: str) -> np.ndarray:
    return word_table(pa.array([text]), LETTER_WORDS, lower=True).hashes


@dataclass
class Template:
    label: str
    words: np.ndarray   # distinct word hashes, rarest first
    least: int          # words a notice must share
    longest: int        # words a notice may have

    def stretches(self, table: WordTable, places: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, last word and number of shared words of all stretches that match.

        ``places`` has the places of every template word in ``table``.  There is
        one stretch for each first word, as short as its shared words allow.
        """
        found = [places[word] for word in self.words.tolist()]
        rare = np.sort(np.concatenate(found[:len(found) - self.least + 1]))
        start = np.sort(np.concatenate(found)) if len(rare) else rare
        stop = np.minimum(start + self.longest, table.first[np.searchsorted(table.first, start, "right")])
        near = np.append(rare, len(table.hashes))[np.searchsorted(rare, start)]
        kept = (near < stop) & (stop - start >= self.least)
        start, stop = start[kept], stop[kept]
        last, shared = start.copy(), np.zeros(len(start), np.int64)
        for left, at in zip(range(len(found) - 1, -1, -1), found):
            following = np.append(at, len(table.hashes))[np.searchsorted(at, start)]
            inside = following < stop
            shared += inside
            last = np.where(inside, np.maximum(last, following), last)
            kept = shared + left >= self.least
            start, stop, last, shared = start[kept], stop[kept], last[kept], shared[kept]
        return start, last, shared


def _apart(start: np.ndarray, last: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int]]:
    """First word and shared words of stretches that do not overlap: those with most shared words, then the first."""
    # Of stretches that end with the same word and share as many, only the shortest has no stray words in front.
    tight = np.append((last[1:] != last[:-1]) | (shared[1:] != shared[:-1]), True)[:len(start)]
    start, last, shared = start[tight], last[tight], shared[tight]
    taken: set[int] = set()
    for i in np.lexsort((start, -shared)).tolist():
        words = range(int(start[i]), int(last[i]) + 1)
        if taken.isdisjoint(words):
            taken.update(words)
            yield int(start[i]), int(shared[i])


def _places(table: WordTable, words: np.ndarray) -> dict[int, np.ndarray]:
    """Places of each of the sorted, hashed ``words`` in ``table``."""
    at = np.minimum(np.searchsorted(words, table.hashes), len(words) - 1)
    known = np.flatnonzero(words[at] == table.hashes)
    known = known[np.argsort(at[known], kind="stable")]
    ends = np.searchsorted(at[known], np.arange(len(words) + 1))
    return {word: known[low:high] for word, low, high in zip(words.tolist(), ends, ends[1:])}


def word_frequencies(documents: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of the hashed ``words`` stands in ``documents``."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(words), np.int64)
        for batch in batches:
            texts = batch.column(0)
            for low, high in blocks(texts):
                table = word_table(texts.slice(low, high - low), LETTER_WORDS, lower=True)
                totals += [len(at) for at in _places(table, words).values()]
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(words)), "n": totals})

    counted = (documents.select("text").mapInArrow(count, "word bigint, n bigint")
               .groupBy("word").agg(F.sum("n").alias("n")).collect())
    frequency = dict.fromkeys(words.tolist(), 0)
    return frequency | {int(words[row.word]): row.n for row in counted}


def license_matches(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                    phrases: Sequence[tuple[str, str]] = PHRASES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Phrases and notices of every document.

    Columns: ``doc_id``, ``n_words``, ``phrases`` (label and number of the
    first word, from 0) and ``notices`` (label, line from 0 on which it starts and
    share of the template's words found).  Of notices of one template that
    overlap, the one with the largest share counts.  A null text counts as empty, repeated rows give
    repeated rows, and other columns are not read.  Templates are wordings
    given by the caller, not data, and travel with the job.
    """
    wordings = [(label, _hashes(text)) for label, text in templates]
    vocabulary = np.unique(np.concatenate([words for _, words in wordings]))
    frequency = word_frequencies(documents, vocabulary)
    ranked = []
    for label, words in wordings:
        distinct = sorted(set(words.tolist()), key=lambda w: (frequency[w], w))
        ranked.append(Template(label, np.array(distinct, np.uint64),
                               max(1, math.ceil(containment * len(distinct) - 1e-9)), STRETCH * len(words)))
    sought = [(label, _hashes(text)) for label, text in phrases]

    def phrase_places(table: WordTable) -> Iterator[tuple[int, str, int]]:
        for label, phrase in sought:
            last = len(phrase) - 1
            starts = np.flatnonzero(table.hashes[last:] == phrase[last])
            for place in range(last):
                starts = starts[table.hashes[starts + place] == phrase[place]]
            rows = np.searchsorted(table.first, starts, "right") - 1
            inside = starts + last < table.first[rows + 1]
            for row, start in zip(rows[inside].tolist(), starts[inside].tolist()):
                yield row, label, start - int(table.first[row])

    def notice_places(table: WordTable) -> Iterator[tuple[int, str, int, float]]:
        places = _places(table, vocabulary)
        for template in ranked:
            for start, shared in _apart(*template.stretches(table, places)):
                row = int(np.searchsorted(table.first, start, "right")) - 1
                yield row, template.label, start, shared / len(template.words)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for low, high in blocks(texts):
                part = texts.slice(low, high - low)
                table = word_table(part, LETTER_WORDS, lower=True)
                found, notices = ([[] for _ in range(high - low)] for _ in range(2))
                for row, label, start in phrase_places(table):
                    found[row].append({"label": label, "start": start})
                for row, label, start, share in notice_places(table):
                    before = table.data[table.at[row]:table.start[start]]
                    notices[row].append({"label": label, "line": int(np.count_nonzero(before == 10)),
                                         "containment": share})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low), pa.array(np.diff(table.first)),
                    pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
                    pa.array(notices, pa.list_(pa.struct([("label", pa.string()), ("line", pa.int64()),
                                                          ("containment", pa.float64())])))],
                    ["doc_id", "n_words", "phrases", "notices"])

    return documents.select("doc_id", "text").mapInArrow(match, MATCHES)


def license_summary(matches: DataFrame) -> DataFrame:
    """One line per document: how often and where phrases stand, all labels, and the best share found."""
    def labels(*lists):
        named = [F.transform(found, lambda match: match["label"]) for found in lists]
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*named))), ",")

    starts = F.transform("phrases", lambda match: match["start"])
    shares = F.transform("notices", lambda match: match["containment"])
    return matches.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_summary(license_matches(spark.read.parquet(f"{tables_dir}/documents.parquet")))

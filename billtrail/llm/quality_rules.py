"""Quality rules for documents as one short-circuit cascade of column expressions.

Each rule names the documents it rejects.  On a sample, ``order_rules`` times
every rule and counts what it rejects, and puts the rules with the most
rejections per second first.  ``rejected_by`` then tries them in that order
and stops at the first that rejects, so dear rules run only on what cheap ones
left over.  The order decides how long a run takes and which rule is named,
never whether a document is kept.

Rules read measures of the text, which are column expressions too, so
everything stays inside the JVM and nothing is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.session import new_output_dir

# White space that separates words.
SPACE = " \t\n\x0b\f\r"
# Length of the word windows whose repeats count as repetition.
WINDOW = 8
# Documents on which the rules are timed.
SAMPLE_ROWS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), lambda once: body(once))[0]  # a second parameter would get the index


def words_of(text: Column) -> Column:
    """Runs of anything but white space, in order; none for a null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t-\r]+"))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of words which the same text holds twice or more."""
    def covered(hashes: Column) -> Column:
        # Equal windows lie side by side once sorted by hash; their places,
        # in order, give the words they cover.
        def places(ranked: Column) -> Column:
            twice = F.filter(ranked, lambda pair, i: (pair["h"] == F.get(ranked, i - 1)["h"])
                             | (pair["h"] == F.get(ranked, i + 1)["h"]))
            return F.array_sort(F.transform(twice, lambda pair: pair["i"]))

        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            let(ranked, places), start,
            lambda seen, at: F.struct(
                (seen["n"] + at + window - F.greatest(seen["end"], at)).alias("n"),
                (at + window).alias("end")),
            lambda seen: seen["n"])

    def count(word_hashes: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(word_hashes) - (window - 1)),
                             lambda i: F.xxhash64(F.slice(word_hashes, i, window)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(words) <= window, 0).otherwise(
        let(F.transform(words, lambda word: F.xxhash64(word)), count)).cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint")


def symbols(text: Column) -> Column:
    """Number of characters that are markup or filler rather than prose."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("bigint")


def measures_of(text: Column) -> dict[str, Column]:
    """Every measure as an expression of its own, computed only where a rule asks for it."""
    words = words_of(text)
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "n_symbols": symbols(text),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": let(words, repeated_words),
    }


Rule = Callable[[Mapping[str, Column]], Column]

BASE_RULES: dict[str, Rule] = {
    "too_few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda m: 10 * m["n_symbols"] > m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > m["n_words"],
}


def order_rules(documents: DataFrame, rules: Mapping[str, Rule] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second of work first.

    The sample is at most ``sample_rows`` documents, written once so that the
    timings hold the rules' own work.  Ties keep the given order.
    """
    spark = documents.sparkSession
    stored = new_output_dir(spark, "quality-sample")
    documents.select("text").limit(sample_rows).write.parquet(stored)
    sample = spark.read.parquet(stored)
    measures = measures_of(F.col("text"))
    gain = {}
    for name, rule in {"": lambda m: F.col("text").isNull(), **rules}.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(measures))).head()[0]
        gain[name] = rejected, time.perf_counter() - began
    _, idle = gain.pop("")
    return sorted(rules, key=lambda name: -gain[name][0] / max(gain[name][1] - idle, 1e-3))


def rejected_by(measures: Mapping[str, Column], order: list[str], rules: Mapping[str, Rule] = RULES) -> Column:
    """Name of the first rule in ``order`` that rejects a document; null if all pass."""
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name](measures), name)
    return verdict if order else F.lit(None).cast("string")


def keep_good(documents: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.  Null and empty texts go."""
    measures = measures_of(F.col("text"))
    return documents.where(rejected_by(measures, order_rules(documents, rules), rules).isNull())


def measured_documents(documents: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Columns: ``doc_id``, the measures, ``base_failed`` (too short or too
    repetitive), ``kept`` and ``rejected_by``.  A null text has no words and
    fails.  Repeated rows give repeated rows; columns other than ``doc_id``
    and ``text`` are not read.
    """
    order = order_rules(documents, rules)
    text = F.coalesce("text", F.lit(""))
    of_words = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    measured = documents.select(
        "doc_id", of_words.alias("of_words"), symbols(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines")).select(
        "doc_id", "of_words.n_words", "of_words.word_chars", "n_symbols", "n_dup_lines",
        "of_words.n_repeat_words")
    measures = {name: F.col(name) for name in measured.columns[1:]}
    base = F.lit(False)
    for rule in BASE_RULES.values():
        base = base | rule(measures)
    return (measured.withColumns({"base_failed": base, "rejected_by": rejected_by(measures, order, rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
            .select(*measured.columns, "base_failed", "kept", "rejected_by"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measured_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Secrets in texts: fixed patterns, and strings that look random.

The fixed patterns find assignments to names such as ``password``, access key
ids and long hexadecimal strings.  Beyond them, two Markov models of character
pairs, one of random strings and one of ordinary words and identifiers, are
compared: a long token is a secret when its log-likelihood ratio passes a
threshold.  Both models are counted from a labelled sample.

Everything is a column expression, so texts never leave the JVM and nothing is
shuffled.  Places are in code points with exclusive ends.  They come from
cutting a text at its matches: the lengths of the pieces between matches and
of the matches add up to each match's place.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.tables import free_name

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# A run of these characters matches as a whole, so asking for its least length
# in the pattern finds the same places as dropping shorter runs afterwards.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ["assign", "access", "hex", "random"]

# Characters the models tell apart; all others share one place.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-="
# Log-likelihood ratio from which a token counts as random; random strings of
# 20 characters and more pass it, identifiers put together from words do not.
THRESHOLD = 30.0
# Documents and random strings the models are counted from.
SAMPLE_ROWS = 2000
# Groups of sources that have equal shares in the sample.
SOURCE_GROUPS = 64
# What ruled lines and placeholders repeat.
RULES = ["-", "_", "+", "/", "-+", "_-", "x", "X"]

SPANS = "array<struct<start:int,kind:int,end:int>>"
# Matches whose places are gathered in one array, and characters that a text is cut into for masking.
STRETCH = 128
CUT = 4096


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str = SPANS) -> Column:
    """What ``step`` makes of each item from left to right, given a place that it moves on, in one array.

    ``step(at, item)`` returns the next place and an array.  Adding to an
    array copies it, so results gather in short arrays that are put together
    at the end: the work stays in proportion to the number of items.
    """
    none = F.array().cast(kind)

    def one(seen: Column, item: Column) -> Column:
        at, made = step(seen["at"], item)
        return F.struct(at.alias("at"), F.concat(seen["made"], made).alias("made"))

    def stretch(seen: Column, first: Column) -> Column:
        walked = F.aggregate(F.slice(items, first + 1, STRETCH),
                             F.struct(seen["at"].alias("at"), none.alias("made")), one)
        return _with(walked, lambda part: F.struct(
            part["at"].alias("at"), F.concat(seen["made"], F.array(part["made"])).alias("made")))

    return F.aggregate(F.sequence(F.lit(0), F.size(items), F.lit(STRETCH)),
                       F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("made")),
                       stretch, lambda seen: F.flatten(seen["made"]))


def _matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Places of all matches of ``pattern`` from left to right, without those that ``keep`` refuses."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")),
                      lambda piece: piece["match"].isNotNull())

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        return end, span if keep is None else F.when(keep(piece["match"]), span).otherwise(F.array().cast(SPANS))

    return F.when(text.rlike(pattern), _with(pieces, lambda all_pieces: _walk(all_pieces, place))).otherwise(
        F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then by kind."""
    return F.array_sort(F.concat(
        _matches(text, ASSIGN, "assign", lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6),
        _matches(text, ACCESS, "access"),
        _matches(text, HEX, "hex")))


def _place(character: Column | str) -> Column:
    """Place of a character in ``LETTERS``, counted from 1; 0 for any other character."""
    return F.position(F.col(character) if isinstance(character, str) else character, F.lit(LETTERS))


def sample_of_sources(documents: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` texts at most from all parts of ``documents``, the same ones in every run.

    If there is a column ``source``, small sources have as large a share as big
    ones, as far as they have documents.
    """
    group = F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)) if "source" in documents.columns else F.lit(0)
    counts = {row["group"]: row["count"] for row in documents.groupBy(group.alias("group")).count().collect()}
    shares = F.array(*[F.lit(rows / len(counts) / counts[i] if i in counts else 0.0) for i in range(SOURCE_GROUPS)])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return documents.where(drawn < F.get(shares, group.cast("int"))).select("text")


def labelled_tokens(documents: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """A sample of ``token`` and ``random``: words of about ``rows`` documents and as many random strings.

    Ordinary tokens are the words themselves, identifiers built from
    neighbouring words in the usual ways (camel case, underscores, hyphens,
    paths, upper-case constants), dates and ruled lines.  Words that a fixed pattern matches are left out.  The random
    strings are digests of running numbers in lower and upper hexadecimal
    digits, base 64 and its URL-safe form.
    """
    spark = documents.sparkSession
    plain = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{2,}"), F.lit(0)),
                     lambda word: ~word.rlike(f"{ACCESS}|{HEX}|[0-9]{{6,}}|=.{{6,}}"))
    pairs = F.arrays_zip(plain.alias("word"), F.slice(plain, 2, 1 << 30).alias("next"))
    joined = F.transform(pairs, lambda pair, i: F.get(F.array(
        pair["word"], F.concat(F.initcap(pair["word"]), F.initcap(pair["next"])),
        *[F.concat_ws(mark, pair["word"], pair["next"]) for mark in "_-/"],
        F.upper(F.concat_ws("_", pair["word"], pair["next"])), F.concat(F.lit("/"), pair["word"], F.lit("/"))), i % 7))
    words = (sample_of_sources(documents, rows)
             .select(F.explode(joined).alias("token"), F.lit(False).alias("random")).where("token is not null"))
    number = F.col("id").cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), number * 37 % 25000)
    clock = F.concat_ws("-", *[F.lpad((number * step % most).cast("string"), 2, "0")
                               for step, most in ((1, 24), (7, 60), (13, 60))])
    rule = F.repeat(F.get(F.array(*map(F.lit, RULES)), number % len(RULES)), number % 60 + 20)
    made = F.array(*[F.date_format(day, form) for form in ("yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd")],
                   F.concat_ws("_", day.cast("string"), clock), F.concat_ws("T", day.cast("string"), clock), rule)
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    strings = F.array(digest, F.upper(digest), coded, F.translate(coded, "+/", "-_"))
    return (words.union(spark.range(rows).select(F.explode(made), F.lit(False)))
            .union(spark.range(rows).select(F.explode(strings), F.lit(True))))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    The table has one row of ``len(LETTERS) + 1`` numbers per first character,
    however many samples there are; pairs are counted with one added to each.
    """
    size = len(LETTERS) + 1
    characters = F.split("token", "")
    pairs = F.arrays_zip(characters.alias("a"), F.slice(characters, 2, F.length("token")).alias("b"))
    counted = (samples.select("random", F.explode(pairs).alias("pair"))
               .where("pair.a != '' and pair.b != ''")
               .groupBy("random", _place("pair.a").alias("a"), _place("pair.b").alias("b"))
               .count().collect())
    counts = {kind: [[1.0] * size for _ in range(size)] for kind in (True, False)}
    for row in counted:
        counts[row["random"]][row["a"]][row["b"]] += row["count"]
    return [math.log(counts[True][a][b] / sum(counts[True][a])) - math.log(counts[False][a][b] / sum(counts[False][a]))
            for a in range(size) for b in range(size)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, random against ordinary, over its character pairs."""
    size = len(LETTERS) + 1
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), _place)
    return F.aggregate(
        codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda seen, code: F.struct(
            code.alias("last"),
            (seen["sum"] + F.when(seen["last"] < 0, 0.0)
             .otherwise(F.get(table, seen["last"] * size + code))).alias("sum")),
        lambda seen: seen["sum"])


def secret_spans(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """All secrets of a text in order: the fixed patterns' and random tokens clear of them."""
    random = KINDS.index("random")

    def clear(at: Column, pair: Column) -> tuple[Column, Column]:
        # ``at`` is how far the fixed spans before reach; tokens never overlap one another, so of
        # the spans after a token only the next one can start inside it.
        span, after = pair["span"], pair["after"]
        hit = (span["start"] < at) | F.coalesce(after["start"] < span["end"], F.lit(False))
        token = span["kind"] == random
        return (F.when(token, at).otherwise(F.greatest(at, span["end"])),
                F.when(token & hit, F.array().cast(SPANS)).otherwise(F.array(span)))

    def with_random(fixed: Column, tokens: Column) -> Column:
        return _with(F.array_sort(F.concat(fixed, tokens)), lambda spans: _with(
            F.arrays_zip(spans.alias("span"), F.slice(spans, F.lit(2), F.size(spans)).alias("after")),
            lambda pairs: _walk(pairs, clear)))

    return _with(pattern_spans(text), lambda fixed: _with(
        _matches(text, TOKEN, "random", lambda token: randomness(token, ratios) >= threshold),
        lambda tokens: F.when((F.size(fixed) > 0) & (F.size(tokens) > 0), with_random(fixed, tokens))
        .otherwise(F.concat(fixed, tokens))))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch of secrets replaced by ``mask``; overlapping spans give one mask each at most."""
    kept = "array<struct<start:int,end:int>>"

    def gap(at: Column, span: Column) -> tuple[Column, Column]:
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(
            F.struct(at.alias("start"), span["start"].alias("end")))).otherwise(F.array().cast(kept))

    # A last span beyond the text brings what follows the secrets.
    beyond = F.array(F.struct(F.length(text).alias("start"), F.lit(0).alias("kind"), (F.length(text) + 1).alias("end")))

    def cut(parts: Column, place: Column) -> Column:
        """Characters from ``start`` to ``end``, taken from the parts that hold them."""
        first, last = F.floor(place["start"] / CUT).cast("int"), F.floor(place["end"] / CUT).cast("int")
        return F.array_join(F.transform(F.sequence(first, last), lambda i: F.substring(
            F.coalesce(F.get(parts, i), F.lit("")), F.greatest(place["start"] - i * CUT, F.lit(0)) + 1,
            place["end"] - F.greatest(place["start"], i * CUT))), "")

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))
    hidden = _with(parts, lambda all_parts: _with(F.concat(spans, beyond), lambda every: F.array_join(
        F.transform(_walk(every, gap, kept), lambda place: cut(all_parts, place)), mask)))
    return F.when(F.size(spans) > 0, hidden).otherwise(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """All documents with the secrets in their texts masked and ``n_chars``, if there is one, brought up to date.

    Documents without secrets come back as they are, null texts included, and
    so do columns of any other name.
    """
    spans = secret_spans(F.coalesce("text", F.lit("")), train(labelled_tokens(documents)))
    name = free_name(documents)
    found = documents.withColumn(name, spans).withColumn("text", redact(F.col("text"), F.col(name)))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(
            F.size(name) > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return found.drop(name)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def secret_places(documents: DataFrame) -> DataFrame:
    """Secrets of every document.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_random`` (spans of each kind), ``base_sha256`` (digest of the fixed
    patterns' spans) and ``spans`` (all spans as text).  A null text counts as
    empty, repeated rows give repeated rows, and columns other than ``doc_id``,
    ``text`` and, if there is one, ``source`` are not read.
    """
    ratios = train(labelled_tokens(documents))
    found = documents.select("doc_id", secret_spans(F.coalesce("text", F.lit("")), ratios).alias("found"))
    random = KINDS.index("random")
    kinds = F.transform("found", lambda span: span["kind"])
    return found.select(
        "doc_id",
        *[(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{name}")
          for kind, name in enumerate(KINDS)],
        F.sha2(_listed(F.filter("found", lambda span: span["kind"] != random)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with models counted from a sample of the same table."""
    return secret_places(spark.read.parquet(f"{tables_dir}/documents.parquet"))

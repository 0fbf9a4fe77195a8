"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

Each text is encoded by a byte-level tokenizer (side A) and by a SentencePiece
model (side B).  Both sides' tokens are laid along the text's bytes, and two
as-of merges keyed by document find for each token's start the token of the
other side that covers it.  Two tokens overlap exactly if one of them starts
inside the other, so both directions together give all overlaps.  Where tokens
of both sides end at the same byte, a group ends: within a group the texts
agree, though not its tokens.

How many documents hold a pair of tokens linked is counted over the whole
collection.  To bring the counts back to the documents, the most frequent
pairs, a bounded number, are sent to every task; only links of rarer pairs are
shuffled.  So no pair that stands in most documents gathers them in one task.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtrail.llm.byte_pairs import byte_letters
from billtrail.llm.tables import stored
from billtrail.llm.tokens import tokenizer_path
from billtrail.llm.words import blocks

REMEMBERED = 4_000_000   # characters of the words that a worker process remembers
BLOCK_BYTES = 1 << 20    # texts aligned at once; a longer one is aligned alone
FREQUENT = 1 << 17       # most pairs of tokens whose counts are sent to every task

# How a byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space at either end, or after a space.
UNEVEN = re.compile(r"\A\s| \s| \Z")

_ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs array<bigint>, times array<int>")


class Side:
    """Ids of one tokenizer: ``pieces`` has the bytes of each."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.lengths = np.array([len(piece) for piece in pieces])
        self.digits = np.array([str(i) for i in range(len(pieces))], "S").view(np.uint8).reshape(len(pieces), -1)

    def restored(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


class ByteLevel(Side):
    """Tokens of a text with a space before it; special tokens in a text are plain text.

    Reads a tokenizer file whose ids follow the order of its merges, so that
    an id is its token's rank.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            file = json.load(file)
        letters, names = byte_letters(), file["model"]["vocab"]
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): i for name, i in names.items() if name not in special}
        merged = [names["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {path} don't follow its merges")
        tokens = {i: token for token, i in ranks.items()} | {i: name.encode() for name, i in special.items()}
        super().__init__([tokens.get(i, b"") for i in range(1 + max(tokens))])
        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self.model.encode_to_numpy(" " + text)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has; no token reaches from a word over a space into the next."""
        ids = self.encode(" ".join(words))
        ends = np.cumsum([1 + len(word.encode()) for word in words])
        return ids, np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right"), prepend=0)


class Pieces(Side):
    """Tokens of a SentencePiece model, which puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                          for i, name in enumerate(names)])
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"pieces of {path} reach beyond a space")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has."""
        ids = self.model.encode(words, num_threads=1)
        counts = np.array([len(i) for i in ids])
        return np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum()), counts


class Sides:
    """Both tokenizers.  A worker process remembers the words it has met, with both sides' ids.

    A word is a stretch between two single spaces.  Neither side has tokens
    that reach from a word into the next, so a text's ids are its words' ids.
    Where white space follows a space, the byte-level side may cut elsewhere;
    such a text is treated as one word.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.both = ByteLevel(byte_level), Pieces(pieces)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.held = 0                                                       # characters of all words
        self.lost = np.zeros(0, bool)                                       # words that a side can't give back
        self.ids = [np.zeros(0, np.uint32) for _ in self.both]              # all words' ids, end to end
        self.cuts = [np.zeros(1, np.int64) for _ in self.both]              # where each word's begin

    def _restores(self, text: str, pair: Iterable[np.ndarray]) -> bool:
        expected = (" " + text).encode()
        return all(side.restored(ids) == expected for side, ids in zip(self.both, pair))

    def _learn(self, words: set[str], whole: set[str]) -> None:
        new = (words | whole).difference(self.number)
        if self.held + sum(map(len, new)) > REMEMBERED:
            self._forget()
            new = words | whole
        for part in ([word for word in new if word not in whole], *([text] for text in new & whole)):
            if not part:
                continue
            made = [side.encode_words(part) if part[0] not in whole else (ids := side.encode(part[0]), [len(ids)])
                    for side in self.both]
            lost = np.zeros(len(part), bool)
            if not self._restores(" ".join(part), (ids for ids, _ in made)):
                each = [np.split(ids, np.cumsum(counts)[:-1]) for ids, counts in made]
                lost[:] = [not self._restores(word, pair) for word, *pair in zip(part, *each)]
            self.lost = np.concatenate([self.lost, lost])
            self.number.update(zip(part, range(len(self.number), len(self.number) + len(part))))
            self.held += sum(map(len, part))
            for i, (ids, counts) in enumerate(made):
                self.ids[i] = np.concatenate([self.ids[i], ids])
                self.cuts[i] = np.concatenate([self.cuts[i], self.cuts[i][-1] + np.cumsum(counts)])

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side all texts' ids and how many each text has.

        Texts that either side can't give back byte for byte have none.
        """
        whole = {text for text in texts if text and UNEVEN.search(text)}
        split = [[] if not text else [text] if text in whole else text.split(" ") for text in texts]
        self._learn(set().union(*split) - whole, whole)
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        document = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        lost = np.bincount(document[self.lost[numbers]], minlength=len(texts)) > 0
        numbers, document = numbers[~lost[document]], document[~lost[document]]
        out = []
        for ids, cuts in zip(self.ids, self.cuts):
            first, counts = cuts[numbers], cuts[numbers + 1] - cuts[numbers]
            places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            out.append((ids[places], np.bincount(document, counts, len(texts)).astype(np.int64)))
        return out


@lru_cache(maxsize=1)
def sides(byte_level: str, pieces: str) -> Sides:
    return Sides(byte_level, pieces)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token the number of the other side's token that covers its start."""
    return pd.merge_asof(tokens[["start", "document"]], others, on="start", by="document")["token"].to_numpy()


def _laid_out(side: Side, ids: np.ndarray, counts: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """All tokens of one side with their starts along the bytes of all texts, and their ends."""
    ends = np.cumsum(side.lengths[ids])
    return pd.DataFrame({"start": ends - side.lengths[ids], "document": np.repeat(np.arange(len(counts)), counts),
                         "token": np.arange(len(ids))}), ends


def group_texts(sides: tuple[Side, Side], ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray],
                documents: np.ndarray) -> list[bytes]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``.

    ``last`` marks the tokens that end a group; ``documents`` holds the number
    of groups in each document.
    """
    groups = [np.cumsum(ends) - ends for ends in last]
    width = max(side.digits.shape[1] for side in sides)
    letters = np.zeros((sum(map(len, ids)), width + 1), np.uint8)
    # A group's tokens of side A stand before those of side B.
    places = (np.arange(len(ids[0])) + np.searchsorted(groups[1], groups[0]),
              np.arange(len(ids[1])) + np.searchsorted(groups[0], groups[1], "right"))
    for side, numbers, place, ends, mark in zip(sides, ids, places, last, b"|;"):
        letters[place, :side.digits.shape[1]] = side.digits[numbers]
        letters[place, width] = np.where(ends, mark, ord(","))
    upto = np.searchsorted(groups[0], np.cumsum(documents)) + np.searchsorted(groups[1], np.cumsum(documents))
    texts, low = [], 0
    for high in upto.tolist():
        part = letters[low:high].ravel()
        texts.append(part[part != 0].tobytes()[:-1])
        low = high
    return texts


def align_texts(texts: list[str | None], tokenizers: Sides) -> dict[str, list]:
    """Counts, digest and linked pairs of each text."""
    sides = tokenizers.both
    (a, n_a), (b, n_b) = tokenizers.encode(texts)
    if not len(a):
        none = [0] * len(texts)
        return {"n_a": none, "n_b": none, "n_groups": none, "n_links": none, "groups_sha256": [""] * len(texts),
                "pairs": [[]] * len(texts), "times": [[]] * len(texts)}

    (left, end_a), (right, end_b) = _laid_out(sides[0], a, n_a), _laid_out(sides[1], b, n_b)
    over_a = covering(left, right)
    # Where both sides start at one byte, the first merge has found the pair already.
    inside = np.ones(len(b), bool)
    inside[over_a[right["start"].to_numpy()[over_a] == left["start"].to_numpy()]] = False
    inside = right[inside]
    link_a, link_b = np.concatenate([left["token"], covering(inside, left)]), np.concatenate([over_a, inside["token"]])
    document = left["document"].to_numpy()[link_a]

    last = np.isin(end_a, end_b), np.isin(end_b, end_a)
    n_groups = np.bincount(left["document"][last[0]], minlength=len(texts))
    written = group_texts(sides, (a, b), last, n_groups)
    size = len(sides[1].pieces)
    pair = a[link_a].astype(np.int64) * size + b[link_b]
    span = len(sides[0].pieces) * size
    keys, times = np.unique(document * span + pair, return_counts=True)
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * span)
    ends = pa.array(cuts.astype(np.int32))
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(document, minlength=len(texts)),
            "groups_sha256": [hashlib.sha256(t).hexdigest() if n else "" for t, n in zip(written, n_a)],
            "pairs": pa.ListArray.from_arrays(ends, pa.array(keys % span)),
            "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))}


def align_documents(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of every text by itself: counts, the groups' digest and the linked pairs with their times.

    ``documents`` has ``row``, ``doc_id`` and ``text``.  A pair of ids is stored as one
    number, ``a * (ids of side B) + b``.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = sides(byte_level, pieces)
        numbers = ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")
        schema = pa.schema([*((name, pa.int64()) for name in numbers), ("groups_sha256", pa.string()),
                            ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
        for batch in batches:
            for low, high in blocks(batch.column(2), BLOCK_BYTES):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_pydict(
                    {"row": part.column(0), "doc_id": part.column(1), **align_texts(part.column(2).to_pylist(), both)}, schema)

    return documents.select("row", "doc_id", "text").mapInArrow(align, _ALIGNED)


def pair_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """``pair``, ``documents`` (how many hold it linked) and ``best``: whether no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    same_a = Window.partitionBy(F.floor(F.col("pair") / n_pieces))  # at most one row for each id of side B
    return counts.select("pair", "documents", (F.col("documents") == F.max("documents").over(same_a)).alias("best"))


def frequent_from(counts: DataFrame, most: int = FREQUENT) -> int:
    """The least number of documents that at most ``most`` pairs reach."""
    steps = (counts.groupBy(F.floor(F.log2("documents") * 8).alias("step"))
             .agg(F.count("*").alias("n"), F.min("documents").alias("least")).collect())
    total, least = 0, 1 << 62
    for step in sorted(steps, key=lambda s: -s.step):
        total += step.n
        if total > most:
            break
        least = step.least
    return least


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str, frequent: int = FREQUENT) -> DataFrame:
    """Per document how the tokens of two tokenizers line up.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens of each side;
    ``n_groups``; ``n_links``, pairs of tokens that overlap; ``n_best``, links
    whose pair stands in as many documents as any pair of the same A id;
    ``count_sum``, the documents that hold a link's pair, summed over the
    links; ``groups_sha256``, a digest of the groups' ids.

    A text that is null or empty, or that either side can't give back byte for
    byte, has no tokens: its numbers are 0 and its digest is an empty string.
    Repeated rows and rows without ``doc_id`` count as documents of their own.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    from sentencepiece import SentencePieceProcessor

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    aligned = stored(align_documents(rows, byte_level, pieces), "aligned")
    counts = stored(pair_counts(aligned, SentencePieceProcessor(model_file=pieces).get_piece_size()), "pair-counts")
    known = F.broadcast(counts.where(F.col("documents") >= frequent_from(counts, frequent)))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    measured = links.join(known, "pair").union(links.join(known, "pair", "left_anti").join(counts, "pair"))
    sums = measured.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return (aligned.drop("pairs", "times").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def align_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary line up in every document."""
    return align_tokenizers(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path(),
                            tokenizer_path(name="piece_bpe_32k.model"))

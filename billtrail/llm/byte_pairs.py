"""Byte-pair encoding and decoding written out, for any byte-level vocabulary.

``BytePairs`` reads a tokenizer file with a byte-level vocabulary and its
ranked merges.  A piece of text starts as one symbol per byte, and the
neighbours with the lowest rank are merged until none has a rank.

Short pieces are merged together: array operations make the next merge in all
pieces that have the same number of symbols left.  For a long piece, a segment
tree over the ranks of neighbouring symbols holds the lowest rank in its root;
the way down to the leftmost leaf with that rank gives the next merge, and each
merge changes three leaves.  Encoding a piece of n bytes therefore takes
O(n log n) steps, so long runs without white space cost little more per byte
than words do.

Query: one row per document with the number of its ids and digests of the ids
and of the text decoded from them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.llm.tables import release_memory
from billtrail.llm.tokens import PIECES, REMEMBERED_BYTES, BatchEncoder, stretches, tokenizer_path
from billtrail.llm.words import blocks, text_bytes

NO_PAIR = 1 << 40
# Pieces of up to so many bytes are merged together.
SHORT = 48


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs(BatchEncoder):
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str, most: int = REMEMBERED_BYTES):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        vocabulary = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        # The same merges as arrays, in the order of their pairs; the last entry is no pair.
        pairs = sorted((left * len(self.pieces) + right, *made) for (left, right), made in self.merges.items())
        self.pairs, self.ranks, self.made = np.array([*pairs, (NO_PAIR, NO_PAIR, 0)]).T.copy()
        super().__init__(map(len, self.pieces), self.special, most)
        self.specials = regex.compile(self.special_rule or r"(?!)")

    def merge(self, word: bytes) -> list[int]:
        """Ids of one piece of text after all merges, lowest rank first, leftmost among equals."""
        symbols = [self.byte_ids[byte] for byte in word]
        count, merges = len(symbols), self.merges
        if count < 2:
            return symbols
        leaves = 1 << (count - 2).bit_length()
        tree = [NO_PAIR] * (2 * leaves)
        for i in range(count - 1):
            pair = merges.get((symbols[i], symbols[i + 1]))
            if pair:
                tree[leaves + i] = pair[0]
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left <= right else right
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def put(leaf: int, rank: int) -> None:
            node = leaves + leaf
            tree[node] = rank
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                lowest = left if left <= right else right
                if tree[node] == lowest:
                    break
                tree[node] = lowest

        while (lowest := tree[1]) < NO_PAIR:
            node = 1
            while node < leaves:
                node *= 2
                if tree[node] != lowest:
                    node += 1
            here = node - leaves
            gone = after[here]
            symbols[here] = merges[symbols[here], symbols[gone]][1]
            symbols[gone] = -1
            following = after[here] = after[gone]
            if gone < count - 1:
                put(gone, NO_PAIR)
            if following < count:
                before[following] = here
                put(here, merges.get((symbols[here], symbols[following]), (NO_PAIR,))[0])
            else:
                put(here, NO_PAIR)
            previous = before[here]
            if previous >= 0:
                put(previous, merges.get((symbols[previous], symbols[here]), (NO_PAIR,))[0])
        return [symbol for symbol in symbols if symbol >= 0]

    def _merge_short(self, symbols: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge the pieces that begin ``at`` places in ``symbols``; return how many symbols each has left.

        They are written to the front of the piece's place.  The longest pieces
        come first; each merge takes one symbol, so pieces that are not done
        go on with those that are one symbol shorter.
        """
        counts = sizes.copy()
        order = np.argsort(sizes, kind="stable")
        ends = np.searchsorted(sizes[order], np.arange(sizes.max(initial=0) + 2))
        rows, table = order[:0], np.zeros((0, len(ends) - 2), symbols.dtype)
        for size in range(len(ends) - 2, 0, -1):
            columns = np.arange(size)
            new = order[ends[size]:ends[size + 1]]
            rows = np.concatenate([rows, new])
            table = np.concatenate([table, symbols[at[new, None] + columns]])
            wanted = table[:, :-1] * len(self.pieces) + table[:, 1:]
            found = np.searchsorted(self.pairs, wanted)
            ranks = np.where(self.pairs[found] == wanted, self.ranks[found], NO_PAIR)
            ranks = np.column_stack([ranks, np.full(len(rows), NO_PAIR)])
            here = ranks.argmin(1)  # the leftmost among equals
            each = np.arange(len(rows))
            more = ranks[each, here] < NO_PAIR
            symbols[at[rows[~more], None] + columns] = table[~more]
            counts[rows[~more]] = size
            rows, table, here, each = rows[more], table[more], here[more], each[more]
            table[np.arange(len(rows)), here] = self.made[found[each, here]]
            table = table[columns != here[:, None] + 1].reshape(len(rows), size - 1)
        return counts

    def _merge_all(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each has; special tokens have their own."""
        data, at = text_bytes(pieces)
        symbols, sizes = np.array(self.byte_ids)[data], np.diff(at)
        single = pc.is_in(pieces, pa.array([*self.special], pieces.type)).to_numpy(zero_copy_only=False) | (sizes > SHORT)
        counts = np.zeros(len(pieces), np.int64)
        counts[~single] = self._merge_short(symbols, at[:-1][~single], sizes[~single])
        for row in np.flatnonzero(single):
            piece = pieces[row].as_py()
            ids = [self.special[piece]] if piece in self.special else self.merge(piece.encode())
            symbols[at[row]:at[row] + len(ids)] = ids
            counts[row] = len(ids)
        return symbols[stretches(at[:-1], counts)].astype(np.uint32), counts

    def _split(self, text: str) -> Iterator[str]:
        """Pieces and special tokens of a text; no other piece reads like a special token."""
        at = 0
        for found in self.specials.finditer(text):
            yield from PIECES.findall(text[at:found.start()])
            yield found[0]
            at = found.end()
        yield from PIECES.findall(text[at:])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        pieces, ends = [], []
        for text in texts:
            pieces += self._split(text)
            ends.append(len(pieces))
        pieces = pa.array(pieces, pa.large_string()).dictionary_encode()
        ids, counts = self._merge_all(pieces.dictionary)
        numbers = pieces.indices.to_numpy()
        places = stretches((np.cumsum(counts) - counts)[numbers], counts[numbers])
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts[numbers])])
        return np.split(ids[places], total[ends])[:-1]

    def encode(self, text: str) -> np.ndarray:
        return self.texts(pa.array([text]))[0]

    def encode_blocks(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Texts in blocks of bounded size, with their ids end to end and where each text's begin and end."""
        for low, high in blocks(texts):
            block = texts.slice(low, high - low)
            ids, counts = self.texts(block)
            yield block, ids, np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def _lists(ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))


def encode_texts(text: Column, path: str) -> Column:
    """Ids of each text as an array of integers; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = byte_pairs(path)
        for texts in batches:
            for _, ids, ends in model.encode_blocks(texts):
                yield _lists(ids, ends)

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """Text of each array of ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = byte_pairs(path)
        for arrays in batches:
            yield pa.array([model.decode(np.array(a.values)) if a.is_valid else "" for a in arrays],
                           pa.string())

    return decode(ids)


def encoded_documents(documents: DataFrame, path: str) -> DataFrame:
    """Every document as ids: ``doc_id``, ``source``, ``lang``, ``ids`` and ``n_tokens``.

    ``restored`` tells whether the ids decode to the very text they came from.
    Null texts have no ids and are restored as empty texts.  Both directions
    run in one function, so a task needs one worker process and one model.
    """

    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()  # of other functions' tasks in this process
        model = byte_pairs(path)
        for texts in batches:
            for block, ids, ends in model.encode_blocks(texts):
                restored = [model.decode(ids[low:high]) == (text.as_py() or "")
                            for text, low, high in zip(block, ends[:-1], ends[1:])]
                yield pa.StructArray.from_arrays([_lists(ids, ends), pa.array(restored, pa.bool_())],
                                                 ["ids", "restored"])
        model.forget()
        release_memory()

    return (documents.select("doc_id", "source", "lang", both("text").alias("made"))
            .select("doc_id", "source", "lang", "made.ids", F.size("made.ids").alias("n_tokens"), "made.restored"))


def encoding_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode each text, decode the ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded text
    in UTF-8).  A null text counts as empty and repeated rows give repeated
    rows; columns other than ``doc_id`` and ``text`` are not read.  Ids and
    texts stay in the task that made them, so nothing is shuffled.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = byte_pairs(path)
        for texts in batches:
            for _, ids, ends in model.encode_blocks(texts):
                parts = [ids[low:high] for low, high in zip(ends[:-1], ends[1:])]
                of_ids = [hashlib.sha256(part.astype("<u4")).hexdigest() for part in parts]
                of_texts = [hashlib.sha256(model.decode(part).encode()).hexdigest() for part in parts]
                yield pa.StructArray.from_arrays(
                    [pa.array(np.diff(ends)), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                    ["n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.select("doc_id", digests("text").alias("made"))
            .select("doc_id", "made.*"))


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of ids and decoded text of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoding_digests(documents, tokenizer_path())

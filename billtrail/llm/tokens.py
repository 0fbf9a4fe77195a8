"""Byte-pair encoding with the tokenizers library, one text per row.

The library splits every text into pieces (words with the space before them,
numbers, punctuation) and encodes each for itself, so the ids of a text are
those of its pieces in order.  A worker process remembers the ids of what it
has met, first by stretches between spaces, then by pieces: words repeat, and
a look-up costs a fraction of an encoding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from billtrail.llm.words import text_bytes

# How byte-level vocabularies of this kind split text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Entries in each memory of a worker process; a full memory is emptied.
REMEMBERED = 500_000
# Bytes of the words that an encoder of whole batches remembers.
REMEMBERED_BYTES = 8_000_000


class LookFurther(Exception):
    """The splitting rule looks beyond the space before this stretch."""


class Memory(dict):
    """Ids as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.encode(key)
        if len(key) < 64:
            self[key] = ids
        return ids


class Encoder:
    """Encodes texts with ``encode``, which must split them as ``PIECES`` does.

    A text may be cut before each of its spaces, unless white space follows
    the space or ends the text there, or a special token is near.  Such texts
    are encoded in one.
    """

    def __init__(self, encode: Callable[[str], bytes], special: Iterable[str]):
        self.encode, self.special = encode, tuple(special)
        self.pieces = Memory(encode)
        self.starts = Memory(self._stretch)
        self.stretches = Memory(self._after_space)

    def _stretch(self, stretch: str) -> bytes:
        if any(token in stretch for token in self.special):
            raise LookFurther
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(stretch)))

    def _after_space(self, stretch: str) -> bytes:
        if not stretch or stretch[0].isspace():
            raise LookFurther
        return self._stretch(" " + stretch)

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            return self.starts[first] + b"".join(map(self.stretches.__getitem__, rest))
        except LookFurther:
            return self.encode(text)


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> Encoder:
    """Encoder of the tokenizer file at ``path`` without added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return Encoder(encode, [token.content for token in tokenizer.get_added_tokens_decoder().values()])


# A word ends after an ASCII letter if another ASCII character follows.
_BYTES = np.arange(256)
LETTERS = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
OTHERS = ~LETTERS & (_BYTES < 128)
# A word begins with a space before one of these bytes, which start no white space character.
VISIBLE = ~np.isin(_BYTES, [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


def stretches(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of stretches that begin at ``low`` and have ``counts`` places each, end to end."""
    ends = np.cumsum(counts)
    return np.repeat(low - ends + counts, counts) + np.arange(counts.sum())


class BatchEncoder:
    """Encodes many texts at once from the ids of their words.

    Texts are cut where the splitting rule begins a new piece whatever stands
    around: before a space with something visible behind it, and after a
    letter that ends a run of letters.  So a word has the same ids in every
    text.  Texts with special tokens are not cut.  Array operations find the
    words and lay out the ids; only words that differ within a call are looked
    up, and only those new to the worker process are encoded.  How that is
    done, ``encode_all`` says.
    """

    def __init__(self, lengths: Iterable[int], special: Iterable[str], most: int):
        """``lengths`` are the bytes of each id; ``most`` bounds the bytes of the words that are remembered."""
        self.lengths, self.most = np.array([*lengths]), most
        self.special_rule = "|".join(map(regex.escape, special))
        self.forget()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, worked out anew."""
        raise NotImplementedError

    def forget(self) -> None:
        """Forget all words, so that an idle worker process holds little."""
        self.known: dict[str, int] = {}
        self.ids, self.cuts, self.held = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def _hold_special(self, texts: pa.Array) -> np.ndarray:
        if not self.special_rule:
            return np.zeros(len(texts), bool)
        return pc.match_substring_regex(texts, self.special_rule).fill_null(False).to_numpy(zero_copy_only=False)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Words of all texts, and the number of the word at which each text begins, with the total at the end."""
        data, at = text_bytes(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[:-2] = (data[:-1] == 32) & VISIBLE[data[1:]]
        begins[at[1:] - 1] = False  # what follows belongs to another text
        begins[1:-1] |= LETTERS[data[:-1]] & OTHERS[data[1:]]
        for row in np.flatnonzero(self._hold_special(texts)):
            begins[at[row]:at[row + 1]] = False
        begins[at] = True
        places = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
        return words.dictionary_encode(), np.searchsorted(places, at)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode new words and return their numbers."""
        data, at = text_bytes(words)
        self.held += len(data)
        # Words that begin with a space and something visible can be encoded end to end.
        joined = (np.diff(at) > 1) & (data[at[:-1]] == 32) & ~self._hold_special(words)
        joined[joined] = VISIBLE[data[at[:-1][joined] + 1]]
        run, others = words.filter(pa.array(joined)), words.filter(pa.array(~joined))
        ids, counts = [], []
        for low in range(0, len(run), 20_000):
            data, at = text_bytes(run.slice(low, 20_000))
            ids += self.encode_all([data.tobytes().decode()])
            counts.append(np.diff(np.searchsorted(np.cumsum(self.lengths[ids[-1]]), at, "right")))
        single = self.encode_all(others.to_pylist())
        counts.append(np.array([len(i) for i in single], np.int64))
        self.ids = np.concatenate([self.ids, *ids, *single])
        self.cuts = np.concatenate([self.cuts, self.cuts[-1] + np.cumsum(np.concatenate(counts))])
        numbers = np.empty(len(words), np.int64)
        numbers[joined] = len(self.known) + np.arange(len(run))
        numbers[~joined] = len(self.known) + len(run) + np.arange(len(others))
        self.known.update(zip(words.to_numpy(zero_copy_only=False), numbers.tolist()))
        return numbers

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has; a null text has none."""
        words, first = self._words(texts)
        different = words.dictionary
        numbers = np.fromiter(map(self.known.get, different.to_numpy(zero_copy_only=False), repeat(-1)),
                              np.int64, len(different))
        new = numbers < 0
        if new.any():
            unknown = different.filter(pa.array(new))
            if self.held + len(text_bytes(unknown)[0]) > self.most:
                self.forget()
                new[:], unknown = True, different
            numbers[new] = self._learn(unknown)
        numbers = numbers[words.indices.to_numpy()]
        low = self.cuts[numbers]
        counts = self.cuts[numbers + 1] - low
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        return self.ids[stretches(low, counts)], np.diff(ends[first])


class WordEncoder(BatchEncoder):
    """Encodes new words with the tokenizers library."""

    def __init__(self, tokenizer, most: int = REMEMBERED_BYTES):
        self.tokenizer = tokenizer
        # A byte-level token is written with one letter for each of its bytes.
        super().__init__((len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())),
                         [token.content for token in tokenizer.get_added_tokens_decoder().values()], most)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoding.ids, np.uint32)
                for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """Encoder of whole batches with the tokenizer file at ``path``, without added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(tokenizer)

"""Alignment of two tokenizers against a comparison of all tokens, with odd texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from billtrail.llm import token_alignment
from billtrail.llm.tokens import tokenizer_path

PIECES = "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, row string, pairs int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, with strings that look like special tokens and byte pieces."""
    pick = random.Random(4)
    vocabulary = ["the", "naïve", "tokenizer", "über", "12345", "don't", "x=y;", "日本語", "🙂", "Zeile\nzwei", "a\n\n"]
    texts = [" ".join(pick.choice(vocabulary) for _ in range(pick.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "  two  spaces  ", "\n", "<|endoftext|> in a text <s>", "<0x0A> ▁ is not a space", "é",
              "same same same", "same same same", "x" * 3000, "tab\tand\r\nline", " leading", "the " * 4000]
    return [(i // 2 if i < 4 else i, text, "r", 1) for i, text in enumerate(texts)] + [(None, "the end", "r", 1)]


def by_hand(rows):
    """Every token of one side compared with every token of the other near it."""
    both = token_alignment.ByteLevel(tokenizer_path()), token_alignment.Pieces(tokenizer_path(name=PIECES))
    documents, held = [], Counter()
    for name, text, *_ in rows:
        tokens, links, groups = [], [], ""
        for side in both:
            at, found, ids = 0, [], side.encode(text or "")
            for token in ids.tolist() if text and side.restored(ids) == (" " + text).encode() else []:
                found.append((int(token), at, at + len(side.pieces[token])))
                at = found[-1][2]
            tokens.append(found)
        if all(tokens):
            nearby = defaultdict(list)
            for token, low, high in tokens[1]:
                for byte in range(low, high):
                    nearby[byte].append((token, low))
            for token, low, high in tokens[0]:
                links += [(token, b) for b, _ in sorted({x for byte in range(low, high) for x in nearby[byte]},
                                                        key=lambda x: x[1])]
            cuts = sorted({t[2] for t in tokens[0]} & {t[2] for t in tokens[1]})
            parts = [["".join(f"{t[0]}," for t in side if low < t[2] <= high)[:-1] for side in tokens]
                     for low, high in zip([0, *cuts], cuts)]
            groups = ";".join("|".join(part) for part in parts)
        else:
            tokens = [[], []]
        documents.append((name, *map(len, tokens), groups.count("|"), links, groups))
        held.update(set(links))
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    return Counter((name, n_a, n_b, n, len(links), sum(held[x] == highest[x[0]] for x in links),
                    sum(held[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                   for name, n_a, n_b, n, links, groups in documents)


@pytest.mark.parametrize("frequent", [0, 50, 1 << 17])
def test_alignment_equals_brute_force(spark, rows, frequent):
    table = token_alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA), tokenizer_path(),
                                             tokenizer_path(name=PIECES), frequent)
    assert table.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, table.collect())) == by_hand(rows)


def test_no_documents(spark, rows):
    none = spark.createDataFrame(rows, SCHEMA).limit(0)
    assert token_alignment.align_tokenizers(none, tokenizer_path(),
                                            tokenizer_path(name=PIECES)).count() == 0


def test_both_sides_encode_as_the_libraries_do(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(tokenizer_path())
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_path(name=PIECES))
    texts = [text for _, text, *_ in rows if text and "▁" not in text]
    (a, n_a), (b, n_b) = token_alignment.sides(tokenizer_path(), tokenizer_path(name=PIECES)).encode(texts)
    for text, of_a, of_b in zip(texts, np.split(a, np.cumsum(n_a)), np.split(b, np.cumsum(n_b))):
        assert of_a.tolist() == byte_level.encode(" " + text, add_special_tokens=False).ids
        assert of_b.tolist() == pieces.encode(text)


def test_alignment_of_stored_documents(spark, small_dir):
    table = token_alignment.align_stored_documents(spark, small_dir)
    assert [kind for _, kind in table.dtypes] == ["bigint"] * 7 + ["string"]
    expected = by_hand([tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet")
                       .select("doc_id", "text").collect()])
    assert Counter(map(tuple, table.collect())) == expected

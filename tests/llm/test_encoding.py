"""Byte-pair encoding, token files and token totals against the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billtrail.llm import byte_pairs, token_files, token_rollups
from billtrail.llm.tokens import WordEncoder, library_encoder, tokenizer_path

PARTS = ["a", "B", "é", " ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "12", ".", "!!", "<|endoftext|>",
         "　", "\x85", "the", "x" * 5, "日本"]
ROWS = [(2, "The end.", "a"), (0, None, "a"), (1, "", None), (3, "word " * 3000, "b"), (3, "word " * 3000, "b"),
        (7, "x" * 5000, "b"), (-4, "née\n\n  naïve <|endoftext|> 😀", "b")]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path()


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(*row, "en", "extra") for row in ROWS],
                                 "doc_id long, text string, source string, lang string, ids string")


def test_encoders_agree_with_the_library(path):
    own, library, cached = byte_pairs.BytePairs(path), Tokenizer.from_file(path), library_encoder(path)
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text
        assert np.frombuffer(cached.text(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("most", [200, 8_000_000])
def test_texts_encoded_together_agree_with_the_library(path, most):
    library, pick = Tokenizer.from_file(path), random.Random(2)
    encoder = WordEncoder(library, most)
    parts = [*PARTS, "'", "“", "\xa0", "\u2003", "\x1c", "\0", "«", "_", "e\u0301"]
    for _ in range(300):
        texts = [None, *("".join(pick.choice(parts) for _ in range(pick.randint(0, 12))) for _ in range(20)), ""]
        ids, counts = encoder.texts(pa.array(texts).slice(pick.randint(0, 2)))
        expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts[-len(counts):]]
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected, texts


def test_known_words_are_not_encoded_again(path):
    class Counted:
        """The library's tokenizer, which counts the characters it is given."""

        library, characters = Tokenizer.from_file(path), 0

        def __getattr__(self, name):
            return getattr(self.library, name)

        def encode(self, text, **options):
            self.characters += len(text)
            return self.library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            self.characters += sum(map(len, texts))
            return self.library.encode_batch_fast(texts, **options)

    counted = Counted()
    encoder = WordEncoder(counted)
    encoder.texts(pa.array(["A bill  on roads, rivers, and bridges"]))
    before = counted.characters
    encoder.texts(pa.array(["A bill  on rivers, bridges, and roads", "A  bill on roads and bridges, rivers"]))
    assert counted.characters == before


def test_byte_pairs_split_known_words_only_once(path, monkeypatch):
    class Counted:
        """The splitting rule, which counts the characters it is given."""

        rule, characters = byte_pairs.PIECES, 0

        def findall(self, text):
            self.characters += len(text)
            return self.rule.findall(text)

    counted = Counted()
    monkeypatch.setattr(byte_pairs, "PIECES", counted)
    own = byte_pairs.BytePairs(path)
    own.encode("A bill  on roads, rivers, and bridges")
    before = counted.characters
    own.encode("A bill  on rivers, bridges, and roads")
    assert counted.characters == before > 0


def test_short_and_long_pieces_are_merged_alike(path):
    own, library, pick = byte_pairs.BytePairs(path), Tokenizer.from_file(path), random.Random(3)
    words = ["".join(pick.choices("aeinorst", k=size)) for size in range(1, 3 * byte_pairs.SHORT) for _ in range(5)]
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert [ids.tolist() for ids in own.encode_all(words)] == expected
    assert [own.merge(word.encode()) for word in words] == expected


def test_encoded_documents_decode_to_their_text(documents, path):
    rows = byte_pairs.encoded_documents(documents, path).collect()
    assert len(rows) == len(ROWS) and all(row.restored for row in rows)
    ids = byte_pairs.encode_texts(F.col("text"), path)
    again = documents.select(F.coalesce("text", F.lit("")).alias("text"), ids.alias("ids")).select(
        "text", byte_pairs.decode_ids(F.col("ids"), path).alias("decoded"))
    assert all(row.text == row.decoded for row in again.collect())
    assert byte_pairs.encoding_digests(documents.limit(0), path).count() == 0


def test_token_files_round_trip(spark, documents, path, tmp_path):
    parts = token_files.write_token_files(documents, str(tmp_path), path)
    library = Tokenizer.from_file(path)
    stored = token_files.read_token_files(parts, str(tmp_path), rows=2).orderBy("start").collect()
    digests = token_files.token_file_digests(parts, str(tmp_path)).orderBy("start").collect()
    start = 0
    for row, digest, (name, text, _) in zip(stored, digests, sorted(ROWS, key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.ids) == (name, start, ids)
        assert digest.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and digest.n_tokens == len(ids)
        start += len(ids)
    empty = token_files.write_token_files(documents.limit(0), str(tmp_path / "none"), path)
    assert token_files.token_file_digests(empty, str(tmp_path / "none")).count() == 0


def test_totals_follow_arrivals_removals_and_revisions(spark, documents, path, tmp_path):
    store = str(tmp_path / "store")

    def commit(name, rows):
        changes = spark.createDataFrame(rows, "source string, lang string, text string, sign int")
        token_rollups.commit_batch(changes, store, name, path, "v1")

    def totals():
        return {(row.source, row.lang): (row.documents, row.tokens) for row in token_rollups.rollup(spark, store).collect()}

    size = len(Tokenizer.from_file(path).encode("two words").ids)
    commit("first", [("a", "en", "two words", 1), ("a", "en", "two words", 1), (None, None, None, 1)])
    commit("first", [("a", "en", "two words", 1), ("a", "en", "two words", 1), (None, None, None, 1)])
    assert totals() == {("a", "en"): (2, 2 * size), (None, None): (1, 0)}
    commit("second", [("a", "en", "two words", -1), ("a", "en", "two words two words", 1), (None, None, None, -1)])
    assert totals() == {("a", "en"): (2, len(Tokenizer.from_file(path).encode("two words two words").ids) + size)}
    commit("third", [])
    assert ("a", "en") in totals()
    whole = token_rollups.signed_totals(documents.withColumn("sign", F.lit(1)), path, "v1")
    assert whole.agg(F.sum("documents")).head()[0] == len(ROWS)

"""Byte-pair encoding and decoding with the vocabulary of a word-level BPE tokenizer file.

A text falls into words by the tokenizer's own rules. A word starts as one part per byte. An
array holds the rank of joining each part with the next; the lowest rank is joined, its
boundary goes, and the ranks at both sides are looked up again, until no join is left. Words
repeat, so each worker remembers the ids of the words it has met, up to ``REMEMBERED``.

Words of over ``SHORT_WORD`` parts would make the repeated scan slow; their lowest rank comes
from a heap, with the same result.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from salescope.llm import tables

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED = 500_000
SHORT_WORD = 256
_NO_RANK = 1 << 60
#: Letters, digits and white space of Latin-1 once in lower case.
_LETTER, _DIGIT, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for
    themselves, the others take the code points from 256 on in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + k) for k, byte in enumerate(others)}


_LETTERS = _byte_letters()


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file's text, to be sent to the tasks: its folder (by default the one in
    ``TOKENIZER_DIR``) need only exist on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _spelled(word: str) -> str:
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_LETTERS)


class Remembered(dict):
    """Packed ids by word; a word that is missing is encoded once."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        packed = self.encode(word)
        if len(word) <= SHORT_WORD:
            self[word] = packed
        return packed

    def ids(self, words: list[str]) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, words))


class WordBpe:
    """Encodes as the tokenizer file says, without special tokens around the text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, self.rules = spec["model"], Tokenizer.from_str(text)
        vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.first = {token: id_ for token, id_ in vocabulary.items() if len(token.removesuffix(self.suffix)) <= 1}
        self.ranks, self.joined = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.joined.append(vocabulary[left + right])
        self.tokens = {id_: token for token, id_ in (vocabulary | self.special).items()}
        self.packed = {id_: id_.to_bytes(4, "little") for id_ in self.tokens}
        self.known = Remembered(lambda word: self._pack(self.word_ids(_spelled(word))))
        self.known_spelled = Remembered(lambda word: self._pack(self.word_ids(word)))

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word, given in the tokenizer's letters for bytes."""
        parts = [self.first[c] for c in word[:-1]]
        parts.append(self.first[word[-1] + self.suffix])
        if len(parts) > SHORT_WORD:
            return self._long_word_ids(parts)
        rank_of = self.ranks.get
        ranks = [rank_of(pair, _NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != _NO_RANK:
            at = ranks.index(lowest)
            parts[at] = self.joined[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), _NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), _NO_RANK)
        return parts

    def _long_word_ids(self, parts: list[int]) -> list[int]:
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(self.ranks[pair], at, pair) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at, pair = heapq.heappop(heap)
            right = after[at]
            if right >= len(parts) or (parts[at], parts[right]) != pair:
                continue  # one of the two has been joined since
            parts[at], parts[right], after[at] = self.joined[rank], -1, after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(parts):
                    pair = parts[left], parts[after[left]]
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], left, pair))
        return [part for part in parts if part >= 0]

    def _pack(self, ids: list[int]) -> bytes:
        return b"".join(map(self.packed.__getitem__, ids))

    def _plain_ids(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            normal = self.rules.normalizer.normalize_str(text)
            words = [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]
            return self.known_spelled.ids(words)
        return self.known.ids(_WORD.findall(text.lower()))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not self.special or not any(map(text.__contains__, self.special)):
            return self._plain_ids(text)
        return b"".join(self.packed[self.special[piece]] if piece in self.special else self._plain_ids(piece)
                        for piece in self.split_special.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens joined by spaces, as the library does for a file without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def codec(text: str) -> WordBpe:
    """One codec per worker process, so that tasks share the words it remembers."""
    return WordBpe(text)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token ids and the text decoded from them.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit integers) and decoded. A null
    or empty text has no ids and decodes to the empty text. ``tokenizer`` is the text of a
    tokenizer file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer)
        for batch in tables.slices(batches):
            ids = [bpe.encode(text) for text in tables.strings(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token ids as an array, and a digest of the text that they decode to, by which
    a reader can tell that it decodes them alike: doc_id, n_tokens, ids and decoded_sha256."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer)
        for batch in tables.slices(batches):
            encoded = [bpe.encode(text) for text in tables.strings(batch)]
            ids = [np.frombuffer(packed, "<i4") for packed in encoded]
            digests = [hashlib.sha256(bpe.decode(packed).encode()).hexdigest() for packed in encoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(digests, pa.string())], ["doc_id", "n_tokens", "ids", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, decoded_sha256 string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text decoded from them."""
    return token_digests(encode_and_decode(tables.read(spark, root, "documents"), tokenizer_json()))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.selectExpr("doc_id", "CAST(length(ids) / 4 AS BIGINT) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
                              "sha2(decoded, 256) AS decoded_sha256")

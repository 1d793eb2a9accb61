"""Token-id files: a corpus as token ids, compressed per document, in document order.

A token file set is a folder with two Parquet tables. ``dictionary`` holds one zstandard
dictionary and its hash. ``packs`` holds rows of about ``PACK_BYTES`` of compressed ids: the
ids of each document are a zstandard frame of their own (made with the dictionary, which is
what lets short documents compress at all), and arrays beside the frames say which documents
they are, where each frame ends and how many ids it has. One document can thus be read
without touching its neighbours. Packs are in ascending document order.

Ids are stored as little-endian unsigned integers, of 16 bits where the vocabulary allows it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.bpe import WordBpe, tokenizer_json

END_OF_DOCUMENT = 2
PACK_BYTES = 4 * 2**20
#: The dictionary is trained on so many documents at most, and has so many bytes at most.
TRAINING_DOCUMENTS = 500
DICTIONARY_BYTES = 64 * 2**10

_PACKS = ("shard int, pack int, tokens_before long, dictionary string, doc_ids array<bigint>, n_tokens array<bigint>, "
          "ends array<bigint>, frames binary, id_bytes int")


class LibraryEncoder(WordBpe):
    """Has the tokenizers library's model encode each word that it hasn't met."""

    def __init__(self, text: str):
        super().__init__(text)
        self.id_type = "<u2" if max(self.tokens) < 2**16 else "<u4"

    def word_ids(self, word: str) -> list[int]:
        return [token.id for token in self.rules.model.tokenize(word)]

    def document(self, text: str) -> np.ndarray:
        ids = np.frombuffer(self.encode(text), "<u4")
        return np.append(ids, END_OF_DOCUMENT).astype(self.id_type)


@functools.lru_cache(maxsize=1)
def encoder(text: str) -> LibraryEncoder:
    return LibraryEncoder(text)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for the ids of ``docs``, trained on up to ``TRAINING_DOCUMENTS`` of them.

    Too few or too small documents give an empty dictionary, which compresses as none does."""
    sample = [row.text or "" for row in docs.select("text").limit(TRAINING_DOCUMENTS).toLocalIterator()]
    encode = LibraryEncoder(tokenizer).document
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [encode(text).tobytes() for text in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of every document to new files under ``path``.

    A null or empty text has just the end id. Rows with the same doc_id stay separate."""
    dictionary = train_dictionary(docs, tokenizer)
    name = _hash(dictionary)
    spark = docs.sparkSession
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level=1)  # else each document would load it anew
        compress = zstandard.ZstdCompressor(level=1, dict_data=shared).compress
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, frames, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            ends = np.cumsum([len(frame) for frame in frames])
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "pack": number, "tokens_before": before, "dictionary": name, "doc_ids": doc_ids, "n_tokens": counts,
                "ends": ends.tolist(), "frames": b"".join(frames), "id_bytes": int(encode.id_type[-1])}], schema)

        schema = pa.schema([
            ("shard", pa.int32()), ("pack", pa.int32()), ("tokens_before", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary()),
            ("id_bytes", pa.int32())])
        for batch in tables.slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), tables.strings(batch)):
                ids = encode.document(text)
                doc_ids.append(doc_id)
                counts.append(len(ids))
                frames.append(compress(ids.tobytes()))
                size += len(frames[-1])
                if size >= PACK_BYTES:
                    yield full()
                    number, before = number + 1, before + sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
        if frames:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _PACKS).write.option("compression", "uncompressed").parquet(f"{path}/packs")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the files under ``path``: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(stored.content)
    packs = spark.read.schema(_PACKS).parquet(f"{path}/packs")
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each shard, of which there are as many as tasks that wrote the files.
    shards = packs.groupBy("shard").agg(F.sum(tokens).alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    packs = packs.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("tokens_before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                pack = batch.slice(row, 1).to_pylist()[0]
                if pack["dictionary"] != _hash(dictionary):
                    raise ValueError(f"pack {pack['shard']}-{pack['pack']} was written with another dictionary")
                counts, frames = pack["n_tokens"], memoryview(pack["frames"])
                bounds = [0, *pack["ends"]]
                starts = (pack["start"] + np.cumsum([0, *counts[:-1]])).tolist()
                for k in range(0, len(counts), tables.ROWS_AT_ONCE):
                    part = slice(k, k + tables.ROWS_AT_ONCE)
                    ids = [np.frombuffer(decompress(frames[a:b]), f"<u{pack['id_bytes']}").astype("<u4").tobytes()
                           for a, b in zip(bounds[part], bounds[k + 1:k + 1 + tables.ROWS_AT_ONCE])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pack["doc_ids"][part], pa.int64()), pa.array(starts[part], pa.int64()),
                         pa.array(counts[part], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return packs.mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every document to token files, read them back, and return each document's place,
    length and checksum."""
    path = tables.new_folder(spark, "token-files")
    write_token_files(tables.read(spark, root, "documents"), tokenizer_json(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Token ids in length-delimited binary files with an offset index for shuffled reads.

A file is a row of records, each framed as

    length of the data (unsigned 64 bit) | masked checksum of the length (unsigned 32 bit)
    the data                             | masked checksum of the data (unsigned 32 bit)

The checksum is CRC-32, rotated right by 15 bits plus a constant, so that data which itself holds
checksums keeps a useful one. The data are the document's id (signed 64 bit) and its token ids, two
bytes each where the vocabulary allows it and four otherwise. All numbers are little-endian.

Beside each ``<part>.tokens`` lies ``<part>.index``: the offset of every record (unsigned 64 bit),
with which a reader can visit the records in any order. A Parquet table ``manifest`` lists the files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.pretokens import encode_texts
from reelcast.llm.stores import new_file, open_store

MASK = 0xA282EAD8
HEAD = 12
REMEMBERED = 300_000
MANIFEST = "part int, width int, n_records long, n_tokens long, n_bytes long"


def masked(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    head = len(data).to_bytes(8, "little")
    return b"".join((head, masked(head).to_bytes(4, "little"), data, masked(data).to_bytes(4, "little")))


def unframe(buffer: bytes | memoryview, at: int = 0) -> tuple[bytes, int]:
    """The data of the record at an offset, and the offset after it; an error if it is damaged."""
    head = bytes(buffer[at:at + 8])
    size = int.from_bytes(head, "little")
    if len(head) < 8 or masked(head) != int.from_bytes(buffer[at + 8:at + HEAD], "little"):
        raise ValueError(f"damaged record length at offset {at}")
    data = bytes(buffer[at + HEAD:at + HEAD + size])
    if len(data) < size or masked(data) != int.from_bytes(buffer[at + HEAD + size:at + HEAD + size + 4], "little"):
        raise ValueError(f"damaged record at offset {at}")
    return data, at + HEAD + size + 4


@cache
def _encoder(tokenizer: bytes) -> Callable:
    """Encode distinct pre-tokens with the tokenizers library, remembering them between batches."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    library.encode_special_tokens = True
    known: dict[str, bytes] = {}

    def encode(words: list[str], _hashes: np.ndarray) -> list[bytes]:
        new = [w for w in words if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = words
        ids = [e.ids for e in library.encode_batch_fast(new, add_special_tokens=False)]
        flat = np.fromiter((i for x in ids for i in x), np.uint32).tobytes()
        at = 0
        for word, own in zip(new, ids):
            known[word] = flat[at:(at := at + 4 * len(own))]
        return [known[w] for w in words]

    return encode


def write_token_files(df: DataFrame, folder: str, tokenizer: bytes, end_id: int, id_column: str = "doc_id",
                      text: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending order of the id.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer. A null or empty text is stored as
    the end id alone. Rows without an id are an error, since a record could not be traced to its
    document; rows that share an id are all stored, in the order of their texts. ``folder`` must be
    new or empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    columns = [F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encode, part = _encoder(shared.value), TaskContext.get().partitionId()
        size = max(Tokenizer.from_buffer(shared.value).get_vocab_size(), end_id + 1)
        kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        end, offsets, total, at = np.array([end_id], kind).tobytes(), [], 0, 0
        with new_file(folder, f"{part:06d}.tokens") as out:
            for batch in batches:
                ids = batch.column("id").to_pylist()
                for own, packed in zip(ids, encode_texts(batch.column("text").to_pylist(), encode), strict=True):
                    if own is None:
                        raise ValueError("a document without an id can't be stored")
                    data = np.frombuffer(packed, "<u4").astype(kind).tobytes() + end
                    record = frame(own.to_bytes(8, "little", signed=True) + data)
                    out.write(record)
                    offsets.append(at)
                    at, total = at + len(record), total + len(data) // kind.itemsize
        with new_file(folder, f"{part:06d}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        rows = {"part": part, "width": kind.itemsize, "n_records": len(offsets), "n_tokens": total, "n_bytes": at}
        yield pa.RecordBatch.from_pylist([rows], pa.schema(
            [("part", pa.int32()), ("width", pa.int32())] + [(k, pa.int64()) for k in [*rows][2:]]))

    ordered = df.select(*columns).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


# Bytes of records that a reading task holds at once.
READ_BYTES = 8 << 20


def read_token_files(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """One row per record: doc_id, start (tokens stored before it), n_tokens and packed token_ids.

    With ``shuffle_seed`` each file's records come in a seeded random order, found by the index.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for file in (row for batch in batches for row in batch.to_pylist() if row["n_records"]):
            with store.open_input_file(f"{path}/{file['part']:06d}.index") as source:
                offsets = np.frombuffer(source.read(), "<u8").astype(np.int64)
            sizes = np.diff(offsets, append=file["n_bytes"])
            starts = file["start"] + (offsets - offsets[0] - (HEAD + 12) * np.arange(len(offsets))) // file["width"]
            with store.open_input_file(f"{path}/{file['part']:06d}.tokens") as source:
                if shuffle_seed is None:
                    ends = np.flatnonzero(np.diff((offsets // READ_BYTES), append=-1)) + 1
                    groups = [np.arange(a, b) for a, b in zip([0, *ends[:-1]], ends)]
                else:
                    order = np.random.default_rng([shuffle_seed, file["part"]]).permutation(len(offsets))
                    groups = np.array_split(order, max(1, file["n_bytes"] // READ_BYTES))
                for group in groups:
                    yield _records(source, group, offsets, sizes, starts, file["width"], shuffle_seed is None)

    parts = files.repartition(max(1, files.count()))
    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def _records(source, group, offsets, sizes, starts, width: int, adjacent: bool) -> pa.RecordBatch:
    if adjacent:
        first = int(offsets[group[0]])
        source.seek(first)
        buffer = memoryview(source.read(int(offsets[group[-1]] + sizes[group[-1]]) - first))
    ids, tokens = [], []
    for i in group.tolist():
        if not adjacent:
            source.seek(int(offsets[i]))
            buffer, first = memoryview(source.read(int(sizes[i]))), int(offsets[i])
        data, _ = unframe(buffer, int(offsets[i]) - first)
        ids.append(int.from_bytes(data[:8], "little", signed=True))
        tokens.append(np.frombuffer(data, f"<u{width}", offset=8).astype("<u4").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts[group], pa.int64()),
         pa.array([len(x) // 4 for x in tokens], pa.int64()), pa.array(tokens, pa.binary())],
        ["doc_id", "start", "n_tokens", "token_ids"])

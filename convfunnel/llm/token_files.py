"""Token ids of a corpus in files that can be read one document at a time.

A file holds the ids (little-endian unsigned 32-bit) of a range of documents in
ascending doc_id order. Each document is a Zstandard frame of its own, and the
last frame but one is a seek table: a skippable frame with every document's id,
position, sizes and checksum. Rows are parted by an empty skippable frame, so a
whole file is also a valid Zstandard stream for any other reader.

Spark's own writer and reader move the bytes, so files can lie in any store that
Spark reaches, and its commit keeps half-written files of lost tasks out.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convfunnel.llm.tokens import text_encoder

#: An empty skippable frame: its magic number and a length of 0.
SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
_TABLE_MAGIC = 0x184D2A5E
#: Closes the seek table, after the number of its entries.
_FOOTER = struct.Struct("<Q8s")
_MARK = b"TOKSEEK1"
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("at", "<u8"), ("packed", "<u8"), ("tokens", "<u8"), ("crc32", "<u4")])
#: Bytes of frames in one row, about.
_ROW_BYTES = 4 << 20


def _frames(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = text_encoder(tokenizer).encode, end_id.to_bytes(4, "little")
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    entries: list[tuple] = []
    held: list[bytes] = []
    at = size = 0

    def row(data: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["frames"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py()) + end
            frame = compressor.compress(ids)
            entries.append((doc_id or 0, doc_id is not None, at + size, len(frame), len(ids) // 4, zlib.crc32(ids)))
            held.append(frame)
            size += len(frame)
            if size >= _ROW_BYTES:
                yield row(b"".join(held))
                at, size, held = at + size + len(SEPARATOR), 0, []
    if held:
        yield row(b"".join(held))
    if entries:
        table = np.array(entries, dtype=ENTRY).tobytes() + _FOOTER.pack(len(entries), _MARK)
        yield row(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode doc_id and text into files below ``path``, which must not exist.

    Files and the documents in them ascend by doc_id, nulls first. Null texts
    count as empty; each document ends with ``end_id``. Rows that share a
    doc_id are written one after the other.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = ordered.mapInArrow(partial(_frames, tokenizer=tokenizer, end_id=end_id), "frames binary")
    frames.select(F.col("frames").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def seek_table(data: memoryview | bytes) -> np.ndarray:
    """The seek table of a file's bytes."""
    end = len(data) - len(SEPARATOR)
    count, mark = _FOOTER.unpack_from(data, end - _FOOTER.size)
    if mark != _MARK:
        raise ValueError("not a token file, or one that was cut off")
    return np.frombuffer(data, ENTRY, count, end - _FOOTER.size - count * ENTRY.itemsize)


def document_ids(data: memoryview | bytes, entry: np.void) -> bytes:
    """Decompress one document's ids and check them against the seek table."""
    at, packed = int(entry["at"]), int(entry["packed"])
    ids = zstandard.ZstdDecompressor().decompress(data[at : at + packed])
    if len(ids) != 4 * entry["tokens"] or zlib.crc32(ids) != entry["crc32"]:
        raise ValueError(f"the tokens of document {entry['doc_id']} are damaged")
    return ids


def _documents(batches: Iterator[pa.RecordBatch], wanted: frozenset[int] | None) -> Iterator[pa.RecordBatch]:
    names = ["file", "doc_id", "start", "n_tokens", "ids"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = memoryview(content.as_buffer())
            if not len(data):
                continue
            table = seek_table(data)
            starts = np.cumsum(table["tokens"]) - table["tokens"]
            chosen = np.arange(len(table)) if wanted is None else np.flatnonzero(np.isin(table["doc_id"], list(wanted)) & table["has_id"])
            # about _ROW_BYTES of ids at a time
            cuts = np.flatnonzero(np.diff(4 * np.cumsum(table["tokens"][chosen]) // _ROW_BYTES)) + 1
            for some in np.split(chosen, cuts):
                rows = [(file, int(e["doc_id"]) if e["has_id"] else None, int(s), int(e["tokens"]), document_ids(data, e)) for e, s in zip(table[some], starts[some], strict=True)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """One row per document: file, doc_id, start (tokens of the file before it), n_tokens and ids.

    With ``doc_ids`` only those documents are decompressed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    return files.mapInArrow(partial(_documents, wanted=wanted), "file string, doc_id long, start long, n_tokens long, ids binary")


def with_corpus_starts(documents: DataFrame) -> DataFrame:
    """Turn starts within files into starts within the corpus; needs every document's row.

    Files count in the order in which they were written, by the number in their names.
    """
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    sizes = documents.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, 0))
    before = sizes.select(F.col("file").alias("_file"), (upto - F.col("tokens")).alias("_before"))
    joined = documents.join(before, F.col("file") == F.col("_file"))
    return joined.withColumn("start", F.col("start") + F.col("_before")).drop("_file", "_before")

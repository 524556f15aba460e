"""Pack documents into training sequences of power-of-two lengths.

Each document's tokens are cut into pieces whose lengths are the powers of two
that add up to its length. Pieces of equal length share a bucket, from which
batches are drawn, so no sequence holds tokens of two documents and none is
padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.tokens import KEPT, text_encoder

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: Bytes of token ids in one output batch, about.
_BATCH_BYTES = 8 << 20


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, falling, none above ``longest``."""
    return [longest] * (n // longest) + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if n % longest >> bit & 1]


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, longest: int, kept: int) -> Iterator[pa.RecordBatch]:
    encode, end = text_encoder(tokenizer, kept).encode, end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py()) + end
            start, n = 0, len(ids) // 4
            for length in binary_lengths(n, longest):
                rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)]))
                start += length
            held += len(ids)
            if held >= _BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def pack_by_powers_of_two(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096, kept: int = KEPT) -> DataFrame:
    """One row per sequence, which is one piece of one document.

    Takes doc_id and text and returns doc_id, start (tokens of the document
    before the piece), length (a power of two, at most ``longest``, itself one),
    doc_tokens, ids (little-endian unsigned 32-bit), bucket (the length's
    exponent), sequence_id (unique in one result) and offset (always 0).
    ``end_id`` closes each document, so an empty or null text gives one sequence
    of one token. Repeated rows are packed once each. An empty table gives an
    empty result. Write with ``partitionBy("bucket")`` to store each length apart.
    ``kept`` bounds the word pieces whose ids a Python worker remembers: fewer
    need less memory and more time, and the result is the same.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    cut = partial(_pieces, tokenizer=tokenizer, end_id=end_id, longest=longest, kept=kept)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _SCHEMA)
    return pieces.withColumns(
        {
            "bucket": F.log2("length").cast("int"),
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
        }
    )

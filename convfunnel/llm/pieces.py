"""SentencePiece merges of whole texts by backtracking, and what piece ids give back.

A text's pieces are those that merging its characters, best pair first, would leave.
Such a sequence is the only one in which merging any two neighbours' characters anew
leaves just these two. So the longest piece at each place is tried first, then the
shorter ones that begin it; places from which no fitting sequence goes on are marked
and never tried again. Every text takes time in proportion to its length.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.tokens import Kept

#: How pieces spell a space.
SPACE = "▁"
#: Stretches of text, and pairs of pieces, that a worker keeps at most.
KEPT = 400_000
#: Bytes of ids in one output batch, about.
_BATCH_BYTES = 8 << 20


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceModel:
    """A SentencePiece model of the merge type with byte fallback."""

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.spelled = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spelled[library.unk_id()] = " ⁇ ".encode()
        self._control = {i for i in ids if library.is_control(i)}
        self._after_space = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}

        self._longest = ahocorasick.Automaton()
        for piece in self.ids:
            self._longest.add_word(piece, len(piece))
        self._longest.make_automaton()
        #: For each piece the next shorter one that begins it.
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), p[:1]) for p in self.ids if len(p) > 1}
        self._fits = Kept(self._stay_apart, KEPT)
        self._stretches = Kept(self._encode_stretch, KEPT)
        # Nothing merges across the end of a stretch: a space begins pieces and never ends
        # them, and characters that stand in no longer piece stay alone.
        self._merging = {c for p in self.ids if len(p) > 1 for c in p}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces of several words")
        kinds = [{c for c in self._merging if c.isalpha()}, {c for c in self._merging - {SPACE} if not c.isalpha()}]
        if any(not kinds[0].isdisjoint(p) and not kinds[1].isdisjoint(p) for p in self.ids):
            kinds = [kinds[0] | kinds[1]]
        kinds = ["".join(re.escape(c) for c in sorted(kind)) for kind in kinds if kind]
        self._cut = re.compile("|".join([f"{SPACE}*[{kind}]+" for kind in kinds] + [f"{SPACE}+", f"[^{SPACE}{''.join(kinds)}]+"]))

    def merged(self, text: str) -> list[str]:
        """The pieces left when the neighbours with the best score merge until none can, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring pieces are what their characters merge to."""
        return self.merged("".join(pair)) == list(pair)

    def segmented(self, text: str) -> list[str]:
        """The pieces of a stretch of text."""
        longest = bytearray(b"\1") * len(text)
        for end, size in self._longest.iter(text):
            longest[end + 1 - size] = size
        dead = bytearray(len(text) + 1)
        pieces: list[str] = []
        at = 0
        piece = text[: longest[0]]
        while True:
            end = at + len(piece)
            if not dead[end] and (not pieces or self._fits[pieces[-1], piece]):
                pieces.append(piece)
                at = end
                if at == len(text):
                    return pieces
                piece = text[at : at + longest[at]]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                dead[at] = 1
                piece = pieces.pop()
                at -= len(piece)

    def _encode_stretch(self, text: str) -> bytes:
        pieces = self.segmented(text) if text[0] in self._merging else text
        ids: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if known is None else [known]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; an empty or null text has none."""
        if not text:
            return b""
        return b"".join(map(self._stretches.__getitem__, self._cut.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text that ids spell, without the space that every text begins with."""
        if self._control.isdisjoint(ids[:-1]):
            spelled = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace-each-byte")
        else:  # bytes on two sides of a control id make no character together
            spelled, part = "", []
            for i in [*ids, next(iter(self._control))]:
                if i in self._control:
                    spelled += b"".join(map(self.spelled.__getitem__, part)).decode("utf-8", "replace-each-byte")
                    part = []
                else:
                    part.append(i)
        first = next((i for i in ids if i not in self._control), None)
        return spelled[1:] if first in self._after_space else spelled


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker's copy of a model file."""
    return PieceModel(path)


def _encoded(batches: Iterator[pa.RecordBatch], model: str, end_id: int | None, decoded: bool) -> Iterator[pa.RecordBatch]:
    pieces = piece_model(model)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    doc_ids: list[int | None] = []
    rows: list[bytes] = []

    def batch_of() -> pa.RecordBatch:
        bounds = np.cumsum([0, *(len(ids) // 4 for ids in rows)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))
        columns = {"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids}
        if decoded:
            columns["text"] = pa.array([pieces.decode(np.frombuffer(r, dtype="<i4").tolist()) for r in rows], pa.string())
        return pa.RecordBatch.from_pydict(columns)

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            doc_ids.append(doc_id)
            rows.append(pieces.encode(text.as_py()) + end)
            held += len(rows[-1])
            if held >= _BATCH_BYTES:
                yield batch_of()
                doc_ids, rows, held = [], [], 0
    if rows:
        yield batch_of()


def encode_documents(docs: DataFrame, model: str, end_id: int | None = None, decoded: bool = False) -> DataFrame:
    """The piece ids of whole texts, as the sentencepiece library gives them without sampling.

    Takes doc_id and text, and returns doc_id and ids, one row per input row;
    other columns don't matter. ``model`` is a merge-type model file with byte fallback, which
    every executor must have. ``end_id`` closes each text. With ``decoded``, text
    holds what the ids give back. Null and empty texts have no ids but the end's.
    An empty table gives an empty result.
    """
    schema = "doc_id long, ids array<int>" + ", text string" * decoded
    encode = partial(_encoded, model=model, end_id=end_id, decoded=decoded)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)

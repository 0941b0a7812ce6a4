"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks over the characters and keeps, for each boundary, the last
piece of the best path to it. A BPE model's best path is the one that its merges
would leave alone: every two neighbouring pieces, encoded on their own, stay as
they are. Pieces have a longest length, so only a window of that many boundaries
can still be continued; whenever all paths in the window come from one common
boundary, the ids before it are final and leave the window. Memory therefore
does not depend on the text's length.

Where no piece of the model can span two neighbouring characters, as at the start
of a word, all paths converge at once. The stretches between such places repeat a
lot and are cached in each worker.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, struct_array, text_function
from sessionflow.llm.recent import Recent

SPACE = "▁"
#: Ways to cut a text at places that no piece spans, the finest first; which ones hold depends on the model.
STRETCHES = (f"{SPACE}*(?:[^\\W\\d_²³¹]+|\\d+|(?:[^\\w{SPACE}]|[_²³¹])+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")
#: Stretches, and pairs of neighbouring pieces, that a worker remembers.
CACHED = 100_000
SEAMS = 200_000
BEGINNING: dict[str, bool] = {}


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        normal = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i)
                                         or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in normal}
        by_score = sorted(normal, key=lambda i: (-self.library.get_score(i), i))
        self.ranks = {self.pieces[i]: rank for rank, i in enumerate(by_score)}
        self.halves: dict[str, tuple[str, str]] = {}
        #: For each piece that merges can make, whether it stays apart from pieces met to its left.
        self.after: dict[str, dict[str, bool]] = {p: {} for p in self.ids if self._merged(p) == [p]}
        #: The same for all beginnings of these pieces; BEGINNING for those that are no such piece themselves.
        self.walks: dict[str, dict[str, bool]] = {p[:n]: BEGINNING for p in self.after for n in range(1, len(p))}
        self.walks.update(self.after)
        self.longest = max(map(len, self.ids))
        self.stretches = next(split for split in (re.compile(x, re.S).findall for x in STRETCHES)
                              if all(len(split(piece)) == 1 for piece in self.ids))
        self.texts = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for i in ids:
            if self.library.is_byte(i):
                self.texts[i] = bytes([int(self.pieces[i][3:5], 16)])
            elif self.library.is_control(i):
                self.texts[i] = b""
        self.known = Recent(self._encoded, CACHED)
        self.seams = 0

    def _merged(self, text: str) -> list[str]:
        """The text's characters after all merges, the best-scored and then leftmost first."""
        parts, history = list(text), self.halves
        while len(parts) > 1:
            ranks = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranks)
            if rank == len(self.ranks):
                break
            joined = parts[i] + parts[i + 1]
            history.setdefault(joined, (parts[i], parts[i + 1]))
            parts[i:i + 2] = [joined]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the model's merges leave two neighbouring pieces as they are.

        Undo the merges next to the seam, latest first. The pieces merge if a
        merge over the seam would have come before the one just undone.
        """
        ranks, halves, before = self.ranks, self.halves, len(self.ranks)
        while True:
            if ranks.get(left + right, before) < before:
                return False
            from_left, from_right = halves.get(left), halves.get(right)
            if from_left and not (from_right and ranks[right] >= ranks[left]):
                before, left = ranks[left], from_left[1]
            elif from_right:
                before, right = ranks[right] + 1, from_right[0]
            else:
                return True

    def _emit(self, piece: str) -> list[int]:
        """A piece's id, or the ids of its bytes if it is a character that the model lacks."""
        number = self.ids.get(piece)
        return [number] if number is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def search(self, text: str):
        """Yield lists of final ids of ``text``, in order, as soon as all open paths share them.

        Every boundary has one path to it that merges leave alone, so a piece
        that ends where a path has already come to needs no look at its seam.
        """
        last: dict[int, str] = {0: ""}  # boundary -> last piece of the path to it
        walks, size = self.walks, len(text)
        done, next_check = 0, 2 * self.longest
        for start in range(size):
            left, end, piece = last[start], start + 1, text[start]
            if piece not in walks and end not in last and (not left or self._stay_apart(left, piece)):
                last[end] = piece  # a character that the model lacks
            while piece in walks:
                if end not in last and (met := walks[piece]) is not BEGINNING:
                    if left not in met:
                        met[left] = not left or self._stay_apart(left, piece)
                        self.seams += 1
                    if met[left]:
                        last[end] = piece
                if end == size:
                    break
                end += 1
                piece = text[start:end]
            if start == next_check:
                common = self._converged(last, start)
                if common > done:
                    yield self._path(last, done, common)
                    for boundary in [b for b in last if b < common]:
                        del last[boundary]
                    done = common
                next_check = start + self.longest
        yield self._path(last, done, size)

    def _converged(self, last: dict[int, str], start: int) -> int:
        """The latest boundary through which the paths to all boundaries after ``start`` lead."""
        floor = min(last)
        open_ends = {b for b in last if b > start}
        while len(open_ends) > 1:
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(max(floor, furthest - len(last[furthest])))
        return open_ends.pop()

    def _path(self, last: dict[int, str], begin: int, end: int) -> list[int]:
        pieces = []
        while end > begin:
            pieces.append(last[end])
            end -= len(last[end])
        return [i for piece in reversed(pieces) for i in self._emit(piece)]

    def _encoded(self, stretch: str) -> bytes:
        ids = array("i")
        for part in self.search(stretch):
            ids.extend(part)
        if self.seams > SEAMS:
            for met in self.after.values():
                met.clear()
            self.seams = 0
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        stretches = self.stretches(self.library.normalize(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)

    def decode(self, ids) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(ids) for ids in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *arrays]))


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the column ``into`` with the piece ids (``array<int>``) of each text.

    The ids equal those of the SentencePiece library for the BPE model at
    ``model_path``, without begin or end ids. Null and empty texts have no ids.
    Other columns stay as they are; one already called ``into`` is replaced.
    """
    model = _model(df, model_path)
    convert = text_function(lambda texts: _lists([_codec(model.value).encode(t or "") for t in texts]), "array<int>")
    return df.withColumn(into, convert(F.col(quoted(text))))


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the column ``into`` with the text that piece ids stand for; null ids count as none."""
    model = _model(df, model_path)
    convert = text_function(lambda rows: pa.array([_codec(model.value).decode(r or ()) for r in rows], pa.string()),
                            "string")
    return df.withColumn(into, convert(F.col(quoted(ids))))


def encoded_documents(documents: DataFrame, model_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, piece ids, their number, and whether decoding them gives the text back.

    A text holding U+2581, which the model uses for spaces, comes back with
    spaces in its place and is the only kind that is not restored. Other
    columns are left out; null texts count as empty.
    """
    model = _model(documents, model_path)

    def convert(texts: list[str]) -> pa.Array:
        codec = _codec(model.value)
        ids = [codec.encode(text) for text in texts]
        return struct_array(ids=_lists(ids), restored=pa.array([codec.decode(i.tolist()) == t
                                                                for i, t in zip(ids, texts)]))

    coded = text_function(convert, "struct<ids array<int>, restored boolean>")
    return (documents.select(F.col(quoted(id)), coded(F.coalesce(F.col(quoted(text)), F.lit(""))).alias("coded"))
            .select(F.col(quoted(id)), "coded.ids", F.size("coded.ids").cast("long").alias("n_ids"), "coded.restored"))

"""SentencePiece encoding and decoding as a shortest path through a weighted transducer."""

from __future__ import annotations

import gc
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_FOREVER = float("inf")
# Words and joints between pieces that a Python process remembers. Beyond that it forgets the words not met since the last time.
_REMEMBERED, _JOINTS = 350_000, 1_000_000
# Longer runs without a space are hardly met twice, so they are not remembered.
_LONG = 100
_RUN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary:
    """Piece ids and scores read from a SentencePiece BPE model file with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = p.vocab_size()
        self.data = [b"" if p.is_control(i) or p.is_unused(i) else
                     bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else p.id_to_piece(i).encode() for i in range(n)]
        self.bytes = {self.data[i][0]: i for i in range(n) if p.is_byte(i)}
        plain = [i for i in range(n) if not (p.is_control(i) or p.is_unused(i) or p.is_byte(i) or p.is_unknown(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.merge = {p.id_to_piece(i): -p.get_score(i) for i in plain}
        if len(self.bytes) != 256 or any(len(s) > 1 and SPACE in s.lstrip(SPACE) for s in self.ids):
            raise ValueError("needs a model with byte fallback whose pieces stay within words")


class Transducer(dict):
    """Maps a word to its piece ids as packed 32-bit integers; a word stands for itself behind one space.

    Three transducers are composed with the word: the normaliser (spaces become
    the space mark), the lexicon (an arc per vocabulary piece) and the byte
    fallback (an arc of byte pieces for a character without a piece). A state
    is a position and the piece that led there. An arc weighs nothing if the
    model's merges would leave the two pieces side by side, and is infinitely
    long if they would cut there differently, so the shortest path in the
    tropical semiring is the segmentation that the merges produce. At most one
    piece can end such a path at any position, hence one state each is kept.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        # The lexicon as a tree of characters; a piece's end holds the piece under the empty string.
        self.lexicon: dict = {}
        for piece in vocabulary.ids:
            node = self.lexicon
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece
        self.pairs = {piece[i : i + 2] for piece in vocabulary.ids for i in range(len(piece) - 1)}
        self.longest = max(map(len, vocabulary.ids), default=1)
        self.before: dict[str, bytes] = {}
        self.joints: dict[str, dict[str, float]] = {}
        self.known_joints = 0

    def __missing__(self, word: str) -> bytes:
        packed = self.before.get(word)
        if packed is None:
            # A character that no piece has beside the one before it stands alone; often the last one does, such as a full stop.
            end = len(word)
            while end > 1 and word[end - 2 : end] not in self.pairs:
                end -= 1
            if end < len(word):
                packed = self[word[:end]] + self.pack(list(word[end:]))
            else:
                packed = self.pack(self.path(word if word[:1] == SPACE else SPACE + word))
            if len(word) > _LONG:
                return packed
        if len(self) >= _REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def pack(self, pieces: list[str]) -> bytes:
        """Piece ids, with the byte fallback for characters that have none."""
        ids: list[int] = []
        for piece in pieces:
            known = self.vocabulary.ids.get(piece)
            if known is None:
                ids += [self.vocabulary.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(known)
        return array("i", ids).tobytes()

    def path(self, word: str) -> list[str]:
        """The pieces on the shortest path through the lattice of one word.

        Long arcs are tried first. A position that cannot be left at no cost is
        not on the path, so it is never entered again.
        """
        length, joints_of, lexicon = len(word), self.joints, self.lexicon
        pieces: list[str] = []
        at, left, dead, arcs = 0, "", set(), []
        options: list[str] = []
        fresh = True
        while at < length:
            if fresh:
                options, node = [], lexicon
                for char in word[at : at + self.longest]:
                    node = node.get(char)
                    if node is None:
                        break
                    if "" in node:
                        options.append(node[""])
                if not options or len(options[0]) > 1:
                    options.insert(0, word[at])
                arcs.append(options)
            joints = joints_of.get(left)
            if joints is None:
                joints = joints_of[left] = {}
            fresh = False
            while options:
                piece = options.pop()
                if dead and at + len(piece) in dead:
                    continue
                weight = joints.get(piece)
                if (self.weigh(joints, left, piece) if weight is None else weight) == 0:
                    pieces.append(piece)
                    at += len(piece)
                    left, fresh = piece, True
                    break
            if not fresh:
                dead.add(at)
                arcs.pop()
                at -= len(pieces.pop())
                options, left = arcs[-1], pieces[-1] if pieces else ""
        return pieces

    def weigh(self, joints: dict[str, float], left: str, right: str) -> float:
        """0 if the merges leave `left` and `right` as they are when they meet, else infinity."""
        if self.known_joints >= _JOINTS:
            self.joints.clear()
            joints = self.joints[left] = {}
            self.known_joints = 0
        self.known_joints += 1
        wanted = [left, right] if left else [right]
        weight = joints[right] = 0.0 if self.merged(left + right) == wanted else _FOREVER
        return weight

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored result first, until none is in the vocabulary."""
        symbols, order = list(text), self.vocabulary.merge
        while len(symbols) > 1:
            joined = [order.get(a + b, _FOREVER) for a, b in zip(symbols, symbols[1:])]
            best = min(joined)
            if best == _FOREVER:
                break
            at = joined.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        marked = text.replace(" ", SPACE)
        if SPACE * 2 in marked or marked[0] == SPACE or marked[-1] == SPACE:
            return b"".join(map(self.__getitem__, _RUN.findall(SPACE + marked)))
        return b"".join(map(self.__getitem__, marked.split(SPACE)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a piece sequence; bytes that form no character become the replacement character."""
        text = b"".join(map(self.vocabulary.data.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


_OPEN: dict[str, Transducer] = {}


@dataclass(frozen=True)
class PieceCodec:
    """Encodes and decodes columns with one model file, which Spark ships to every executor."""

    name: str

    @classmethod
    def load(cls, df: DataFrame, model_path: str) -> PieceCodec:
        df.sparkSession.sparkContext.addFile(model_path)
        return cls(model_path.rstrip("/").rsplit("/", 1)[-1])

    def transducer(self) -> Transducer:
        """Compiled once per Python process."""
        if self.name not in _OPEN:
            with open(SparkFiles.get(self.name), "rb") as f:
                _OPEN[self.name] = Transducer(Vocabulary(f.read()))
            # The lexicon stays for good, so looking for garbage in it again and again is in vain.
            gc.freeze()
        return _OPEN[self.name]

    def encode(self, text: Column) -> Column:
        """Piece ids of each text; null stays null, an empty text has none."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            machine = self.transducer()
            values, ends = bytearray(), [0]
            for text in texts:
                values += machine.encode(text.as_py() or "")
                ends.append(len(values) // 4)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, dtype=np.int32)), mask=texts.is_null())

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The texts of piece ids; null stays null."""

        @F.arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            machine = self.transducer()
            ends, values = rows.offsets.to_numpy(), rows.values.to_numpy(zero_copy_only=False)
            known = rows.is_valid().to_pylist()
            return pa.array([machine.decode(values[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], known)], pa.string())

        return decode(ids)


def with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """`docs` with piece_ids, n_pieces and lossless: whether decoding the ids gives the text back.

    The space mark itself is read as a space, as the model's normaliser does. A
    null text has null ids, no pieces and is lossless. Columns of these names are replaced.
    """
    codec = PieceCodec.load(docs, model_path)
    found = docs.withColumn("piece_ids", codec.encode(docs["text"]))
    back = codec.decode(F.col("piece_ids"))
    return found.withColumn("lossless", back.eqNullSafe(F.translate(docs["text"], SPACE, " "))).withColumn(
        "n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))

"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The states are the pieces of a byte-pair vocabulary. An arc from one piece to
the next costs nothing when the merges of the vocabulary would leave the two
side by side, and is infinite when a merge would have joined them across their
border. Exactly one path through a text then has a finite weight, so the
shortest path in the tropical semiring is the encoding that merging gives.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from math import inf

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches, whole_text

SPACE = "▁"
# Paths and arc weights that each worker remembers; a path takes about 200 bytes.
REMEMBERED = 250_000
# Longer parts are not remembered.
LONGEST_REMEMBERED = 64
# No piece reaches over the border of these parts: a space begins a part, and line ends are bytes.
PARTS = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
# Finer parts, which repeat more, for vocabularies without pieces of Latin letters and other characters.
LATIN = "a-zA-Z\u00c0-\u02af\u1e00-\u1eff"
FINE_PARTS = re.compile(rf"\n|{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|{SPACE}+")
MIXED = re.compile(rf"[{LATIN}][^{LATIN}]|[^{LATIN}{SPACE}][{LATIN}]")


class Transducer:
    """Normaliser, piece arcs and byte fallback of one vocabulary."""

    def __init__(self, pieces: Iterable[tuple[int, str, float]], bytes_: dict[int, int]):
        """`pieces` are number, text and score; `bytes_` has the piece number of each byte."""
        ordered = sorted(pieces, key=lambda x: -x[2])
        self.number = {text: number for number, text, _ in ordered}
        self.bytes = bytes_
        self.stands_for = {number: text.encode("utf-8", "surrogatepass") for text, number in self.number.items()}
        self.stands_for |= {number: bytes([byte]) for byte, number in bytes_.items()}
        self.numbers = {text: array("i", [number]).tobytes() for text, number in self.number.items()}
        self.rank = {text: rank for rank, (_, text, _) in enumerate(ordered) if len(text) > 1}
        self.halves: dict[str, tuple[str, str]] = {}
        self.parts = PARTS if any(map(MIXED.search, self.number)) else FINE_PARTS
        self.paths: dict[str, bytes] = {}
        self.older_paths: dict[str, bytes] = {}
        for text, rank in self.rank.items():
            for cut in range(1, len(text)):
                left, right = text[:cut], text[cut:]
                if self._reachable(left, rank) and self._reachable(right, rank) and self._stay_apart(left, right, rank):
                    self.halves[text] = left, right
                    break
        # Weights of the arcs that lead to each merged piece, by the piece before.
        self.arcs: dict[str, dict[str, float]] = {text: {} for text in self.halves}
        self.known_weights = 0
        # Automaton that reads a part and finds the merged pieces that end at each character. A state is the longest
        # beginning of a piece that was just read; it has the pieces that end there, the longest first.
        self.beginnings = ["", *sorted({text[:end] for text in self.halves for end in range(1, len(text) + 1)})]
        self.states = {text: state for state, text in enumerate(self.beginnings)}
        self.moves: list[dict[str, int]] = [{} for _ in self.beginnings]
        self.endings = [
            tuple((len(text) - cut, text[cut:], self.arcs[text[cut:]]) for cut in range(len(text)) if text[cut:] in self.arcs)
            for text in self.beginnings
        ]

    def _move(self, state: int, character: str) -> int:
        """The automaton's state after one more character."""
        text = self.beginnings[state] + character
        while text not in self.states:
            text = text[1:]
        if character in self.states:  # others may be any character, and are not worth remembering
            self.moves[state][character] = self.states[text]
        return self.states[text]

    def _reachable(self, text: str, before: int) -> bool:
        return len(text) == 1 or (text in self.halves and self.rank[text] < before)

    def _stay_apart(self, left: str, right: str, before: float = inf) -> bool:
        """Whether no merge earlier than `before` joins two pieces across their border.

        Undoes the merges inside both pieces, latest first, and looks at what
        stood at the border in between.
        """
        limit = before
        while True:
            if self.rank.get(left + right, inf) < limit:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:  # of equal merges the left one comes first
                limit, right = b + 1, self.halves[right][0]

    def weight(self, left: str, right: str) -> float:
        """Weight of the arc from one piece, or from the start, to the merged piece that follows."""
        if self.known_weights >= REMEMBERED:
            for weights in self.arcs.values():
                weights.clear()
            self.known_weights = 0
        self.known_weights += 1
        weight = self.arcs[right][left] = 0.0 if not left or self._stay_apart(left, right) else inf
        return weight

    def shortest_path(self, part: str) -> bytes:
        """Piece numbers along the path of least weight through `part`, as 32-bit integers."""
        moves, endings, numbers = self.moves, self.endings, self.numbers
        starts, last, state = [0], [""], 0
        for end, character in enumerate(part, 1):
            after = moves[state].get(character)
            state = self._move(state, character) if after is None else after
            for size, piece, weights in endings[state]:
                weight = weights.get(last[end - size])
                # Weights are 0 or infinite, so the first finite path is the shortest.
                if (self.weight(last[end - size], piece) if weight is None else weight) == 0:
                    break
            else:
                size, piece = 1, character
            starts.append(end - size)
            last.append(piece)
        path: list[bytes] = []
        end = len(part)
        while end:
            path.append(numbers.get(last[end]) or self._bytes_of(last[end]))
            end = starts[end]
        path.reverse()
        return b"".join(path)

    def _bytes_of(self, character: str) -> bytes:
        """Piece numbers of a character that is no piece, byte by byte."""
        return array("i", [self.bytes[x] for x in character.encode("utf-8", "surrogatepass")]).tobytes()

    def remembered_path(self, part: str) -> bytes:
        """The shortest path through `part`; of a full memory, the half that was used last is kept."""
        path = self.older_paths.get(part) or self.shortest_path(part)
        if len(part) <= LONGEST_REMEMBERED:
            if len(self.paths) >= REMEMBERED // 2:
                self.older_paths = self.paths.copy()
                self.paths.clear()
            self.paths[part] = path
        return path

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a whole text; an empty text has none."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known, find = self.paths, self.remembered_path
        return np.frombuffer(b"".join([known.get(part) or find(part) for part in parts]), np.int32)

    def decode(self, numbers: Iterable[int]) -> str:
        """The text of piece numbers.

        The vocabulary writes a space as ▁, so a ▁ in a text comes back as a
        space. Bytes that are no UTF-8 become replacement characters.
        """
        return b"".join(map(self.stands_for.__getitem__, numbers)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def load(model_file: str) -> Transducer:
    """Compile the byte-pair model in `model_file`.

    Raises ValueError for models whose normaliser changes more than spaces, for
    those without byte fallback, as their encoding can't be undone, and for
    unigram models, whose pieces have no order of merging.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize(" Ａ ﬁ  a ") != f"{SPACE}{SPACE}Ａ{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
        raise ValueError("the model's normaliser changes texts")
    numbers = range(model.get_piece_size())
    bytes_ = {int(model.id_to_piece(n)[1:-1], 16): n for n in numbers if model.is_byte(n)}
    if len(bytes_) != 256:
        raise ValueError("the model has no byte fallback")
    plain = (n for n in numbers if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n)))
    found = [(n, model.id_to_piece(n), model.get_score(n)) for n in plain]
    if any(score % 1 for _, _, score in found):
        raise ValueError("the model's scores are probabilities, not the order of merges")
    return Transducer(found, bytes_)


def encode(docs: DataFrame, transducer: Transducer, decoded: bool = False) -> DataFrame:
    """Append `pieces`, the piece numbers of each whole text; needs the column text.

    With `decoded`, append also the text that they stand for, from the same pass.
    Null and empty texts have no pieces. Earlier columns of the appended names
    are replaced.
    """
    limit_batches(docs.sparkSession, "4m")
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    @F.pandas_udf("pieces array<int>, decoded string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        pieces = [shared.value.encode(text) for text in texts]
        back = [shared.value.decode(numbers.tolist()) if decoded else "" for numbers in pieces]
        return pd.DataFrame({"pieces": pd.Series(pieces, dtype=object), "decoded": pd.Series(back, dtype=object)})

    found = docs.withColumn("_encoded", encoded(whole_text())).withColumn("pieces", F.col("_encoded.pieces"))
    return (found.withColumn("decoded", F.col("_encoded.decoded")) if decoded else found).drop("_encoded")


def decode(rows: DataFrame, transducer: Transducer) -> DataFrame:
    """Append `decoded`, the text of the column `pieces`; null pieces give the empty text."""
    limit_batches(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(transducer)

    @F.pandas_udf("string")
    def decoded(pieces: pd.Series) -> pd.Series:
        return pieces.map(shared.value.decode)

    return rows.withColumn("decoded", decoded(F.coalesce("pieces", F.array().cast("array<int>"))))

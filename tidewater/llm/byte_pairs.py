"""Byte-level byte-pair encoding as a tree reduction, and decoding.

Encodings form a monoid: the tokens of two neighbouring stretches determine the
tokens of both together. A stretch is encoded as two halves, which are joined
by encoding a window around their border anew. The window grows until the
tokens beside it provably stay: a row of tokens is the encoding of its bytes
exactly if the merges leave every two neighbours apart. Long texts are cut into
the parts of the split pattern in the same way, half by half.
"""

from __future__ import annotations

import base64
import sys

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches, whole_text

# The split pattern of the vocabularies that this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# To find a part, the pattern looks at this many characters from its start, or at one past its end.
LOOKS_AHEAD = 3
# Texts up to this many characters are cut into parts in one go, and this many tokens decoded.
LEAF_CHARS = 1 << 18
# Bytes up to this many are merged directly, and remembered.
LEAF_BYTES = 4
# Rank of neighbours that are no token together.
NEVER = 1 << 62
# Parts, short stretches and pairs whose tokens each worker remembers, and the longest of the parts.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 64


class Vocabulary:
    """Ranks of byte strings, which are also the token numbers, and the split pattern of the texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.tokens = {number: token for token, number in ranks.items()}
        self.packed = {token: number.to_bytes(4, sys.byteorder) for token, number in ranks.items()}
        self.find_parts = regex.compile(pattern)
        # What this process remembers: numbers of parts, as bytes, tokens of stretches and of two neighbours together.
        self.parts: dict[str, bytes] = {}
        self.stretches: dict[bytes, list[bytes]] = {}
        self.pairs: dict[tuple[bytes, bytes], list[bytes]] = {}

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.pattern)

    def merge(self, stretch: bytes) -> list[bytes]:
        """Tokens of a short stretch: the neighbours of least rank are joined, leftmost first, while any can be."""
        ranks = self.ranks
        tokens = [stretch[k : k + 1] for k in range(len(stretch))]
        found = [ranks.get(a + b, NEVER) for a, b in zip(tokens, tokens[1:])]
        while found and (best := min(found)) < NEVER:
            at = found.index(best)
            tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
            del found[at]
            if at:
                found[at - 1] = ranks.get(tokens[at - 1] + tokens[at], NEVER)
            if at < len(found):
                found[at] = ranks.get(tokens[at] + tokens[at + 1], NEVER)
        return tokens

    def merge_pair(self, left: bytes, right: bytes) -> list[bytes]:
        """Tokens of two neighbours together; the two themselves if they stay apart."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merge(left + right)
        return found

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of two stretches together, from the tokens of each."""
        left = list(left)
        for at, token in enumerate(right):
            window = self.merge_pair(left[-1], token) if left else [token]
            if left and window == [left[-1], token]:
                return left + right[at:]
            # The window takes in `token`, and tokens on its left for as long as they don't stay.
            del left[-1:]
            while left and self.merge_pair(left[-1], window[0]) != [left[-1], window[0]]:
                window = self.merge(left.pop() + b"".join(window))
            left += window
        return left

    def tokens_of(self, stretch: bytes) -> list[bytes]:
        """Tokens of a stretch of any length, by halves."""
        if len(stretch) <= LEAF_BYTES:
            found = self.stretches.get(stretch)
            if found is None:
                if len(self.stretches) >= REMEMBERED:
                    self.stretches.clear()
                found = self.stretches[stretch] = self.merge(stretch)
            return found
        middle = 1 << (len(stretch) - 1).bit_length() - 1  # a power of two keeps runs of one character aligned
        return self.join(self.tokens_of(stretch[:middle]), self.tokens_of(stretch[middle:]))

    def encode_part(self, part: str) -> bytes:
        """Token numbers of one match of the pattern, as 32-bit integers; a part that is a token has its number."""
        stretch = part.encode("utf-8", "surrogatepass")
        numbers = self.packed.get(stretch) or b"".join([self.packed[token] for token in self.tokens_of(stretch)])
        if len(part) <= LONGEST_REMEMBERED:
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            self.parts[part] = numbers
        return numbers

    def cut(self, text: str, start: int, end: int) -> list[int]:
        """Where the parts of text[start:end] begin, by halves."""
        if end - start <= LEAF_CHARS:
            return [part.start() for part in self.find_parts.finditer(text, start, end)]
        middle = (start + end) // 2
        left, right = self.cut(text, start, middle), self.cut(text, middle, end)
        # Parts for which the pattern looked past the middle are searched anew.
        again = left.pop()
        while left and left[-1] + LOOKS_AHEAD > middle:
            again = left.pop()
        at = 0
        for part in self.find_parts.finditer(text, again, end):
            while at < len(right) and right[at] < part.start():
                at += 1
            if at < len(right) and right[at] == part.start():
                break  # from a common start on, both halves and the whole are cut alike
            left.append(part.start())
        else:
            at = len(right)
        return left + right[at:]

    def encode(self, text: str) -> np.ndarray:
        """Token numbers of a whole text; an empty text has none."""
        if len(text) <= LEAF_CHARS:
            parts = self.find_parts.findall(text)
        else:
            starts = self.cut(text, 0, len(text))
            parts = (text[a:b] for a, b in zip(starts, [*starts[1:], len(text)]))
        known, encode_part = self.parts, self.encode_part
        return np.frombuffer(b"".join([known.get(part) or encode_part(part) for part in parts]), np.int32)

    def decode(self, numbers: np.ndarray) -> bytes:
        """The bytes of token numbers; raises KeyError for a number that is not in the vocabulary."""
        if len(numbers) > LEAF_CHARS:
            middle = len(numbers) // 2
            return self.decode(numbers[:middle]) + self.decode(numbers[middle:])
        return b"".join(map(self.tokens.__getitem__, numbers.tolist()))


def load(rank_file: str, pattern: str = PATTERN) -> Vocabulary:
    """Read a file with a Base64 token and its rank on each line."""
    with open(rank_file, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Append `tokens`, the token numbers of each whole text; needs the column text.

    With `decoded`, append also the bytes that those tokens stand for, from the
    same pass. Null and empty texts have no tokens. Repeated rows are encoded
    alike. Other columns pass unchanged, but earlier columns of the appended
    names are replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("tokens array<int>, decoded binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        tokens = [shared.value.encode(text) for text in texts]
        back = [shared.value.decode(numbers) if decoded else b"" for numbers in tokens]
        return pd.DataFrame({"tokens": pd.Series(tokens, dtype=object), "decoded": back})

    found = docs.withColumn("_encoded", encoded(whole_text())).withColumn("tokens", F.col("_encoded.tokens"))
    return (found.withColumn("decoded", F.col("_encoded.decoded")) if decoded else found).drop("_encoded")


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Append `decoded`, the bytes of the column `tokens`; null tokens give no bytes.

    The result is binary, as tokens can end inside a character. An earlier
    column `decoded` is replaced.
    """
    limit_batches(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def decoded(tokens: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(numbers) for numbers in tokens], dtype=object)

    return rows.withColumn("decoded", decoded(F.coalesce("tokens", F.array().cast("array<int>"))))

"""Byte-level BPE encoding and decoding with a lazily built transducer.

A text is cut by the vocabulary's split pattern and every piece runs through a
finite-state transducer over its bytes. A state stands for all ways in which
the undecided bytes may still be cut into tokens; reading a byte moves to
another state and emits the tokens that no continuation can change any more.
States come into being when a text first needs them and are kept for the next
piece, so common words cost one table step per byte, or one lookup in the memo
of whole pieces.

The transducer rests on a property of merge ranks: a token sequence is the
encoding of its bytes exactly if each two neighbours, merged on their own,
give these two tokens again. The last token of every prefix therefore follows
from the last tokens of shorter prefixes, and the undecided part never reaches
back further than the longest token that could still match.

Ids are stored as packed little-endian unsigned 32-bit integers, the layout of
token files. A NULL text encodes as an empty one.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pre-tokenisation pattern of the byte-level vocabularies with 50k ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts without characters beyond Latin letters, for Python's own, faster engine.
LATIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\w\t-\r \x85\xa0]|_)+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"""
BEYOND_LATIN = re.compile("[^\0-\u024f]")

MEMO_PIECES = 400_000  # pieces kept per worker; beyond it they are encoded anew
MEMO_STATES = 200_000  # states kept per worker, likewise
MEMO_PIECE_CHARS = 64
ROWS_AT_ONCE = 500  # whose ids and decoded texts a worker holds before it passes them on
DECODE_IDS = 65_536


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (base64 token, blank, rank on each line)."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0])}


class Transducer:
    """Bytes of one piece in, token ids out; built state by state as texts need it.

    A state is one or more threads, each with the bytes that begin its next token and a path: the last
    certain token (-1: none that matters) and the undecided ones since. The last thread has begun nothing: its path
    encodes all the bytes read. States and beginnings of tokens are numbered; tables by byte lead from one to the next.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Beginnings of tokens are numbered: the empty one is 0, the longer ones follow in order of length.
        begun = sorted({token[:n] for token in ranks for n in range(1, len(token) + 1)}, key=len)
        number = {b"": 0} | {text: at for at, text in enumerate(begun, 1)}
        self.longer: list[dict[int, int]] = [{} for _ in range(256)]
        for at, text in enumerate(begun, 1):
            self.longer[text[-1]][number[text[:-1]]] = at
        self.token_at = [-1, *(ranks.get(text, -1) for text in begun)]
        self.opens = {number[text[:-1]] for text in begun}
        self.single = sum(len(text) == 1 for text in begun)
        self.span = max(self.tokens) + 1
        self.edges: tuple[dict, dict] = {}, {}
        self.forget()

    def __getstate__(self):
        return self.ranks

    def __setstate__(self, ranks):
        self.__init__(ranks)

    def forget(self) -> None:
        start = ((0, (-1,)),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[int, tuple[tuple, int]]] = [{} for _ in range(256)]
        self.neighbours: dict[int, bool] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``, by plain merging (lowest rank first)."""
        text = self.tokens[token]
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 40))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def edge(self, token: int, side: int) -> list[tuple[int, bytes]]:
        """The token and what lies at its left (0) or right (1) end as its merges are undone, down to one byte."""
        found = self.edges[side].get(token)
        if found is None:
            text = self.tokens[token]
            inner = self.edge(self.halves(token)[side], side) if len(text) > 1 else []
            found = self.edges[side][token] = [(token if inner else -1, text), *inner]
        return found

    def follows(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again, so that they may stand side by side.

        Goes back in time along the seam: of the two tokens that touch there, the one merged last
        is split again, and no merge across the seam may have come before that moment.
        """
        lefts, rights, ranks = iter(self.edge(before, 1)), iter(self.edge(token, 0)), self.ranks
        (left, a), (right, b) = next(lefts), next(rights)
        until = 1 << 40
        while ranks.get(a + b, until) >= until:
            if left > right:
                until = left
                left, a = next(lefts)
            elif right >= 0:
                until = right + 1
                right, b = next(rights)
            else:
                return True
        return False

    def move(self, state: int, byte: int) -> tuple[tuple, int]:
        """Read one byte: the tokens now certain and the next state."""
        longer, threads, whole = self.longer[byte], [], None
        for begun, path in self.states[state]:
            begun = longer.get(begun)
            if begun is None:
                continue
            if whole is None and (token := self.token_at[begun]) >= 0:
                # Exactly one token can end here, so the single byte, which comes last, needs no check.
                before = path[-1]
                fits = before < 0 or begun <= self.single
                if not fits:
                    pair = before * self.span + token
                    fits = self.neighbours.get(pair)
                    if fits is None:
                        fits = self.neighbours[pair] = self.follows(before, token)
                if fits:
                    whole = 0, (*path, token)
            if begun in self.opens:
                threads.append((begun, path))
        threads.append(whole)
        first, out = threads[0][1], ()
        certain = len(first)  # what all paths begin with
        if certain > 1:
            for _, path in threads:
                while path[:certain] != first[:certain]:
                    certain -= 1
            out = first[1:certain]
            # Only the earliest thread can follow the last certain token; where it doesn't, that token no longer matters.
            last = first[certain - 1] if len(first) == certain else -1
            threads = [(begun, (last, *path[certain:])) for begun, path in threads]
        after = tuple(threads)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        self.moves[byte][state] = moved = out, number
        return moved

    def encode(self, piece: bytes) -> list[int]:
        state, ids, moves = 0, [], self.moves
        for byte in piece:
            out, state = moves[byte].get(state) or self.move(state, byte)
            if out:
                ids += out
        ids += self.states[state][-1][1][1:]
        return ids


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Function that cuts a text into the pieces that ``pattern`` finds."""
    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    split_latin, beyond = re.compile(LATIN_PATTERN).findall, BEYOND_LATIN.search
    return lambda text: split(text) if beyond(text) else split_latin(text)


class Pieces(dict):
    """Packed ids by piece, made by the transducer when a piece is first met."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __reduce__(self):
        return Pieces, (self.transducer,)

    def __missing__(self, piece: str) -> bytes:
        if len(self.transducer.states) > MEMO_STATES:
            self.transducer.forget()
        ids = self.transducer.encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MEMO_PIECE_CHARS:
            self[piece] = packed
        return packed

    def trim(self) -> None:
        if len(self) > MEMO_PIECES:
            self.clear()

    def encode(self, texts: Iterable[str | None], split: Callable[[str], list[str]]) -> list[bytes]:
        """Packed ids of whole texts."""
        packed = []
        gc.disable()  # it would walk through all states again and again, and they hold no cycles
        try:
            for text in texts:
                packed.append(b"".join(map(self.__getitem__, split(text))) if text else b"")
                self.trim()
        finally:
            gc.enable()
        return packed


class Codec:
    """Encoder and decoder columns of one vocabulary, which is broadcast once (its size is fixed)."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.pieces = spark.sparkContext.broadcast(Pieces(Transducer(ranks)))
        self.split_pattern = split_pattern

    def encode(self, text: Column) -> Column:
        """Packed ids (binary) of a text column."""
        shared, pattern = self.pieces, self.split_pattern

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pieces, split = shared.value, splitter(pattern)
            for batch in batches:
                yield pd.Series(pieces.encode(batch, split), dtype=object)

        return F.pandas_udf(run, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD, an id without token is an error."""
        shared = self.pieces

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokens = shared.value.transducer.tokens
            for batch in batches:
                yield pd.Series(["".join(decode_stream(tokens, packed or b"")) for packed in batch], dtype=object)

        return F.pandas_udf(run, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of the packed ``ids`` of a text and the text ``decoded`` from them, in one pass over the rows."""
        shared, pattern = self.pieces, self.split_pattern

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, split = shared.value, splitter(pattern)
            tokens = pieces.transducer.tokens
            for batch in batches:
                for at in range(0, len(batch), ROWS_AT_ONCE):
                    ids = pieces.encode(batch.iloc[at : at + ROWS_AT_ONCE], split)
                    yield pd.DataFrame({"ids": ids, "decoded": ["".join(decode_stream(tokens, packed)) for packed in ids]}, dtype=object)

        return F.pandas_udf(run, "ids binary, decoded string")(text)


def decode_stream(tokens: dict[int, bytes], packed: bytes) -> Iterator[str]:
    """Text of packed ids, a stretch at a time; a character split between tokens waits for its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(packed), 4 * DECODE_IDS):
        ids = np.frombuffer(packed[at : at + 4 * DECODE_IDS], "<u4").tolist()
        yield machine.decode(b"".join(map(tokens.__getitem__, ids)))
    yield machine.decode(b"", True)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the packed ``ids`` and the text ``decoded`` from them.

    NULL and empty texts have no ids and decode to an empty text. Other columns
    stay, except earlier ones of these three names.
    """
    coded = Codec(docs.sparkSession, ranks).round_trip(F.col(text))
    return docs.withColumns(
        {"n_tokens": (F.octet_length(coded["ids"]) / 4).cast("long"), "ids": coded["ids"], "decoded": coded["decoded"]}
    )

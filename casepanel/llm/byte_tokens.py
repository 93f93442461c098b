"""Byte-level BPE: texts to token ids and back, by a table over the prefixes of a text.

BPE merges neighbours by rank, so the tokens of a prefix that ends between two tokens of the text are
the text's own. Every prefix therefore has one valid last token, and the table of these tokens,
filled from left to right, holds the encoding of all prefixes at once:

    encoding(prefix) = encoding(prefix without its last token) + its last token

The last token of a prefix is the only one ending there that stays whole beside the last token of what
stands before it. Text that is appended only adds to the table; text that is replaced leaves all before it
as it is. :class:`EncodedText` uses that to keep a text's tokens while it is edited.

Texts are first split into words, numbers, signs and white space, and tokens never reach across:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import struct
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache, partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.words import small_batches

_SPACE, _APOSTROPHE = 0x20, 0x27
#: What stays together after an apostrophe that begins a piece.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: A piece is settled by the text up to this many characters after its end.
_AHEAD = 2
#: Characters of pieces, and pairs of tokens, that are remembered at a time; with more, memory starts anew.
_MOST_KNOWN = 3_000_000
_NEVER = 1 << 62


@cache
def _classes() -> np.ndarray:
    """For every code point: 1 letter, 2 number, 0 white space, 3 other.

    Asked of the library whose results are wanted, as Unicode versions differ in what they call a letter.
    """
    kinds = np.full(0x110000, 3, dtype=np.uint8)
    for kind, pattern in ((0, r"\s"), (1, r"\p{L}"), (2, r"\p{N}")):
        single = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        for start in range(0, 0x110000, 0x800):
            if start != 0xD800:  # Surrogates are no characters.
                found = bytes(single.encode_ordinary("".join(map(chr, range(start, start + 0x800))))).decode()
                kinds[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    return kinds


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text begin, in characters."""
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kinds = _classes()[points]
    starts = np.ones(n, dtype=bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    # The last white space before something else stands alone; a space goes with what follows.
    after = np.flatnonzero(starts[1:] & (kinds[:-1] == 0)) + 1
    starts[after - 1] = True
    starts[after[points[after - 1] == _SPACE]] = False
    for at in np.flatnonzero((points == _APOSTROPHE) & starts).tolist():
        for ending in _ENDINGS:
            if text.startswith(ending, at + 1):
                starts[at + 1] = False
                if at + 1 + len(ending) < n:
                    starts[at + 1 + len(ending)] = True
                break
    return np.flatnonzero(starts)


class ByteEncoder:
    """Encodes and decodes by a file of ranks: a token in base64 and its rank on each line."""

    def __init__(self, ranks: bytes) -> None:
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if any(bytes([i]) not in self._ranks for i in range(256)):
            raise ValueError("the ranks lack single bytes")
        self.tokens = dict(zip(self._ranks.values(), self._ranks, strict=True))
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._forget()

    @cached_property
    def _ended(self) -> dict[bytes, int | None]:
        """Every end of a token; those that aren't tokens themselves have no rank."""
        return {token[i:]: None for token in self._ranks for i in range(1, len(token))} | self._ranks

    def _forget(self) -> None:
        self._known: dict[str, bytes] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._held = 0

    def _merged(self, token: int) -> tuple[list, list] | None:
        """How a token comes about from its bytes: for each merge its rank and the first part after it,
        and the same with the last part. None if merging doesn't lead to the token."""
        if token not in self._edges:
            whole = self.tokens[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            first, last = [(-1, parts[0])], [(-1, parts[-1])]
            while len(parts) > 1:
                rank, at = min((self._ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
                if rank == _NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                first.append((rank, parts[0]))
                last.append((rank, parts[-1]))
            self._edges[token] = (first, last) if len(parts) == 1 else None
        return self._edges[token]

    def _stay(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are: no merge reaches across at any time.

        -1 stands for the beginning of a piece.
        """
        left_edges, right_edges = self._merged(left) if left >= 0 else ([], []), self._merged(right)
        if right_edges is None or left < 0:
            return right_edges is not None
        lefts, rights = left_edges[1], right_edges[0]
        i = j = 0
        while True:
            next_left = lefts[i + 1][0] if i + 1 < len(lefts) else _NEVER
            next_right = rights[j + 1][0] if j + 1 < len(rights) else _NEVER
            across = self._ranks.get(lefts[i][1] + rights[j][1], _NEVER)
            if across < next_left and across <= next_right and across != _NEVER:  # Of equal ranks the first merges.
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """The last token of every prefix of ``piece``; ``table`` holds those of its first prefixes.

        The table begins with -1 for the empty prefix, and grows in place.
        """
        ended, pairs = self._ended, self._pairs
        for end in range(len(table), len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = ended[piece[start:end]]
                if token is not None:
                    pair = (table[start], token)
                    stays = pairs.get(pair)
                    if stays is None:
                        pairs[pair] = stays = self._stay(*pair)
                    if stays:
                        table.append(token)
                        break
        return table

    def read(self, table: list[int], piece: bytes, size: int | None = None) -> list[int]:
        """The tokens of the first ``size`` bytes of ``piece``, by default of all."""
        at = len(piece) if size is None else size
        whole = self._ranks.get(piece[:at])
        if whole is not None:  # A piece that is a token is taken whole, even if merging wouldn't lead to it.
            return [whole]
        out = []
        while at:
            out.append(table[at])
            at -= len(self.tokens[table[at]])
        return out[::-1]

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces. In their order each shares a beginning with the one before, and with it the
        beginning of the table."""
        table, before = [-1], b""
        for piece in sorted(pieces):
            data = piece.encode()
            n = min(len(data), len(before))
            differs = int.from_bytes(data[:n]) ^ int.from_bytes(before[:n])
            del table[1 + n - (differs.bit_length() + 7) // 8 :]
            ids = self.read(self.extend(table, data), data)
            self._known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            self._held += len(piece)
            before = data

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The token ids of each piece, as little-endian unsigned 32-bit integers."""
        if self._held + len(self._pairs) > _MOST_KNOWN:
            self._forget()
        ids = list(map(self._known.get, pieces))
        new = [i for i, found in enumerate(ids) if found is None]
        self._learn({pieces[i] for i in new})
        for i in new:
            ids[i] = self._known[pieces[i]]
        return ids

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        pieces = [_cut(text, piece_starts(text)) for text in texts]
        ids = iter(self.encode_pieces(list(chain.from_iterable(pieces))))
        return [b"".join(islice(ids, len(own))) for own in pieces]

    def encode(self, text: str) -> bytes:
        """The token ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for; an unknown id is an error."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _cut(text: str, starts: np.ndarray) -> list[str]:
    at = starts.tolist()
    return [text[i:j] for i, j in zip(at, [*at[1:], len(text)])]


class EncodedText:
    """A text and its tokens, which follow every edit without encoding the text anew."""

    def __init__(self, encoder: ByteEncoder, text: str = "") -> None:
        self._encoder = encoder
        self.text = text
        self._starts = piece_starts(text).tolist()
        self._ids = encoder.encode_pieces(_cut(text, np.array(self._starts, dtype=np.int64)))

    @property
    def tokens(self) -> bytes:
        """The token ids of the text as it is now."""
        return b"".join(self._ids)

    def append(self, more: str) -> None:
        """Adds text to the end."""
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Puts ``new`` in place of ``text[start:end]``; returns how many pieces were looked at.

        Pieces that end well before the edit stay. After it, a piece that begins where one began before is
        the same one, and so are all that follow.
        """
        keep = max(0, bisect_right(self._starts, start - _AHEAD) - 1)
        begin = self._starts[keep] if keep < len(self._starts) else 0
        text = self.text[:start] + new + self.text[end:]
        shift = len(new) - (end - start)
        old = {at + shift: i for i, at in enumerate(self._starts) if at >= end} if end < len(self.text) else {}
        size = len(new) + start - begin + 64
        while True:
            window = text[begin : begin + size]
            whole = begin + size >= len(text)
            found = [begin + at for at in piece_starts(window).tolist()]
            met = next((k for k, at in enumerate(found) if at in old and (whole or at + _AHEAD < begin + size)), None)
            if whole or met is not None:
                break
            size *= 2
        upto = len(found) if met is None else met
        rest = len(self._starts) if met is None else old[found[met]]
        stop = len(text) if met is None else found[met]
        pieces = _cut(text[begin:stop], np.array(found[:upto], dtype=np.int64) - begin)
        self._ids[keep:] = [*self._encoder.encode_pieces(pieces), *self._ids[rest:]]
        self._starts[keep:] = [*found[:upto], *(at + shift for at in self._starts[rest:])]
        self.text = text
        return len(pieces)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteEncoder:
    """Kept by a Python worker from task to task, with the pieces that it knows."""
    return ByteEncoder(ranks)


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(ranks)
    for batch in small_batches(batches):
        ids = encoder.encode_all(batch.column("text").fill_null("").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "tokens"])


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    decode = _encoder(ranks).decode
    for batch in batches:
        data = pa.array((None if ids is None else decode(ids.as_py()) for ids in batch.column("tokens")), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tokens"), data], ["id", "tokens", "data"])


def encode_texts(docs: DataFrame, ranks_file: str | Path, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and tokens of every row: the ids of the whole text's tokens, as little-endian unsigned 32-bit
    integers.

    A null or empty text has no tokens. Repeated rows and rows without an id are encoded like any other. The
    file of ranks is read once, by the driver, and sent to the tasks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, tokens binary"
    return rows.mapInArrow(partial(_encode, ranks=Path(ranks_file).read_bytes()), schema)


def decode_tokens(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """``encoded`` (id, tokens) with the bytes of each text in ``data``; null tokens stay null."""
    rows = encoded.select("id", "tokens")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, tokens binary, data binary"
    return rows.mapInArrow(partial(_decode, ranks=Path(ranks_file).read_bytes()), schema)

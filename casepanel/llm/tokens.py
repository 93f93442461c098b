"""Token counts of texts and of all their prefixes.

A budget question, such as where to cut a text so that 4,096 tokens remain, needs the token count
of many prefixes, and encoding each anew takes quadratic time. Instead a table over the prefixes is
filled from left to right: no piece of the vocabulary has a space after another character, so
tokens never reach from one word into the next, and

    count(text up to i) = count(text up to the start of i's word) + count(that word up to i).

The tokenizer only sees words, and each different word is worked out once. Its part of the table has an entry
for every character: the last token of a beginning is the piece ending there that stays whole after the last
token of what stands before it, and the count is one more than there. So nothing is encoded anew, even where a
word is a whole text, as in scripts without spaces. Words that begin alike share the beginning of the table.

The number of tokens of a text, the place where its budget ends and the table for every character, stored as
differences of neighbouring counts in one signed byte each, are all read from these entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.words import small_batches, text_bytes

#: How the vocabulary writes a space; in a text it means the same.
_SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +")
#: Stands for a last token that nothing joins: none, or a character that no piece has.
_NONE = -1
#: Characters of words, and pairs of tokens, that are remembered at a time; with more, memory starts anew.
_MOST_KNOWN = 8_000_000
#: Appended to a model file, this sets its field for a space before every text to false.
_NO_PREFIX = b"\x1a\x02\x18\x00"


class PrefixCounter:
    """The prefix table of texts for one sentencepiece model with a dummy prefix and no
    normalisation."""

    def __init__(self, model: bytes) -> None:
        self._bare = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        self._vocabulary = [self._bare.id_to_piece(i) for i in range(self._bare.vocab_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self._vocabulary):
            raise ValueError("this vocabulary has tokens that reach across words")
        self._longest = max(map(len, self._vocabulary))
        alone = self._bare.encode(self._vocabulary, num_threads=1)
        #: The pieces that are one token when they stand alone.
        self._pieces = {piece: i for i, piece in enumerate(self._vocabulary) if alone[i] == [i]}
        self._forget()

    def _forget(self) -> None:
        self._counts: dict[str, int] = {}
        self._steps: dict[str, bytes] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._rare: dict[str, int] = {}
        self._held = 0

    def _stay(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are encoded as just these two."""
        return left == _NONE or self._bare.encode(self._vocabulary[left] + self._vocabulary[right]) == [left, right]

    def _added(self, before: str, char: str) -> int:
        """Tokens that a character adds which no piece has; ``before`` is one of its kind, or empty."""
        if before + char not in self._rare:
            self._rare[before + char] = len(self._bare.encode(before + char)) - len(self._bare.encode(before))
        return self._rare[before + char]

    def _extend(self, last: list[int], counts: list[int], word: str) -> None:
        """Fills in the last token and the count of every beginning of ``word``; the lists hold those of its
        first beginnings, from the empty one on."""
        pieces, pairs = self._pieces, self._pairs
        for end in range(len(last), len(word) + 1):
            for start in range(end - 1, max(-1, end - 1 - self._longest), -1):
                token = pieces.get(word[start:end])
                if token is not None:
                    pair = (last[start], token)
                    stays = pairs.get(pair)
                    if stays is None:
                        pairs[pair] = stays = self._stay(*pair)
                    if stays:
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:
                before = word[end - 2 : end - 1] if end > 1 and last[-1] == _NONE else ""
                counts.append(counts[-1] + self._added(before, word[end - 1]))
                last.append(_NONE)

    def _learn(self, words: set[str]) -> None:
        """Fills in the table for new words. In their order each shares a beginning with the one before."""
        last, counts, steps, before = [_NONE], [0], bytearray(), ""
        for word in sorted(words):
            text = word.replace(" ", _SPACE)
            shared = len(commonprefix((text, before)))
            del last[shared + 1 :], counts[shared + 1 :], steps[shared:]
            self._extend(last, counts, text)
            steps.extend([(counts[i + 1] - counts[i]) & 0xFF for i in range(shared, len(text))])
            self._counts[word], self._steps[word] = counts[-1], bytes(steps)
            self._held += len(word)
            before = text

    def words(self, texts: list[str]) -> list[tuple[list[str], np.ndarray]]:
        """The words of each text, spaces included, and how many tokens the text has up to the end of
        each. The model puts a space before every text that isn't empty; the first word has it.

        Their entries of the table stay until the next call.
        """
        split = [_WORD.findall(" " + text.replace(_SPACE, " ")) if text else [] for text in texts]
        if self._held + len(self._pairs) + len(self._rare) > _MOST_KNOWN:
            self._forget()
        self._learn({word for words in split for word in words} - self._counts.keys())
        counts = self._counts.__getitem__
        return [(words, np.cumsum(np.fromiter(map(counts, words), dtype=np.int64, count=len(words)))) for words in split]

    def fits(self, words: list[str], counts: np.ndarray, budget: int) -> int:
        """How many characters of a text can stay for at most ``budget`` tokens."""
        whole = int(np.searchsorted(counts, budget, side="right"))
        length = sum(map(len, words[:whole]))
        if whole < len(words):
            left = budget - (int(counts[whole - 1]) if whole else 0)
            length += int(np.flatnonzero(prefix_counts(self._steps[words[whole]]) <= left)[-1])
        return max(0, length - 1)

    def steps(self, words: list[str]) -> bytes:
        """What every character of a text adds to the number of tokens before it, as int8."""
        if not words:
            return b""
        own = b"".join(map(self._steps.__getitem__, words))
        # The first character comes with the space that the model puts before it.
        return bytes([(own[0] + own[1]) & 0xFF]) + own[2:]


def prefix_counts(steps: bytes) -> np.ndarray:
    """The exact number of tokens of every prefix, from the one without characters on."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)])


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    """Kept by a Python worker from task to task, with the words that it knows."""
    return PrefixCounter(model)


def _table(batches: Iterator[pa.RecordBatch], model: bytes, budget: int, keep: bool) -> Iterator[pa.RecordBatch]:
    counter = _counter(model)
    for batch in small_batches(batches):
        texts = batch.column("text").fill_null("").to_pylist()
        tables = counter.words(texts)
        totals = [int(counts[-1]) if len(counts) else 0 for _, counts in tables]
        fits = [counter.fits(*table, budget) if n > budget else len(text) for text, table, n in zip(texts, tables, totals, strict=True)]
        sizes = np.diff(text_bytes(batch.column("text"))[1])
        columns = [batch.column("id"), pa.array(sizes), pa.array(totals, pa.int64()), pa.array(fits, pa.int64())]
        names = ["id", "n_bytes", "n_tokens", "fits"]
        if keep:
            columns, names = [*columns, pa.array([counter.steps(words) for words, _ in tables], pa.binary())], [*names, "steps"]
        yield pa.RecordBatch.from_arrays(columns, names)


def count_tokens(docs: DataFrame, model_file: str | Path, budget: int, id_col: str = "doc_id", text_col: str = "text", keep_steps: bool = False) -> DataFrame:
    """id, n_bytes (UTF-8), n_tokens and fits of every document, and steps if wanted.

    ``fits`` is how many characters of the text can stay for at most ``budget`` tokens. ``steps`` is the
    table for every character, which :func:`prefix_counts` reads. A null or empty text has no
    tokens. The model file is read once, by the driver, and sent to the tasks.
    """
    columns = "id bigint, n_bytes bigint, n_tokens bigint, fits bigint" + (", steps binary" if keep_steps else "")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_table, model=Path(model_file).read_bytes(), budget=budget, keep=keep_steps), columns
    )

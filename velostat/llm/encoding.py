"""Exact token ids of whole texts, encoding each distinct chunk of text only once.

Byte-pair encoders never merge across the borders used here: between a letter
or digit and the white space or full stop after it, and before a single blank
or line end that follows visible text. A text's ids are therefore those of its
chunks in a row. The tokenizers library encodes every chunk; a bounded cache
holds the frequent ones.
"""

from __future__ import annotations

import functools
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from itertools import compress, repeat
from operator import is_

from pyspark import Broadcast
from pyspark.sql import SparkSession

# U+0130 is left to the general part: lower-cased, it ends in a combining mark that joins a full stop.
CHUNK = re.compile("[ \\n]?[^\\W_İ]+(?![^\\s.,])" r"|(?:[ \n]?\S+|\s+\S*)(?:(?![ \n]\S)\s+\S*)*")
# Entries of each generation of a memo, and the longest string that one keeps.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40


class Memo:
    """Values of frequent strings, in two generations of bounded size.

    When the younger one is full, the older one goes; a string that is met
    again moves to the younger one.
    """

    def __init__(self):
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, found: list[list[str]]) -> tuple[list[list[bytes | None]], set[str]]:
        """What is known of each string, and the strings still to be added to ``known``."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        values = [list(map(self.known.get, strings)) for strings in found]
        new: set[str] = set()
        for strings, known in zip(found, values):
            new.update(compress(strings, map(is_, known, repeat(None))))
        again = new & self.older.keys()
        self.known.update((string, self.older[string]) for string in again)
        return values, new - again

    def join(self, found: list[list[str]], values: list[list[bytes | None]]) -> list[bytes]:
        """The joined values of each list, once ``known`` has what was missing."""
        known = self.known
        return [b"".join([known[s] if v is None else v for s, v in zip(strings, parts)] if None in parts else parts)
                for strings, parts in zip(found, values)]

    def forget_long(self, new: set[str]) -> None:
        for string in new:
            if len(string) > LONGEST_REMEMBERED:
                self.known.pop(string, None)


class TextCoder(ABC):
    """Gives each text the joined values of its chunks.

    Nearly all text is words with single blanks between them. There, what
    follows a blank is looked up as it is, and only new words are cut into chunks.
    """

    def __init__(self):
        self.words, self.chunks = Memo(), Memo()

    @abstractmethod
    def code_chunks(self, chunks: set[str]) -> Iterable[tuple[str, bytes]]:
        """Each chunk with its value."""

    def _from_chunks(self, texts: list[str]) -> list[bytes]:
        found = [CHUNK.findall(t) for t in texts]
        values, new = self.chunks.missing(found)
        self.chunks.known.update(self.code_chunks(new))
        coded = self.chunks.join(found, values)
        self.chunks.forget_long(new)
        return coded

    def code(self, texts: list[str]) -> list[bytes]:
        after = [t.split(" ") for t in texts]
        first = [words.pop(0) for words in after]
        values, new = self.words.missing(after)
        # A word that is empty or has white space at its ends shows a text that must be cut as a whole.
        uneven = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        for i, (begin, words) in enumerate(zip(first, after)):
            if words and (not begin or begin[-1].isspace() or uneven and not uneven.isdisjoint(words)):
                first[i], after[i], values[i] = texts[i], [], []
        plain = list(new - uneven)
        self.words.known.update(zip(plain, self._from_chunks([" " + w for w in plain])))
        coded = [begin + rest for begin, rest in zip(self._from_chunks(first), self.words.join(after, values))]
        self.words.forget_long(new)
        return coded


class ChunkEncoder(TextCoder):
    """Token ids as little-endian unsigned 32-bit integers, packed in bytes."""

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def code_chunks(self, chunks: set[str]) -> Iterable[tuple[str, bytes]]:
        ordered = list(chunks)
        for chunk, coded in zip(ordered, self.tokenizer.encode_batch_fast(ordered, add_special_tokens=False)):
            yield chunk, array("I", coded.ids).tobytes()


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str) -> ChunkEncoder:
    """One encoder per worker process, kept from task to task."""
    return ChunkEncoder(tokenizer)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content (a few MB) for all executors, which need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Exact token counts at every prefix of a text, by dynamic programming.

In a byte-pair encoding, the ids of a word's prefix are those of a shorter
prefix and one more token, and only one choice of that token agrees with its
neighbour. So one pass over a word gives the number of tokens of each of its
prefixes. Stored as one small step per character, these counts answer how long
any prefix is, or how much text fits a budget, without encoding anything again.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import text_udf, whole_text
from velostat.llm.encoding import TextCoder, shared_tokenizer


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PrefixCounter(TextCoder):
    """Counts for lower-casing byte-pair vocabularies that mark the ends of words."""

    def __init__(self, tokenizer: str):
        super().__init__()
        spec = json.loads(tokenizer)
        model = spec["model"]
        if not model.get("end_of_word_suffix"):
            raise ValueError("the vocabulary does not mark the ends of words")
        self.end = model["end_of_word_suffix"]
        self.vocabulary = model["vocab"].keys()
        self.longest = max(map(len, self.vocabulary))
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.letters = _byte_letters()
        self.fits = functools.lru_cache(maxsize=1 << 20)(self._fits)
        # Of the last word, by the length of the prefix: the last token and the number of tokens
        # while the word goes on, and the number of tokens if it ends there.
        self.raw, self.last, self.inner, self.whole = "", [""], [0], [0]

    def _fits(self, before: str, token: str) -> bool:
        """Whether the encoder leaves ``before`` and ``token`` side by side as they are."""
        symbols = [*before, *token.removesuffix(self.end)]
        if token.endswith(self.end):
            symbols[-1] += self.end
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols == ([before, token] if before else [token])

    def word(self, word: str) -> list[int]:
        """The number of tokens of each prefix of one word, the whole word last.

        What the last word left for the letters that both begin with is used
        again, so words in alphabetical order take little more than their ends.
        """
        raw = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        same = 0
        for a, b in zip(raw, self.raw):
            if a != b:
                break
            same += 1
        last, inner, whole = self.last, self.inner, self.whole
        del last[same + 1:], inner[same + 1:], whole[same + 1:]
        self.raw, vocabulary, fits = raw, self.vocabulary, self.fits
        for k in range(same + 1, len(raw) + 1):
            first = max(0, k - self.longest)
            for j in range(first, k):
                token = raw[j:k]
                if token in vocabulary and fits(last[j], token):
                    last.append(token)
                    inner.append(inner[j] + 1)
                    break
            for j in range(first, k):
                token = raw[j:k] + self.end
                if token in vocabulary and fits(last[j], token):
                    whole.append(inner[j] + 1)
                    break
        if word.isascii():
            return whole[1:]
        return [whole[k] for k in accumulate(len(c.encode()) for c in word)]

    def prefixes(self, text: str) -> list[int]:
        """The number of tokens of each prefix of a lower-cased stretch of text."""
        counts, at = [], 0
        specials = [m.span() for m in self.special.finditer(text)] 
        for begin, end in [*specials, (len(text), len(text))]:
            for found in self.pattern.finditer(text, at, begin):
                self._fill(counts, found.start())
                word, before = found.group(), counts[-1] if counts else 0
                if len(word) > 1 and word[0] == "'" and word[1].isalpha():
                    # A contraction counts as one word only once it is whole.
                    counts += [before + self.prefixes(word[:k])[-1] for k in range(1, len(word))]
                    counts.append(before + self.word(word)[-1])
                else:
                    counts += [before + n for n in self.word(word)]
            self._fill(counts, begin)
            if end > begin:
                # Until it is whole, a special string is ordinary text that continues the signs before it.
                run = begin
                while run > at and not (text[run - 1].isalnum() or text[run - 1].isspace()):
                    run -= 1
                before, whole = counts[run - 1] if run else 0, counts[begin - 1] if begin else 0
                partial = self.prefixes(text[run:end - 1])[begin - run:]
                counts += [before + n for n in partial] + [whole + 1]
            at = end
        return counts

    @staticmethod
    def _fill(counts: list[int], size: int) -> None:
        counts.extend([counts[-1] if counts else 0] * (size - len(counts)))

    def steps(self, chunk: str) -> bytes:
        """How the count changes with each character of a chunk, as signed bytes."""
        lowered = chunk.lower() if chunk.isascii() else "".join([c.lower() for c in chunk])
        counts = self.prefixes(lowered)
        if len(counts) > len(chunk):
            counts = [counts[end - 1] for end in accumulate(len(c.lower()) for c in chunk)]
        return bytes([(n - before) & 255 for before, n in zip([0, *counts], counts)])

    def code_chunks(self, chunks: set[str]) -> Iterable[tuple[str, bytes]]:
        for chunk in sorted(chunks, key=lambda c: c.strip().lower()):
            yield chunk, self.steps(chunk)

    def text_steps(self, texts: list[str]) -> list[bytes]:
        return self.code([unicodedata.normalize("NFC", t) for t in texts])


@functools.lru_cache(maxsize=1)
def counter(tokenizer: str) -> PrefixCounter:
    """One counter per worker process, kept from task to task."""
    return PrefixCounter(tokenizer)


def tokens_before(steps: bytes, characters: int) -> int:
    """The number of tokens of the first ``characters`` characters."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(steps: bytes, budget: int) -> int:
    """The length of the longest prefix that has at most ``budget`` tokens."""
    fitting = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_counts``: a struct of ``n_tokens`` and ``steps``.

    ``steps`` has one signed byte per character of the text in its composed
    form (NFC), which is how the tokenizer reads it. A null or empty text has
    no tokens and no steps. All other columns stay as they are.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)

    def count(texts: list[str]) -> dict[str, list]:
        steps = counter(tokenizer.value).text_steps(texts)
        return {"n_tokens": [tokens_before(s, len(s)) for s in steps], "steps": steps}

    return docs.withColumn("token_counts", text_udf(count, "n_tokens long, steps binary")(whole_text(docs, text)))


def truncated(docs: DataFrame, budget: int, text: str = "text") -> DataFrame:
    """``docs``, as ``with_token_counts`` returned it, with each text cut to ``budget`` tokens.

    The text comes back in its composed form (NFC), as it was counted. A null text stays null.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, steps: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else unicodedata.normalize("NFC", t)[:characters_within(s, budget)]
                          for t, s in zip(texts, steps)], dtype=object)

    return docs.withColumn(text, cut(text, "token_counts.steps"))

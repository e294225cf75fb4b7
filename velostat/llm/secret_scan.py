"""Finds secrets in source code, configuration and prose.

Three fixed patterns find credentials by their looks. Beyond them, a lexer
reads the texts as source code and configuration: strings with escapes, over
several lines and inside each other, signs of assignment, calls, tags, YAML
blocks, URLs and key files. It yields pairs of a name and a literal. Literals
are followed through names (``a = "…"``, then ``password = a``) and joins
(``"…" + "…"``), and scored by how sensitive the name they end up in is and
how random they look.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import text_udf, whole_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "named")

# Where something begins that the lexer knows; a backslash hides the character after it.
MARK = re.compile(r"""\\.|["'`<(]|-----BEGIN\x20|://|=>|:=|[:=]""", re.DOTALL)
STRING = re.compile(r"""[bBfFrRuU]{0,2}(?:
    "{3}((?:[^"\\]++|\\.|"(?!""))*+)"{3}
    |'{3}((?:[^'\\]++|\\.|'(?!''))*+)'{3}
    |"((?:[^"\\\n]++|\\.)*+)"
    |'((?:[^'\\\n]++|\\.)*+)'
    |`([^`\n]*+)`
    |\\"([^"\\\n]*+)\\")""", re.DOTALL | re.VERBOSE)
SIGN = re.compile(r"=>|:=|(?<![=!<>:+*/-])[:=](?![=/:])")
NAME = re.compile(r"""([A-Za-z_][\w.\-]{0,63})(?:\\?["'])?[\])]?[ \t]*$""", re.ASCII)
WORD = re.compile(r"([A-Za-z_]\w*+)(?=\s*(?:[;,+)}\n]|$))", re.ASCII)
PLAIN = re.compile(r"""[ \t]*([^\s"',;(){}\[\]]+)""")
BLANKS = re.compile(r"[ \t]*")
# Strings are joined by signs, by a line's end after a backslash, or in parentheses by standing side by side.
JOIN = re.compile(r"""\s*[+.]\s*(?=["'`A-Za-z_])|[ \t]*\\\n[ \t]*(?=["'])""")
GAP = r"(?:\s++|\#[^\n]*+|//[^\n]*+)*+"
OPENED = re.compile(rf"""[ \t]*\({GAP}(?=["'`])""")
JOIN_OPENED = re.compile(rf"""{GAP}[+.]?{GAP}(?=["'`A-Za-z_])""")
BLOCK = re.compile(r"[ \t]*[|>][-+0-9]{0,2}[ \t]*\n")
LINE = re.compile(r"([ \t]*+)([^\n]*+)\n?")
TAG = re.compile(r"<((?:\w++:)?([A-Za-z_][\w.\-]*+))[^<>\n]*+>\s*+([^<>]*[^<>\s])\s*</\1", re.ASCII)
LOGIN = re.compile(r"""://[^\s/:@"'<>]*+:([^\s/@"'<>]++)@""")
KEY_FILE = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[^-]++|-(?!----))*+)-----END \1-----")
CALLEE = re.compile(r"([A-Za-z_]\w{0,63})$", re.ASCII)
# Calls that take the name of a secret, not the secret.
READS = re.compile(r"_*(?:get|read|fetch|load|find|lookup|has|is|check|delete|remove)(?![a-z])", re.ASCII)
ARGUMENTS = re.compile(r"""[^"'`()=:\n]*+""")
# Where characters change their kind, other than from a capital to a small letter.
CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
# How much each part of a name suggests a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0,
             "auth": 0.6, "signature": 0.5, "key": 0.4}
LEAST_LENGTH = 8
GENERATED_LENGTH = 16
LEAST_SCORE = 0.5
REDACTED = "[redacted]"


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    # Where the secret itself begins, after the name it is assigned to.
    value: int


def sensitivity(name: str) -> float:
    """How much a name suggests that its value is secret, from 0 to 1."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower().replace("-", "_").replace(".", "_").split("_")
    joined = [*parts, *(a + b for a, b in zip(parts, parts[1:]))]
    return max(SENSITIVE.get(part, 0.0) for part in joined)


class Literal:
    """A value, written at one place of the text or joined from ``parts``."""

    def __init__(self, text: str, start: int, end: int, parts: tuple[Literal, ...] = ()):
        self.text, self.start, self.end, self.parts = text, start, end, parts

    @functools.cached_property
    def characters(self) -> tuple[Counter, int, bool]:
        """How often each character occurs, how often their kind changes, and whether there is white space.

        Of a literal with white space, only the longest word counts.
        """
        if not self.parts:
            longest = max(self.text[self.start:self.end].split(), key=len, default="")
            return Counter(longest), len(CHANGE.findall(longest)), len(longest) < self.end - self.start
        counts = Counter()
        for part in self.parts:
            counts.update(part.characters[0])
        return counts, sum(part.characters[1] for part in self.parts), any(part.characters[2] for part in self.parts)

    def places(self, seen: set[Literal]) -> list[tuple[int, int]]:
        """Where all its parts are written, except those in ``seen``, which then has them too."""
        found, waiting = [], [self]
        while waiting:
            literal = waiting.pop()
            if literal not in seen:
                seen.add(literal)
                waiting += literal.parts
                if literal.start < literal.end:
                    found.append((literal.start, literal.end))
        return found


def randomness(literal: Literal) -> float:
    """From 0 for a plain word or a placeholder to 1 for an evenly mixed string, and 1.5 for a generated one.

    In generated strings letters, digits and capitals alternate, which names
    made of words and numbers seldom do. Text with white space is a secret
    only if it holds such a string, as key files do.
    """
    counts, changes, spaced = literal.characters
    length = sum(counts.values())
    if length < LEAST_LENGTH or all(map(str.isalpha, counts)) or any(c in "${}<>" for c in counts):
        return 0.0
    bits = -sum(share * math.log2(share) for n in counts.values() if (share := n / length))
    if length >= GENERATED_LENGTH and bits >= 3 and 4 * changes >= length:
        return 1.5
    return 0.0 if spaced else min(1.0, bits / 3.0)


def marks(text: str, begin: int, end: int) -> Iterator[tuple[re.Match, int]]:
    """Everything but strings that ``MARK`` finds, and where the text around it ends.

    Strings are read as well, because they can hold configuration themselves.
    An apostrophe in a word opens none, nor does a quote whose partner follows
    a sign: that one opens the value.
    """
    at = begin
    while mark := MARK.search(text, at, end):
        at = mark.end()
        if mark[0][0] not in "\\\"'`":
            yield mark, end
        elif not (mark[0] == "'" and text[max(0, mark.start() - 1):mark.start()].isalnum()):
            string = STRING.match(text, mark.start(), end)
            if string and text[string.end(string.lastindex) - 1] not in ":=":
                yield from marks(text, *string.span(string.lastindex))
                at = string.end()


def _joined(text: str, at: int, end: int, known: dict[str, Literal]) -> tuple[list[Literal], bool]:
    """The literals that the value at ``at`` joins, and whether they are all of it.

    Only strings and names of known literals are joined. Another name before a
    string adds nothing.
    """
    parts, whole = [], True
    opened = OPENED.match(text, at, end)
    at = (opened or BLANKS.match(text, at, end)).end()
    join = JOIN_OPENED if opened else JOIN
    while True:
        if value := STRING.match(text, at, end):
            parts.append(Literal(text, *value.span(value.lastindex)))
        elif not (value := WORD.match(text, at, end)):
            return parts, False
        elif value[1] in known:
            parts.append(known[value[1]])
        else:
            whole = False
        following = join.match(text, value.end(), end)
        if not following:
            return parts, whole
        at = following.end()


def _block(text: str, sign: int, end: int) -> Literal | None:
    """The lines that a YAML block holds, if the sign at ``sign`` opens one."""
    header = BLOCK.match(text, sign + 1, end)
    if not header:
        return None
    depth = len(LINE.match(text, text.rfind("\n", 0, sign) + 1)[1])
    at, lines = header.end(), []
    while at < end and (line := LINE.match(text, at, end)) and (len(line[1]) > depth or not line[2]):
        if line[2]:
            lines = [*lines[:1], line.span(2)]
        at = line.end()
    return Literal(text, lines[0][0], lines[-1][1]) if lines else None


def _arguments(text: str, at: int, end: int) -> Iterator[Literal]:
    """The strings that a call passes by position."""
    while value := STRING.match(text, ARGUMENTS.match(text, at, end).end(), end):
        yield Literal(text, *value.span(value.lastindex))
        at = value.end()


def assigned_literals(text: str) -> list[tuple[str, Literal]]:
    """Every name and literal that the text brings together, names and joins resolved."""
    known: dict[str, Literal] = {}
    pairs = []
    plain_end = block_end = 0
    for mark, end in marks(text, 0, len(text)):
        start = mark.start()
        if mark[0] == "<":
            if tag := TAG.match(text, start, end):
                pairs.append((tag[2], Literal(text, *tag.span(3))))
        elif mark[0] == "://":
            if login := LOGIN.match(text, start, end):
                pairs.append(("password", Literal(text, *login.span(1))))
        elif mark[0] == "(":
            callee = CALLEE.search(text, max(0, start - 64), start)
            if callee and sensitivity(callee[1]) and not READS.match(callee[1]):
                pairs += [(callee[1], literal) for literal in _arguments(text, start + 1, end)]
        elif mark[0][0] == "-":
            if key := KEY_FILE.match(text, start, end):
                pairs.append(("private_key", Literal(text, *key.span(2))))
        elif (sign := SIGN.match(text, start, end)) and (name := NAME.search(text, max(0, start - 70), start)):
            if start >= block_end and sensitivity(name[1]) and (block := _block(text, start, end)):
                pairs.append((name[1], block))
                block_end = block.end
                continue
            parts, whole = _joined(text, sign.end(), end, known)
            if not whole:
                # Values that begin within one run of characters share its end.
                place = (sign.end(), plain_end)
                if sign.end() >= plain_end and (plain := PLAIN.match(text, sign.end(), end)):
                    place = plain.span(1)
                    plain_end = place[1]
                if place[0] < place[1]:
                    known[name[1]] = Literal(text, *place)
                    pairs.append((name[1], known[name[1]]))
            if parts:
                literal = parts[0]
                if len(parts) > 1:
                    literal = Literal(text, 0, 0, tuple(parts))
                    # Counted now, from parts that are counted, so that long chains of names need no recursion.
                    literal.characters
                known[name[1]] = literal
                pairs.append((name[1], literal))
    return pairs


def named_secrets(text: str) -> set[Span]:
    """Every part of each literal that its name and its looks make a secret."""
    spans, seen, last = set(), set(), (0, 0)
    for name, literal in assigned_literals(text):
        weight = sensitivity(name)
        inside = not literal.parts and last[0] <= literal.start and literal.end <= last[1]
        if weight and not inside and weight * randomness(literal) >= LEAST_SCORE:
            places = literal.places(seen)
            spans.update(Span(start, 3, end, start) for start, end in places)
            last = max(places, default=last)
    return spans


def find(text: str) -> list[Span]:
    """All secrets of a text in order of their start, then kind; offsets count code points."""
    spans = [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if ":" in text or "=" in text:
        spans += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans.sort()
    starts = [s.start for s in spans]
    # How far the spans up to each one reach, to leave out what they cover.
    reach = [0, *itertools.accumulate((s.end for s in spans), max)]
    return sorted(spans + [s for s in named_secrets(text) if s.end > reach[bisect_right(starts, s.start)]])


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _findings(texts: list[str]) -> dict[str, list]:
    found = [find(t) for t in texts]
    base = [[s for s in spans if s.kind < 3] for spans in found]
    counts = {f"n_{kind}": [sum(s.kind == k for s in spans) for spans in found] for k, kind in enumerate(KINDS)}
    return {**counts, "base_sha256": [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base],
            "spans": [listed(spans) for spans in found]}


def _redact(texts: list[str]) -> list[str]:
    cleaned = []
    for text in texts:
        parts, at = [], 0
        for begin, end in sorted((s.value, s.end) for s in find(text)):
            if begin >= at:
                parts += [text[at:begin], REDACTED]
            at = max(at, end)
        cleaned.append("".join([*parts, text[at:]]))
    return cleaned


def with_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` with a struct of the number of secrets of each kind, and where they stand.

    Null and empty texts have none, an empty table stays empty, and repeated
    rows are searched each. Other columns stay as they are.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_named long"
    return docs.withColumn(column, text_udf(_findings, schema)(whole_text(docs)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; null texts stay null."""
    cleaned = text_udf(_redact, "string")(whole_text(docs))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), cleaned))

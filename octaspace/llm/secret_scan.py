"""Secrets in texts: known key shapes, and values whose estimated guess cost is high.

Where a text names a credential, the value beside it is cut into words, dates,
repeats, keyboard walks and spans that must be guessed by brute force. Dynamic
programming finds the cheapest such cut; a value that would still take very
many guesses is reported as a secret, one like ``changeme2020`` is not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from octaspace.llm.frames import append_columns, map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A named credential up to its value, in wider forms than an assignment, and what ends a value.
CONTEXT = re.compile(
    r"""(pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_\x20-]?key|credentials?|bearer)["']?\x20{0,3}(?:is|[:=]>?|\x20)\x20{0,3}(["']?)(?=[^\s"']{8})""",
    re.I | re.A,
)
VALUE_END = re.compile(r"""[\s"']|\Z""", re.A)

#: One of these, in lower case, is in every text that ``ASSIGN`` or ``CONTEXT`` matches.
NAMES = ("pass", "pwd", "secret", "token", "api", "credential", "bearer")

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "costly")

#: log10 of the guesses from which a value counts as a secret.
LEAST_COST = 10.0

#: Words that guessing starts with, the most usual first.
COMMON = """password admin welcome login master secret token letmein changeme default example test user guest root dragon monkey
shadow sunshine princess football baseball superman batman hello love iloveyou summer winter spring autumn monday friday
january february march april june july august september october november december access server database backup system
computer internet network security private public service account company office google apple amazon windows linux temp
demo sample please enter your here value string none null true false key pass word the and for with this that from not""".split()
WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(COMMON)}
#: The same words by their first three letters.
BEGINNINGS = {word[:3]: [other for other in COMMON if other.startswith(word[:3])] for word in COMMON}
#: A run of letters in one case that can be spoken, so that a list of ordinary words or names may hold it:
#: up to three consonants before each vowel, where any letter but the consonants a-z counts as a vowel.
CONSONANT, VOWEL = "[bcdfghjklmnpqrstvwxz]", "[^\\W\\d_bcdfghjklmnpqrstvwxz]"
SPOKEN = re.compile(rf"(?:{CONSONANT}{{0,3}}{VOWEL}{{1,3}})+{CONSONANT}{{0,4}}")
#: Letters of the shortest one, log10 of the words in such a list, and what each letter adds.
SHORTEST, SPOKEN_COST, LETTER_COST = 4, 4.0, 0.05
LEET = str.maketrans("430157$@!", "aeoistsai")
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv")
STEPS = {pair for row in WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")
REPEAT = re.compile(r"(.{1,12}?)\1+")


def _alphabet(value: str) -> int:
    classes = ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^a-zA-Z0-9]", 33))
    return sum(size for pattern, size in classes if re.search(pattern, value))


def guess_cost(value: str) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs."""
    if not value:
        return 0.0
    single = math.log10(_alphabet(value))
    ends: dict[int, list[tuple[int, float]]] = {}

    def offer(start: int, end: int, cost: float) -> None:
        ends.setdefault(end, []).append((start, cost))

    lower = value.lower()
    plain = lower.translate(LEET) if len(lower) == len(value) else value
    for text, extra in ((lower, 0.3), (plain, 0.9)):
        for start in range(len(text) - 2):
            for word in BEGINNINGS.get(text[start : start + 3], ()):
                if text.startswith(word, start):
                    end = start + len(word)
                    offer(start, end, WORD_COST[word] + (extra if value[start:end] != word else 0))
    for found in SPOKEN.finditer(lower):
        start, end = found.span()
        written = value[start:end]
        if end - start >= SHORTEST and (written[1:].islower() or written.isupper()):
            offer(start, end, SPOKEN_COST + LETTER_COST * (end - start))
    for found in DATE.finditer(value):
        offer(*found.span(), math.log10(365 * 60) if len(found[0]) > 4 else math.log10(120))
    for found in REPEAT.finditer(value):
        unit = len(found[1])
        offer(*found.span(), unit * single + math.log10((found.end() - found.start()) / unit))
    start = 0
    for end in range(1, len(lower) + 1):
        if end == len(lower) or (lower[end - 1], lower[end]) not in STEPS:
            if end - start >= 3:
                offer(start, end, math.log10(len(STEPS) * (end - start)))
            start = end
    best = [0.0]
    for end in range(1, len(value) + 1):
        # Each further span doubles the ways in which spans may follow each other.
        best.append(min([best[end - 1] + single, *(best[start] + cost + 0.3 for start, cost in ends.get(end, ()))]))
    return best[-1]


def _costly(text: str, least_cost: float) -> Iterator[tuple[str, int, int]]:
    """Costly values beside the names of credentials; each name is looked at, also one within the value of another."""
    at = priced = end = 0
    while found := CONTEXT.search(text, at):
        at, start = found.end(1), found.end()
        if start >= end:
            end = VALUE_END.search(text, start).start()
        # A quote before the value stands behind it too. A value that starts with a name and its own value is
        # no value, and the end of a priced one is part of it.
        if not text.startswith(found[2], end) or end == priced or CONTEXT.match(text, start):
            continue
        priced = end
        if guess_cost(text[start:end]) >= least_cost:
            yield "costly", start, end


def find_secrets(text: str | None, least_cost: float = LEAST_COST) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are fixed shapes; ``costly`` are values in
    a credential's context that take at least ``10 ** least_cost`` guesses.
    """
    if not text:
        return []
    lower = text.lower()
    spans = []
    if any(name in lower for name in NAMES):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        spans += _costly(text, least_cost)
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def with_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with the array ``out`` of the spans of ``find_secrets`` (null and empty texts: none); repeated rows stay."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(x)] for x in batch.column(text).to_pylist()]
        yield append_columns(batch, {out: pa.array(found, kind)})

    return map_batches(docs, run, f"{out} array<struct<kind:string,start:bigint,end:bigint>>")

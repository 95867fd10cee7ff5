"""Personal data in texts: strict patterns, and further spans picked by boosted trees.

Emails, IP addresses, card and phone numbers that meet a strict pattern always count.
Beyond them, generous generators propose overlapping candidates (cards with a typo,
phones without a plus, spelled-out emails, defused addresses). Boosted trees score
each by its format and its surroundings, and a threshold per kind, calibrated on
examples that the trees did not see, decides. The trees learn from made-up sentences,
so no real personal data is needed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.columns import column, with_computed, without

KINDS = ("email", "ip", "card", "phone")

#: A span: start, end (exclusive) in code points, and the number of its kind.
Span = tuple[int, int, int]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")  # trying inside a run of digits finds nothing more
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: A spelled-out email: up to 64 characters of ``LOCAL``, a sign for "at", and a domain.
AT_SIGN = re.compile(r"\(at\)|\[at\]|\bat\b|@", re.I)
SPELLED_DOMAIN = re.compile(r"\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\(dot\)|\[dot\]|\bdot\b|\.)\s?[A-Za-z0-9-]{1,63}){1,4}", re.I)
DEFUSED_IP = re.compile(r"[0-9]{1,3}(?:\[\.\]|\(\.\)|\s?\.\s?)[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\s?\.\s?)[0-9]{1,3}){2}")
NUMBER_RUN = re.compile(r"[0-9](?:[\x20().-]{0,3}[0-9])+")

#: Candidates scored at once, so that long texts full of numbers need little memory.
SCORED_AT_ONCE = 10_000

#: Digits of a candidate number, at most.
MOST_DIGITS = 19

HINTS = (
    re.compile(r"mail|contact|write", re.I),
    re.compile(r"\bip\b|address|host|server", re.I),
    re.compile(r"card|visa|master|amex|credit|pay", re.I),
    re.compile(r"phone|call|tel|mobile|fax|cell", re.I),
)
OTHERWISE = re.compile(r"order|isbn|version|invoice|\bid\b|token|hash|key|serial|ticket|date|time|sku|\bno\b", re.I)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost and without overlap within a kind."""
    found: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            last = match.end()
            found.append((match.start(), last, 0))
        at = text.find("@", max(at + 1, last))
    if DIGITS.search(text):
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p) < 12 and int(p) <= 255 for p in m[0].split(".") if p.lstrip("0"))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), 2))
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


def spelled_emails(text: str) -> Iterator[Span]:
    """Emails with any sign for "at" and for dots, in any case, leftmost and without overlap."""
    last = 0
    for sign in AT_SIGN.finditer(text):
        end = sign.start() - (sign.start() > last and text[sign.start() - 1].isspace())
        start = end
        while start > max(last, end - 64) and text[start - 1] in LOCAL:
            start -= 1
        domain = SPELLED_DOMAIN.match(text, sign.end()) if start < end else None
        if domain:
            last = domain.end()
            yield start, last, 0


def candidates(text: str) -> Iterator[Span]:
    """Everything that might be personal data, overlaps included."""
    yield from spelled_emails(text)
    for run in NUMBER_RUN.finditer(text):
        if run.end() - run.start() < 9:
            continue
        groups = [match.span() for match in DIGITS.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for first, end in groups[i : i + MOST_DIGITS]:
                digits += end - first
                if digits > MOST_DIGITS:
                    break
                if digits >= 12:
                    yield start, end, 2
                if 9 <= digits <= 15:
                    yield start - (start > 0 and text[start - 1] in "(+"), end, 3
    if DIGITS.search(text):
        yield from ((*match.span(), 1) for match in DEFUSED_IP.finditer(text))


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a candidate as numbers."""
    start, end, kind = span
    groups = [len(group) for group in DIGITS.findall(text[start:end])] or [0]
    digits = "".join(DIGITS.findall(text[start:end]))
    before, after = text[max(0, start - 30) : start], text[end : end + 12]

    def edge(side: str) -> float:
        return 0.0 if not side or side.isspace() else 1.0 if side in ".,;:!?)(" else 2.0 if side.isalpha() else 3.0 if side.isdigit() else 4.0

    def digit_beyond(side: str) -> float:
        return float(any(map(str.isdigit, side)))

    return [
        *(float(kind == k) for k in range(len(KINDS))),
        float(len(digits)),
        float(len(groups)),
        float(max(groups)),
        float(min(groups)),
        float(bool(digits) and passes_luhn(digits)),
        float(text[start] in "+("),
        edge(before[-1:]),
        edge(after[:1]),
        digit_beyond(before[-3:]),
        digit_beyond(after[:3]),
        float(HINTS[kind].search(before) is not None),
        float(OTHERWISE.search(before) is not None),
        float(any(mark in text[start:end].lower() for mark in ("(at)", "[at]", " at ", "[.]", "(.)"))),
        float(any(mark in text[start:end].lower() for mark in ("(dot)", "[dot]", " dot "))),
    ]


class BoostedTrees:
    """Gradient-boosted regression trees for a yes/no label."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.25, depth: int = 3):
        self.rate, self.trees = rate, []
        self.cuts = [np.unique(column)[1:][:: max(1, len(np.unique(column)) // 16)] for column in rows.T]
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(len(rows), self.start)
        for _ in range(rounds):
            guess = 1 / (1 + np.exp(-margin))
            tree = self._grow(rows, labels - guess, guess * (1 - guess), depth)
            self.trees.append(tree)
            margin += rate * self._walk(tree, rows)

    def _grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
        total, weight = slope.sum(), curve.sum() + 1.0
        best, most = None, 1e-3
        for feature, cuts in enumerate(self.cuts) if depth else ():
            for cut in cuts:
                high = rows[:, feature] >= cut
                up, heavy = slope[high].sum(), curve[high].sum() + 1.0
                gain = up**2 / heavy + (total - up) ** 2 / (weight - heavy + 2.0) - total**2 / weight
                if gain > most:
                    best, most = (feature, cut), gain
        if best is None:
            return total / weight
        high = rows[:, best[0]] >= best[1]
        return *best, self._grow(rows[~high], slope[~high], curve[~high], depth - 1), self._grow(rows[high], slope[high], curve[high], depth - 1)

    def _walk(self, tree, rows: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(rows), tree)
        feature, cut, low, high = tree
        return np.where(rows[:, feature] >= cut, self._walk(high, rows), self._walk(low, rows))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of yes for each row."""
        return 1 / (1 + np.exp(-(self.start + self.rate * sum(self._walk(tree, rows) for tree in self.trees))))


def made_up_examples(count: int, seed: int = 11) -> Iterator[tuple[str, Span | None]]:
    """Invented sentences with one piece of personal data each, or with a number that is none."""
    pick = random.Random(seed)
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    word = lambda: "".join(pick.choice("aeinorstlmdu") for _ in range(pick.randint(2, 9)))
    words = lambda n: " ".join(word() for _ in range(n))

    def card() -> str:
        digits, gap, size = number(16), pick.choice(["", "", "", " ", "-"]), pick.choice([4, 4, 4, 2])
        return gap.join(digits[i : i + size] for i in range(0, 16, size))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return pick.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"+1 ({a}) {b}-{c}", " ".join(a + b + c)])

    def email() -> str:
        at, dot = pick.choice([(" at ", " dot "), ("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) ")])
        spelled = f"{word()}{at}{word()}{dot}com"
        return pick.choice([spelled, spelled, spelled.upper()])

    def address() -> str:
        return pick.choice(["[.]", "(.)"]).join(str(pick.randrange(256)) for _ in range(4))

    def other() -> str:
        hexadecimal = "".join(pick.choice("0123456789abcdef") for _ in range(40))
        return pick.choice(
            [
                f'token = "{hexadecimal}"',
                f"order {number(pick.randint(9, 14))}",
                f"invoice no {number(12)}",
                f"ISBN 978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
                f"20{number(2)}-0{pick.randint(1, 9)}-1{number(1)} 1{number(1)}:{number(2)}",
                f"20{number(2)}-0{pick.randint(1, 9)}-1{number(1)} 20{number(2)}-0{pick.randint(1, 9)}-1{number(1)}",
                " ".join(number(pick.randint(1, 4)) for _ in range(pick.randint(5, 12))),
                f"version {number(1)}.{number(1)}.{number(2)}.{number(1)}",
                f"{word()}{number(pick.randint(9, 18))}{word()}",
                f"{number(2)}.{number(13)}",
                f"meet at {word()}. {word()}",
                f"{number(25)}",
            ]
        )

    hints = ("mail me", "ip address", "credit card", "call")
    makers = (email, address, card, phone)
    for _ in range(count):
        kind = pick.choice([0, 1, 2, 2, 3, 3, None, None, None, None])
        own = other() if kind is None else makers[kind]()
        lead = words(pick.randint(0, 5)) + (f" {hints[kind]} " if kind is not None and pick.random() < 0.3 else " ")
        if pick.random() < 0.2:
            lead += f"{number(3)} "  # an unrelated number just before
        text = f"{lead}{own}{pick.choice([' ', ' ', ', ', '. ', '!! ', '*** '])}{words(pick.randint(0, 4))}"
        yield text, None if kind is None else (len(lead), len(lead) + len(own), kind)


class Finder:
    """Strict spans and what the trees add to them."""

    def __init__(self, examples: int = 1500, least_precision: float = 0.95):
        rows, labels = [], []
        for text, planted in made_up_examples(examples):
            for span in candidates(text):
                rows.append(describe(text, span))
                labels.append(span == planted or planted is not None and span[2] == planted[2] and span[:2] == (planted[0] + (text[planted[0]] == "+"), planted[1]))
        rows, labels = np.array(rows), np.array(labels, float)
        seen = np.arange(len(rows)) % 3 > 0
        self.trees = BoostedTrees(rows[seen], labels[seen])
        scores = self.trees.score(rows[~seen])
        self.thresholds = np.ones(len(KINDS))
        for kind in range(len(KINDS)):
            own = rows[~seen][:, kind] == 1
            order = np.argsort(-scores[own])
            right = np.cumsum(labels[~seen][own][order]) / np.arange(1, own.sum() + 1)
            enough = np.flatnonzero(right >= least_precision)
            if len(enough):
                self.thresholds[kind] = max(0.5, scores[own][order][enough[-1]])

    def find(self, text: str) -> list[tuple[int, int, int, bool]]:
        """(start, end, kind, strict) in order; added spans overlap neither strict ones nor each other."""
        spans: list[tuple[int, int, int, bool]] = []
        covered = bytearray(len(text))

        def take(span: Span, strict: bool) -> None:
            spans.append((*span, strict))
            covered[span[0] : span[1]] = b"\1" * (span[1] - span[0])

        def is_free(span: Span) -> bool:
            return covered.find(1, span[0], span[1]) < 0

        for span in strict_spans(text):
            take(span, True)
        proposed, likely = filter(is_free, candidates(text)), []
        while block := list(islice(proposed, SCORED_AT_ONCE)):
            scores = self.trees.score(np.array([describe(text, span) for span in block]))
            likely += [(score, span) for score, span in zip(scores.tolist(), block) if score >= self.thresholds[span[2]]]
        for _, span in sorted(likely, key=lambda pair: -pair[0]):
            if is_free(span):
                take(span, False)
        return sorted(spans, key=lambda span: (span[0], span[2]))


@lru_cache(maxsize=1)
def finder() -> Finder:
    return Finder()


SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"


def find_personal_data(df: DataFrame, text: str = "text", output: str = "spans", keep=None) -> DataFrame:
    """``df`` with the spans of personal data of each whole text as ``output``.

    Spans are in order of start, then kind; ``strict`` marks those of the strict
    patterns. A null or empty text has none. ``keep`` names the columns to carry along
    (default: all).
    """
    trained = finder()

    def compute(texts: pa.Array):
        found = [
            [{"kind": KINDS[kind], "start": start, "end": end, "strict": strict} for start, end, kind, strict in trained.find(value or "")]
            for value in texts.to_pylist()
        ]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])))]

    return with_computed(df, [text], f"`{output}` {SPANS}", compute, keep)


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one. A null text stays null.
    """
    trained = finder()

    def cleaned(value: str | None) -> str | None:
        if value is None:
            return None
        parts, at = [], 0
        for start, end, kind, _ in trained.find(value):
            if start >= at:
                parts += [value[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join(parts) + value[at:]

    columns = without(df, [])
    out = with_computed(df, [text], f"`{text}` string", lambda texts: [pa.array(map(cleaned, texts.to_pylist()), pa.string())])
    return out.select(*map(column, columns))

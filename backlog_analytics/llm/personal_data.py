"""Find personal data (e-mail and IP addresses, payment cards, phone numbers) in whole texts.

Exact rules give the base spans. A semi-Markov conditional random field adds spans that the rules miss, such as
numbers in unusual notation. It scores whole candidate segments by their shape, digits, checksum and surroundings. A
dynamic programme over segments of bounded length then chooses boundaries and kinds together. It only looks at places
with digits or an at sign, since no kind can do without both.

The field is trained on a bounded sample of the documents themselves, with the base spans as its labels. Null and
empty texts have no spans. Positions are characters (code points), ends exclusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16  # atoms in a segment
LONGEST_CASE = 60  # atoms in a training case; longer ones are number tables
NEW = (-0.5,) * len(KINDS)  # weights of a feature before training, so that unknown shapes count as text
Span = tuple[str, int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_PLACE = re.compile(r"[0-9@+(]\S*(?: [(0-9]\S*)*")
_ATOM = re.compile(r"[^\W\d_]+|[0-9]+|.", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Spans by the exact rules, by start and then kind; those of different kinds may overlap."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in match.group().split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(atom: str) -> str:
    return str(min(len(atom), 9)) if "0" <= atom[0] <= "9" else "a" if atom[0].isalpha() else atom


def _rewritten(place: str, span: Span) -> tuple[str, list[Span]]:
    """A training case that the exact rules can't label: a phone number without its country code is still one, but a
    card number with a wrong digit or an IP address with too high a part isn't."""
    kind, start, end = span
    value = place[start:end]
    if kind == "phone":
        value = re.sub(r"^\+[0-9]{1,3} ?", "", value)
    elif kind == "card":
        value = value[:-1] + str((int(value[-1]) + 1) % 10)
    elif kind == "ip":
        value = "9" + value.rjust(len(value) + 2, "9")
    return value, [(kind, 0, len(value))] if kind in ("phone", "email") else []


class SpanField:
    """Weights of whole-segment features for each kind; text outside segments scores 0."""

    def __init__(self, weights: dict[str, list[float]] | None = None):
        self.weights = weights or {}

    @staticmethod
    def places(text: str) -> Iterator[tuple[int, int]]:
        """Stretches that may hold personal data: words with a digit or an at sign, with neighbours that go on."""
        end = 0
        for match in _PLACE.finditer(text):
            start = match.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
            end = match.end()
            yield start, end

    @staticmethod
    def segments(atoms: list[str]) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """Every candidate segment with its features."""
        shapes = [_shape(a) for a in atoms]
        for i, first in enumerate(shapes):
            if first not in ("+", "(") and not first.isalnum():
                continue
            digits, at_signs = "", 0
            for j in range(i, min(len(atoms), i + LONGEST)):
                digits += atoms[j] if shapes[j].isdigit() else ""
                at_signs += shapes[j] == "@"
                if not shapes[j].isalnum() or len(digits) < 7 and not at_signs:
                    continue
                shape = "".join(shapes[i:j + 1])
                yield i, j + 1, (
                    f"shape {shape}", f"signs {''.join(sorted({c for c in shape if not c.isalnum()}))}",
                    f"digits {min(len(digits), 20)}", f"letters {'a' in shape} {at_signs}",
                    f"ip {shape.count('.') == 3 and all(p.isdigit() and int(p) <= 255 for p in ''.join(atoms[i:j + 1]).split('.'))}",
                    f"card {12 <= len(digits) <= 19 and passes_luhn(digits)}",
                    f"before {shapes[i - 1] if i else ''}", f"after {shapes[j + 1] if j + 1 < len(shapes) else ''}")

    def best(self, atoms: list[str], segments: list[tuple[int, int, tuple[str, ...]]]) -> list[tuple[str, int, int]]:
        """The segmentation with the highest total score, as (kind, first atom, after last)."""
        ending = defaultdict(list)
        for i, j, features in segments:
            score, kind = max((sum(w), k) for k, w in enumerate(zip(*(self.weights.get(f, NEW) for f in features))))
            if score > 0:
                ending[j].append((i, score, kind))
        total, back = [0.0] * (len(atoms) + 1), [None] * (len(atoms) + 1)
        for j in range(1, len(atoms) + 1):
            total[j] = total[j - 1]
            for i, score, kind in ending[j]:
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (KINDS[kind], i, j)
        out, j = [], len(atoms)
        while j:
            if back[j]:
                out.append(back[j])
                j = back[j][1]
            else:
                j -= 1
        return out[::-1]

    def train(self, texts: list[str], rounds: int = 6, rate: float = 0.3) -> SpanField:
        """Fit by stochastic gradient on the likelihood of whole segmentations, with :func:`base_spans` as labels."""
        cases = []
        for text in texts:
            base = base_spans(text)
            for start, end in self.places(text):
                inside = [(k, a - start, b - start) for k, a, b in base if start <= a and b <= end]
                for place, spans in [(text[start:end], inside), *(_rewritten(text[start:end], s) for s in inside)]:
                    atoms = _ATOM.findall(place)
                    at = [0, *accumulate(map(len, atoms))]
                    truth = {(at.index(a), at.index(b)): KINDS.index(k) for k, a, b in spans if a in at and b in at}
                    if len(atoms) <= LONGEST_CASE and (segments := list(self.segments(atoms))):
                        cases.append((len(atoms), segments, truth))
        for _ in range(rounds):
            for size, segments, truth in cases:
                self._step(size, segments, truth, rate)
        return self

    def _step(self, size: int, segments: list, truth: dict, rate: float) -> None:
        """One gradient step: what is observed less what the field expects, by forward and backward sums."""
        scores = []
        for i, j, features in segments:
            for f in features:
                self.weights.setdefault(f, list(NEW))
            scores.append([math.exp(max(-30.0, min(30.0, sum(w)))) for w in zip(*(self.weights[f] for f in features))])
        starting, ending = defaultdict(list), defaultdict(list)
        for (i, j, _), s in zip(segments, scores):
            starting[i].append((j, sum(s)))
            ending[j].append((i, sum(s)))
        forward, backward = [1.0] * (size + 1), [1.0] * (size + 1)
        for j in range(1, size + 1):
            forward[j] = forward[j - 1] + sum(forward[i] * s for i, s in ending[j])
        for i in range(size - 1, -1, -1):
            backward[i] = backward[i + 1] + sum(backward[j] * s for j, s in starting[i])
        for (i, j, features), s in zip(segments, scores):
            for kind, value in enumerate(s):
                change = rate * ((truth.get((i, j)) == kind) - forward[i] * value * backward[j] / forward[size])
                if abs(change) > 1e-4:
                    for f in features:
                        self.weights[f][kind] += change / len(features)

    def spans(self, text: str) -> list[Span]:
        """Spans that the field finds in a text."""
        out = []
        for start, end in self.places(text):
            atoms = _ATOM.findall(text[start:end])
            at = list(accumulate(map(len, atoms), initial=start))
            out += [(kind, at[i], at[j]) for kind, i, j in self.best(atoms, list(self.segments(atoms)))]
        return out


def apart(spans: list[Span], base: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``base``, which is ordered by start."""
    starts = [s[1] for s in base]
    reached = list(accumulate((s[2] for s in base), max, initial=0))
    return [s for s in spans if reached[bisect_left(starts, s[2])] <= s[1]]


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text",
                       training_texts: int = 1000) -> DataFrame:
    """One row per document: ``key`` and spans (kind, start, end, base), by start and kind.

    ``base`` marks spans by the exact rules. Others come from the field and never overlap a base span. It is fitted on
    ``training_texts`` documents that hold a digit or an at sign, chosen by the hash of their key.
    """
    # Keys are chosen first, so that no more texts than those travel. Of rows with one key, one text is taken.
    chosen = documents.where(F.col(text).rlike("[0-9@]")).select(key).distinct().orderBy(F.xxhash64(key), key).limit(training_texts)
    sample = documents.select(key, text).join(F.broadcast(chosen), key).groupBy(key).agg(F.max(text)).orderBy(F.xxhash64(key), key)
    weights = SpanField().train([r[1] for r in sample.collect()]).weights
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def find(value: str | None) -> list[dict]:
        if not value or not _TRIGGER.search(value):
            return []
        base = base_spans(value)
        more = apart(SpanField(shared.value).spans(value), base)
        found = sorted([(*s, True) for s in base] + [(*s, False) for s in more], key=lambda s: (s[1], KINDS.index(s[0])))
        return [dict(zip(("kind", "start", "end", "base"), s)) for s in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            yield pa.record_batch([batch.column(key), pa.array(map(find, batch.column(text).to_pylist()), pa.list_(kind))],
                                  names=[key, "spans"])

    return documents.select(key, text).mapInArrow(
        scan, f"`{key}` {documents.schema[key].dataType.simpleString()}, "
              "spans array<struct<kind: string, start: bigint, end: bigint, base: boolean>>")

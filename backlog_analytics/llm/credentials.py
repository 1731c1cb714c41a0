"""Find secrets (passwords, tokens, access keys, long hexadecimal strings) in whole texts.

Exact rules give the base spans. Others come from formats learnt by grammar inference. Labelled credentials of one kind
form a prefix tree that counts how often each character follows. States whose counts don't differ significantly are
merged, so fixed beginnings stay and random parts become loops. The result is a probabilistic automaton for each kind, and
one for strings that are no secrets. A string is a secret if one kind's automaton makes it much likelier than that one
and than any random string.

By default the rules label the training strings, in a bounded sample of the documents. Null and empty texts have no
spans. Positions are characters (code points), ends exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.llm.words import slices

KINDS = ("assign", "access", "hex")
OTHER = "other"  # strings that are no secrets
ALPHABET = 69  # characters that secrets are made of, and the end
Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")


def base_spans(text: str) -> list[Span]:
    """Spans by the exact rules, by start and then kind; those of different kinds may overlap."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, base: list[Span]) -> Iterator[tuple[int, int]]:
    """Long strings of characters that secrets are made of, apart from ``base`` spans."""
    at, reached = 0, 0  # no base span that starts before base[at] ends after reached
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(base) and base[at][1] < end:
            reached, at = max(reached, base[at][2]), at + 1
        if reached <= start:
            yield start, end


def _by_class(counts: dict[str, int]) -> dict[str, int]:
    """Counts of digits, small letters, capitals and each other character."""
    out: dict[str, int] = {}
    for c, n in counts.items():
        name = "digit" if c.isdigit() else "small" if c.islower() else "capital" if c.isupper() else c
        out[name] = out.get(name, 0) + n
    return out


class FormatAutomaton:
    """A probabilistic automaton. Each state counts the strings that reach it, end there, or go on with a character."""

    def __init__(self) -> None:
        self.reached, self.ended = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.went: list[dict[str, int]] = [{}]

    @classmethod
    def infer(cls, strings: Iterable[str], doubt: float = 0.05) -> FormatAutomaton:
        """Merge the compatible states of the strings' prefix tree, those that most strings reach first.

        ``doubt`` is the chance that a count of two equal states differs so much that they stay apart.
        """
        tree, slack = cls(), math.sqrt(0.5 * math.log(2 / doubt))
        for string in strings:
            tree._add(string)
        kept = [0]
        while True:
            open_ends = [(tree.went[s][c], s, c) for s in kept for c, to in tree.next[s].items() if to not in kept]
            if not open_ends:
                return tree
            _, parent, character = max(open_ends)
            state = tree.next[parent][character]
            alike = [k for k in kept if tree._compatible(k, state, slack)]
            if not alike:
                kept.append(state)
            else:
                same = max(alike, key=lambda k: (sum(n * tree._log_chance(k, c) for c, n in tree.went[state].items()), -k))
                tree.next[parent][character] = same
                tree._merge(same, state)

    def _add(self, string: str) -> None:
        state = 0
        self.reached[0] += 1
        for character in string:
            if character not in self.next[state]:
                self.next[state][character] = len(self.next)
                for counts, first in ((self.reached, 0), (self.ended, 0), (self.next, {}), (self.went, {})):
                    counts.append(first)
            self.went[state][character] = self.went[state].get(character, 0) + 1
            state = self.next[state][character]
            self.reached[state] += 1
        self.ended[state] += 1

    def _compatible(self, a: int, b: int, slack: float) -> bool:
        """Whether Hoeffding's bound lets the strings from both states come from one distribution."""
        n, m = self.reached[a], self.reached[b]
        most = slack * (n ** -0.5 + m ** -0.5)
        if most >= 1:  # nor can any later state of so few strings differ
            return True
        if abs(self.ended[a] / n - self.ended[b] / m) > most:
            return False
        for counts in (dict, _by_class):  # rare characters tell little apart, but all digits or capitals together do
            first, second = counts(self.went[a]), counts(self.went[b])
            if any(abs(first.get(c, 0) / n - second.get(c, 0) / m) > most for c in {*first, *second}):
                return False
        return all(self._compatible(self.next[a][c], to, slack) for c, to in self.next[b].items() if c in self.next[a])

    def _merge(self, into: int, state: int) -> None:
        self.reached[into] += self.reached[state]
        self.ended[into] += self.ended[state]
        for character, to in self.next[state].items():
            self.went[into][character] = self.went[into].get(character, 0) + self.went[state][character]
            if character in self.next[into]:
                self._merge(self.next[into][character], to)
            else:
                self.next[into][character] = to

    def _log_chance(self, state: int, character: str | None) -> float:
        """Of going on with a character or ending (None); those never seen there count as a tenth of a string."""
        seen = self.ended[state] if character is None else self.went[state].get(character, 0)
        return math.log((seen + 0.1) / (self.reached[state] + 0.1 * ALPHABET))

    def log_likelihood(self, string: str) -> float:
        """Of the string with its end. Characters that a state doesn't know leave it as it is."""
        state, total = 0, 0.0
        for character in string:
            total += self._log_chance(state, character)
            state = self.next[state].get(character, state)
        return total + self._log_chance(state, None)


def infer_formats(labelled: Iterable[tuple[str, str]]) -> dict[str, FormatAutomaton]:
    """An automaton for each kind among (kind, string) pairs; repeated strings count once."""
    strings: dict[str, set[str]] = {}
    for kind, string in labelled:
        strings.setdefault(kind, set()).add(string)
    return {kind: FormatAutomaton.infer(sorted(values)) for kind, values in strings.items()}


def likely_kind(string: str, formats: dict[str, FormatAutomaton], odds: float = 1000.0) -> str | None:
    """The kind that makes a string likeliest, if ``odds`` times likelier than if it were no secret."""
    scores = {kind: automaton.log_likelihood(string) for kind, automaton in formats.items()}
    random = -len(string) * math.log(ALPHABET)  # every character as likely as any other
    other = max(random, scores.pop(OTHER, random))
    best = max(scores, key=lambda kind: (scores[kind], kind), default=None)
    return best if best and scores[best] - other > math.log(odds) else None


def training_strings(documents: DataFrame, key: str = "doc_id", text: str = "text", texts: int = 50_000, strings: int = 1000,
                     longest: int = 200) -> DataFrame:
    """``kind`` and ``value`` of strings that the exact rules label in about ``texts`` documents, chosen by their keys' hash.

    Each kind has at most ``strings`` different ones, of at most ``longest`` characters.
    """
    every = documents.count() // texts + 1

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            found = set()
            for value in filter(None, batch.column(text).to_pylist()):
                base = base_spans(value)
                found |= {(kind, _ASSIGN.match(value, a, b).group(2) if kind == "assign" else value[a:b]) for kind, a, b in base}
                found |= {(OTHER, value[a:b]) for a, b in candidates(value, base)}
            kept = [f for f in found if len(f[1]) <= longest]
            yield pa.record_batch([pa.array([f[i] for f in kept], pa.string()) for i in (0, 1)], names=["kind", "value"])

    some = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    return (documents.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(text).mapInArrow(label, "kind string, value string")
                     .distinct().withColumn("n", F.row_number().over(some)).where(F.col("n") <= strings).drop("n"))


def find_credentials(documents: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and spans (kind, start, end, base), by start and kind.

    ``base`` marks spans by the exact rules; others never overlap them. ``labelled`` holds the training strings, a bounded
    number, as ``kind`` (one of ``KINDS`` or 'other') and ``value``; by default they are :func:`training_strings`.
    """
    rows = (training_strings(documents, key, text) if labelled is None else labelled).select("kind", "value").dropna().collect()
    shared = documents.sparkSession.sparkContext.broadcast(infer_formats(map(tuple, rows)))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def find(value: str | None) -> list[dict]:
        if not value:
            return []
        base = base_spans(value)
        likely = ((likely_kind(value[a:b], shared.value), a, b) for a, b in candidates(value, base))
        found = sorted([(*s, True) for s in base] + [(*s, False) for s in likely if s[0]], key=lambda s: (s[1], KINDS.index(s[0])))
        return [dict(zip(("kind", "start", "end", "base"), s)) for s in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            yield pa.record_batch([batch.column(key), pa.array(map(find, batch.column(text).to_pylist()), pa.list_(kind))],
                                  names=[key, "spans"])

    return documents.select(key, text).mapInArrow(
        scan, f"`{key}` {documents.schema[key].dataType.simpleString()}, "
              "spans array<struct<kind: string, start: bigint, end: bigint, base: boolean>>")

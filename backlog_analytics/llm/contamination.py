"""Find benchmark passages in documents with one Aho-Corasick automaton over normalised word windows.

Texts are lower-cased (A-Z) and cut into words of letters, digits and non-ASCII characters. Every run of 13 words of a
test item is one pattern; a shorter item is a single pattern. Each document is scanned once, whatever the number of
patterns. Word positions lead back to the original text, so the found passages can be cut out or shown.

Null and empty documents have no words and no hits; items without words match nothing. Items without an id
count as hits but can't be named; those with equal ids are named once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.words import FOLD, slices

WINDOW = 13
LARGEST_TEST_SET = 64_000_000
_SPACED = FOLD.replace(b"\0", b" ")


def normalised_words(text: str | None) -> list[bytes]:
    """The words that are compared, as UTF-8."""
    return (text or "").encode().translate(_SPACED).split()


class Patterns:
    """The windows of all items in one automaton; ``items`` are (id, text) pairs."""

    def __init__(self, items: tuple[tuple[object, str], ...], window: int = WINDOW):
        owners: dict[bytes, list[str]] = defaultdict(list)
        sizes: dict[bytes, int] = {}
        for item, text in items:
            words = normalised_words(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                run = words[at:at + window]
                pattern = b" %b " % b" ".join(run)
                sizes[pattern] = len(run)
                names = owners[pattern]
                if item is not None and str(item) not in names[-1:]:
                    names.append(str(item))
        self.automaton = ahocorasick.Automaton()
        for pattern, names in owners.items():
            self.automaton.add_word(pattern.decode("latin-1"), (sizes[pattern], tuple(names)))
        if owners:
            self.automaton.make_automaton()
        self.any = bool(owners)

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs of hit words (first, after last), and the items that occur."""
        words, found, runs = normalised_words(text), set(), []
        if not words or not self.any:
            return len(words), runs, found
        joined = b" %b " % b" ".join(words)
        hits = list(self.automaton.iter(joined.decode("latin-1")))
        if hits:
            ends = np.cumsum([len(w) + 1 for w in words])  # where the space after each word is
            for end, (size, names) in hits:
                last = int(np.searchsorted(ends, end)) + 1
                runs.append((last - size, last))
                found.update(names)
            runs = merged(runs)
        return len(words), runs, found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Where runs of words stand in the original text, in characters."""
    data = text.encode()
    inside = np.concatenate([[False], np.frombuffer(data.translate(FOLD), np.uint8) != 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in runs]


@lru_cache(maxsize=1)
def _patterns(items: tuple[tuple[object, str], ...], window: int) -> Patterns:
    return Patterns(items, window)


def find_test_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id",
                       text: str = "text", item_key: str = "item_id", item_text: str = "text",
                       largest_test_set: int = LARGEST_TEST_SET) -> DataFrame:
    """One row per document: ``key``, n_words, n_hit, item_ids (sorted as strings), spans (characters of the original).

    The automaton holds all items in each Python worker's memory, so a test set of over ``largest_test_set``
    characters is refused; pass such a set in parts.
    """
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    if size > largest_test_set:
        raise ValueError(f"the test items hold {size} characters; pass at most {largest_test_set} at a time")
    rows = tuple((r[0], r[1]) for r in items.select(item_key, item_text).where(F.col(item_text).isNotNull()).collect())
    shared = documents.sparkSession.sparkContext.broadcast(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _patterns(shared.value, window)
        for batch in (part for whole in batches for part in slices(whole, text)):
            words, hit, found, spans = [], [], [], []
            for value in batch.column(text).to_pylist():
                n, runs, names = patterns.scan(value)
                words.append(n)
                hit.append(sum(b - a for a, b in runs))
                found.append(sorted(names))
                spans.append(original_spans(value, runs) if runs else [])
            yield pa.record_batch([batch.column(key), pa.array(words, pa.int64()), pa.array(hit, pa.int64()),
                                   pa.array(found, pa.list_(pa.string())),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                  names=[key, "n_words", "n_hit", "item_ids", "spans"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(scan, f"`{key}` {kind}, n_words bigint, n_hit bigint, "
                                                  "item_ids array<string>, spans array<struct<start: bigint, end: bigint>>")

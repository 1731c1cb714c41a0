"""Turn texts into fill-in-the-middle examples: cut each in three and put the middle last.

Texts are cut as UTF-8 bytes, whole batches at once, yet places are counted in characters (code points). The two differ
only after characters of several bytes. A sparse index holds the place and the excess bytes of just those, so a binary
search turns one kind of place into the other, and in plain ASCII stretches they differ by a constant.

A text is cut between units: whole words and single other characters, or single characters. Two cuts are drawn from the
hash of a document's key, so a rerun gives the same examples. Some texts stay plain, as do empty ones and those that
hold a marker. Null texts count as empty, and null keys as the empty key. Rows with equal keys share their draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.words import slices, utf8

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])


class MultibyteIndex:
    """Places of the characters of several bytes in UTF-8 data, and how many bytes more than characters precede them."""

    def __init__(self, data: np.ndarray):
        self.places = np.flatnonzero(data >= 0xC0)
        lead = data[self.places]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before byte places that lie between characters."""
        return places - self.excess[np.searchsorted(self.places, places)]

    def bytes(self, characters: np.ndarray) -> np.ndarray:
        """Byte places that have so many characters before them."""
        return characters + self.excess[np.searchsorted(self.places - self.excess[:-1], characters)]


def cut_texts(texts: pa.Array, draws: np.ndarray, words: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of units, then its start, both cuts and its end as byte places and as characters.

    The cuts lie after ``draws`` modulo (units + 1) units, the smaller first.
    """
    data, offsets = utf8(texts)
    index = MultibyteIndex(data)
    if words:
        letter = _LETTER[data]
        begins = (data & 0xC0) != 0x80
        begins[1:] &= ~(letter[1:] & letter[:-1])
        begins[offsets[offsets < len(data)]] = True
        begins = np.append(np.flatnonzero(begins), len(data))
        first = np.searchsorted(begins, offsets)
    else:
        first = index.characters(offsets)
    units = np.diff(first)
    after = first[:-1, None] + np.sort(draws % (units[:, None] + 1), axis=1)
    cuts = begins[after] if words else index.bytes(after)
    places = np.column_stack([offsets[:-1], cuts, offsets[1:]])
    return units, places, index.characters(places)


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", words: bool = True, seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``key``, n (units), form, output, prefix_chars and middle_chars of every row of ``documents``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain', where the lengths are null.
    With ``words`` no word of ASCII letters is cut.
    """
    drawn = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256))

    def examples(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers = np.frombuffer(b"".join(batch.column("_draws").to_pylist()), ">u4").reshape(len(batch), -1).astype(np.int64)
        units, places, characters = cut_texts(batch.column(text), numbers[:, :2], words)
        data = utf8(batch.column(text))[0].tobytes()
        forms, outputs = [], []
        for (a, b, c, d), (keep, order) in zip(places.tolist(), (numbers[:, 2:4] % 100).tolist()):
            whole = data[a:d]
            if not whole or keep >= 100 - plain_percent or any(m.encode() in whole for m in MARKERS):
                forms.append("plain")
                outputs.append(whole)
                continue
            parts = [PREFIX.encode() + data[a:b], SUFFIX.encode() + data[c:d], MIDDLE.encode() + data[b:c]]
            forms.append("spm" if order < suffix_first_percent else "psm")
            outputs.append(b"".join([parts[1], parts[0], parts[2]] if forms[-1] == "spm" else parts))
        plain = np.array([f == "plain" for f in forms], bool)
        lengths = np.diff(characters, axis=1)
        return pa.record_batch([batch.column(key), pa.array(units), pa.array(forms, pa.string()), pa.array(outputs, pa.string()),
                                pa.array(lengths[:, 0], mask=plain), pa.array(lengths[:, 1], mask=plain)],
                               names=[key, "n", "form", "output", "prefix_chars", "middle_chars"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (examples(part) for batch in batches for part in slices(batch, text) if len(part))

    return documents.select(key, text, drawn.alias("_draws")).mapInArrow(
        run, f"`{key}` {documents.schema[key].dataType.simpleString()}, n bigint, form string, output string, "
             "prefix_chars bigint, middle_chars bigint")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(MARKERS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
             .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))

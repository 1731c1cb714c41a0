"""Fill-in-the-middle examples against a version that works on Python strings."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_analytics.llm import jobs
from backlog_analytics.llm.fill_in_middle import MultibyteIndex, fill_in_middle, restored_text

#: Made-up texts: empty, markers, characters of one to four bytes next to letters and at both ends.
ODD_TEXTS = [None, "", "a", "é", "🎉", "abc déf", "日本語abc", "abc日本語", "🎉x🎉", "a <P> marker", "a<b<c", "<S", "ab  cd\n\x00", "word " * 30_000]


def example(key, text, words=True):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]" if words else r"(?s:.)", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_examples_of_all_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        n, form, output, prefix, middle = example(row.doc_id, row.text)
        want.add((row.doc_id, n, form, prefix, middle, sha(output), sha(row.text or "")))
    rows = jobs.fill_in_middle_examples(spark, folder).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("words", [True, False])
def test_odd_texts(spark, words):
    rows = [(key, text, "x") for text in ODD_TEXTS for key in (None, *range(12))]
    documents = spark.createDataFrame(rows, "key int, text string, form string").coalesce(1)
    found = (fill_in_middle(documents, key="key", words=words)
             .withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect())
    assert [tuple(r)[:-1] for r in found] == [(key, *example(key, text, words)) for key, text, _ in rows]
    assert [r.restored for r in found] == [text or "" for _, text, _ in rows]
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents.limit(0), key="key").collect() == []


def test_places_in_bytes_and_characters():
    text = "añ日🎉b" * 3 + "plain"
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:n].encode()) for n in range(len(text) + 1)])
    assert (index.characters(places) == np.arange(len(places))).all()
    assert (index.bytes(np.arange(len(places))) == places).all()

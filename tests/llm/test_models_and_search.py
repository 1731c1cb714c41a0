"""Models by held-out accuracy, vector search by brute force, conversations by their known order."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from backlog_analytics.llm import jobs
from backlog_analytics.llm.quality import fit_quality, score_quality
from backlog_analytics.llm.quotations import quote_lines, reply_conversations
from backlog_analytics.llm.toxicity import fit_toxicity, score_toxicity
from backlog_analytics.llm.vector_search import CellBlock, top_k_inner_product, whole_vectors


def ranking_quality(scores, labels):
    """Chance that a row of label 1 scores higher than one of label 0."""
    order = np.argsort(np.argsort(scores))
    ones = labels == 1
    return (order[ones].sum() - ones.sum() * (ones.sum() - 1) / 2) / (ones.sum() * (~ones).sum())


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (jobs.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .where("quality is not null").toPandas())
    assert ranking_quality(rows["score"].to_numpy(), rows["quality"].to_numpy()) > 0.9
    assert (rows["predicted"] == rows["quality"]).mean() > 0.9


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (jobs.toxicity_severity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("toxic", "label"), "doc_id")
            .where("label is not null and crc32(cast(doc_id as string)) % 5 = 0").toPandas())
    toxic = rows["label"] == 1
    assert rows["toxic"][toxic].mean() > 0.85 and rows["toxic"][~toxic].mean() < 0.01


def test_models_take_odd_rows(spark):
    rows = [(1, None, 3.0), (2, "", 3.0), (3, "word " * 50_000, None), (4, "word", 1.0), (4, "word", 1.0)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, label double")
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, None), (None, 1)], "doc_id int, label int")
    for given in (labels, labels.limit(0)):
        scores = score_quality(documents, fit_quality(documents, given, label="label")).collect()
        assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
        graded = score_toxicity(documents, fit_toxicity(documents, given, grade="label")).collect()
        assert len(graded) == 5 and all(r.severity >= 0 for r in graded)


def test_severity_grows_with_the_grade(spark):
    words = ["bad", "worse", "worst"]  # made up
    rows = [(i, f"some plain text {' '.join(words[:i % 4])} number{i}", i % 4) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, grade int")
    found = score_toxicity(documents, fit_toxicity(documents, documents.select("doc_id", "grade"))).toPandas()
    by_grade = found.groupby(found["doc_id"] % 4)["severity"].mean()
    assert by_grade.is_monotonic_increasing and not found["toxic"][found["doc_id"] % 4 == 0].any()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_nearest_vectors(spark, data_root, name):
    folder = os.path.join(data_root, name)
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = set()
    for query in (v for v in vectors if v % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], x)), v) for v, x in vectors.items() if v != query)[:20]
        want |= {(query, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()} == want


def test_search_over_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, None, 1), (4, [None, 1.0], 1), (5, [math.nan, 1.0], 1),
            (6, [math.inf, 1.0], 1), (7, [1.0], 1), (8, [], 1), (9, [-1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>, query int")
    search = lambda given, k: [tuple(r) for r in top_k_inner_product(whole_vectors(given, 1.0), F.col("id") == 0, k).orderBy("rank").collect()]
    assert search(vectors, 2) == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert search(vectors, 9) == [(0, 1, 1, 2), (0, 2, 2, 2), (0, 3, 9, -1)]
    assert search(vectors.limit(0), 2) == []


def test_search_with_coarse_cells_copies_and_repeated_keys(spark):
    draw = np.random.default_rng(8)
    vectors = {i: draw.integers(-900, 900, 6).tolist() for i in range(400)} | {i: [700] * 6 for i in range(400, 600)}  # a third are copies
    table = spark.createDataFrame([*vectors.items(), (5, [-10_000] * 6), (None, [1] * 6)], "vec_id bigint, embedding array<int>")
    want = set()
    for query in range(0, 600, 5):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], x)), v) for v, x in vectors.items() if v != query)[:7]
        want |= {(query, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)}
    for cells in (4, 256):
        found = top_k_inner_product(whole_vectors(table, 1.0), F.col("id") % 5 == 0, 7, cells, block=700).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_few_exact_vectors_are_read():
    """Bounds by cells leave few of many vectors, and never a better one out."""
    draw = np.random.default_rng(9)
    vectors = draw.integers(0, 2560, (5000, 16))
    block = CellBlock(pd.DataFrame({"id": range(5000), "cells": list(vectors // 10 - 128)}))
    found = {row for _, row, _, _ in block.candidates(pd.DataFrame({"id": [0], "vector": [vectors[0]]}), 0, 10, 5)}
    assert set(np.argsort(-(vectors[1:] @ vectors[0]))[:5] + 1) <= found and len(found) < 50


def test_only_lines_before_a_quotation_are_attributions(spark):
    own = "On page 3 the author wrote:\nOn Monday, Ann wrote:\n\n> On Sunday, Bo wrote:\n>\n> > hello\n> On page 4 he wrote:\n> bye\nOn it I wrote:"  # made up
    rows = spark.createDataFrame([(1, own), (2, None)], "id int, text string").select("id", quote_lines(F.col("text")).alias("lines"))
    found = {r.id: r.lines for r in rows.collect()}
    assert [(x.level, x.line) for x in found[1] if x.line] == [
        (0, "On page 3 the author wrote:"), (2, "hello"), (1, "On page 4 he wrote:"), (1, "bye"), (0, "On it I wrote:")]
    assert found[2] is None


def test_conversations_from_quotations(spark):
    """Made-up mails: nested quotes, a trimmed and rewrapped quote, a lost message, common greetings, odd rows."""
    rows = [
        ("a", 1, "Hello all\n\nShall we meet on Monday or\nrather on Tuesday next week?"),
        ("b", 2, "Hello all\n\nThe printer is broken again, who can help?"),
        ("c", 3, "Tuesday.\n\nOn 1 May A wrote:\n> Shall we meet on Monday or rather\n> on TUESDAY next week?"),
        ("d", 4, "I can.\n> Hello all\n>\n> The printer is broken again, who can help?"),
        ("e", 5, "Good, Tuesday then.\n> Tuesday.\n>> Shall we meet on Monday or\n>> rather on Tuesday next week?"),
        ("f", 6, "Me too.\n> a message that nobody has\n> > I can."),
        ("g", 7, None), ("h", 8, ""), ("i", None, "> Me too."), ("e", 5, "A second part"), (None, 9, "No key"),
        ("j", 10, "> nothing known"),
    ]
    found = reply_conversations(spark.createDataFrame(rows, "message_id string, sent int, text string").withColumn("turn", F.lit("x")))
    got = {(r.message_id, r.text): (r.conversation, r.answers, r.turn) for r in found.collect()}
    assert got == {
        ("a", rows[0][2]): ("a", None, 0), ("b", rows[1][2]): ("b", None, 0), ("c", "Tuesday."): ("a", "a", 1), ("d", "I can."): ("b", "b", 1),
        ("e", "Good, Tuesday then."): ("a", "c", 2), ("e", "A second part"): ("a", "c", 2), ("f", "Me too."): ("b", "d", 2),
        ("g", None): ("g", None, 0), ("h", ""): ("h", None, 0), ("i", ""): ("i", None, 0), (None, "No key"): (None, None, 0), ("j", ""): ("j", None, 0)}
    assert reply_conversations(spark.createDataFrame([], "message_id string, sent int, text string")).count() == 0


def test_long_mail_takes_time_in_proportion(spark):
    """A made-up mail of 10,000 attributions, each before a quoted line or own text."""
    text = "\n".join(f"On day {n} Ann wrote:\n{'> ' if n % 2 else ''}line {n}" for n in range(10_000))
    mails = spark.createDataFrame([(1, 1, text), (2, 2, "> line 4")], "message_id int, sent int, text string")
    reply_conversations(mails.limit(0)).count()
    start = time.monotonic()
    first, second = sorted(reply_conversations(mails).collect(), key=lambda r: r.message_id)
    assert time.monotonic() - start < 60
    assert first.text.split("\n") == [x for n in range(0, 10_000, 2) for x in (f"On day {n} Ann wrote:", f"line {n}")]
    assert (second.answers, second.text) == (None, "")


def test_long_thread_and_common_greeting(spark):
    rows = [(0, 0, "start of it")] + [(i, i, f"Hi\nreply number {i}\n> {'start of it' if i == 1 else f'reply number {i - 1}'}") for i in range(1, 300)]
    rows = [(k, s, t.replace("Hi\n", "Hi\n\n")) for k, s, t in rows]
    got = {r.message_id: (r.conversation, r.turn) for r in reply_conversations(
        spark.createDataFrame(rows, "message_id int, sent int, text string")).collect()}
    assert got == {i: (0, i) for i in range(300)}

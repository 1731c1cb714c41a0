"""Secrets: the exact rules against plain patterns, inferred formats on strings they weren't inferred from."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import pytest

from backlog_analytics.llm import jobs
from backlog_analytics.llm.credentials import (
    OTHER, FormatAutomaton, base_spans, candidates, find_credentials, infer_formats, likely_kind)

PATTERNS = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
              r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
#: Made-up texts and credentials.
ODD_TEXTS = [None, "", "secret=token:abcdefgh", "token=short token = 'long-enough'", "PassWD: \"12345678\" paſſword=12345678", "AKIAAKIA12345678",
             "AKIAAAAAAAAAAAA", "🎉 api_key=" + "0" * 32, "apikey:" + "f" * 31 + "g", "a" * 100_000, "token " * 20_000, "été secret\n=12345678"]


def plain_spans(text):
    found = []
    for n, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m.group(2) if kind == "assign" else m.group()) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), n, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def drawn(seed, alphabet, length, count=300, first=""):
    source = random.Random(seed)
    return [first + "".join(source.choices(alphabet, k=length)) for _ in range(count)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_secrets_of_all_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = plain_spans(row.text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want[row.doc_id] = (*(sum(s[0] == k for s in spans) for k in PATTERNS), hashlib.sha256(listed.encode()).hexdigest(), listed)
    rows = jobs.secrets(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in rows} == {k: v[:4] for k, v in want.items()} and len(rows) == len(want)
    assert all(set(want[r.doc_id][4].split(",")) <= {"", *r.spans.split(",")} for r in rows)
    assert any(v[4] for v in want.values())


def test_odd_texts(spark):
    assert [base_spans(t or "") for t in ODD_TEXTS] == [plain_spans(t) for t in ODD_TEXTS]
    documents = spark.createDataFrame([(t, "x") for t in ODD_TEXTS], "text string, spans string").selectExpr("*", "cast(null as int) doc_id")
    for labelled in (None, documents.selectExpr("text kind", "text value").limit(1)):
        found = find_credentials(documents, labelled).collect()
        assert sorted([(s.kind, s.start, s.end) for s in r.spans if s.base] for r in found) == sorted(map(plain_spans, ODD_TEXTS))
    assert find_credentials(documents.limit(0)).collect() == []


def test_candidates_leave_out_base_spans():
    text = f"{'x' * 20} token={'y' * 20} {'z' * 20} {'0' * 32}{'-z' * 9} {'w' * 15}"
    assert [text[a:b] for a, b in candidates(text, base_spans(text))] == ["x" * 20, "z" * 20]


def test_merged_states_keep_fixed_parts_and_loop_over_random_ones():
    automaton = FormatAutomaton.infer(drawn(1, "01", 12, first="key-"))
    score = automaton.log_likelihood
    assert abs(score("key-010011010111") - score("key-110100100010")) < 3  # never seen or seen, all are alike
    assert score("key-0100110101110011") > score("kay-010011010111") + 3
    reachable, waiting = set(), [0]
    while waiting:
        state = waiting.pop()
        if state not in reachable:
            reachable.add(state)
            waiting += automaton.next[state].values()
    assert len(reachable) < 30  # of thousands in the prefix tree


def test_formats_of_unseen_credentials(spark):
    upper = string.ascii_uppercase + string.digits
    labelled = [("hex", s) for s in drawn(2, "0123456789abcdef", 40)] + [("access", s) for s in drawn(3, upper, 16, first="AKIA")]
    labelled += [(OTHER, s) for s in drawn(4, ["the", "tion", "and", "ing", "er"], 6)] + [(OTHER, s) for s in drawn(5, string.digits, 16)]
    formats = infer_formats(labelled)
    kinds = lambda strings: [likely_kind(s, formats) for s in strings]
    assert kinds(drawn(6, "0123456789abcdef", 28)).count("hex") > 290
    assert kinds(drawn(7, upper, 16, first="AKIA")).count("access") > 290
    plain = drawn(8, ["the", "tion", "and", "ing", "er"], 7) + drawn(9, string.digits, 16) + drawn(10, string.ascii_uppercase, 20)
    assert kinds(plain).count(None) > 890

    key = drawn(11, "0123456789abcdef", 28, 1)[0]  # too short for the exact rules
    table = spark.createDataFrame([(1, f"Use {key} now")], "doc_id int, text string")
    found = find_credentials(table, spark.createDataFrame(labelled, "kind string, value string")).first().spans
    assert [(s.kind, s.start, s.end, s.base) for s in found] == [("hex", 4, 32, False)]

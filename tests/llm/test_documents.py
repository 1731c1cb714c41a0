"""The per-document jobs against plain-Python versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from array import array
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backlog_analytics.llm import jobs
from backlog_analytics.llm.contamination import find_test_passages
from backlog_analytics.llm.near_duplicates import near_duplicate_classes, runs_needed, splits_needed
from backlog_analytics.llm.packing import build_sequences, pack_pieces, place, token_pieces
from backlog_analytics.llm.personal_data import NEW, SpanField, apart, base_spans, find_personal_data
from backlog_analytics.llm.repeated_lines import _rarity, line_runs, repeated_lines, without_lines
from backlog_analytics.llm.token_files import read_matrix, read_token_files, write_token_files
from backlog_analytics.llm.tokens import default_vocabulary
from backlog_analytics.operators.joins import mark_likely, with_keys
from backlog_analytics.session import run_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made-up texts: null, empty, blank, repeated, non-Latin, combining marks, punctuation only and one very long word.
ODD_TEXTS = [None, "", " \n\n ", "One two three.", "One two three.", "Ünïcode ÇA İstanbul ǅ ß ﬁ", "été ä",
             "日本語 テキスト 🎉🎉", "...!!!", "x" * 70_000, "\x00\t\x0b a b c", "don't WON'T 3.14 a_b", "<|endoftext|> end"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r[0]: r[1] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "id", 7) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, id string, ids int").repartition(3)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return array("I", ids).tobytes()


def test_packing(spark, folder, texts, encode):
    rows = jobs.packed_documents(spark, folder).collect()
    want = {}
    for doc, text in texts.items():
        ids = encode(text) + [0]
        want |= {(doc, n, at): zlib.crc32(packed(ids[at:at + 2048])) for n, at in enumerate(range(0, len(ids), 2048))}
    assert {(r.doc_id, r.piece, r.start): r.ids_crc32 for r in rows} == want and len(rows) == len(want)
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
    assert len(used) <= 1.03 * sum(used.values()) / 2048 + 1


def test_placing_follows_the_rule():
    lengths = np.random.default_rng(1).integers(1, 21, 300)
    gaps = {}
    for size, sequence, offset in zip(lengths, *place(lengths, 20)):
        counts = np.bincount([g for g in gaps.values() if g], minlength=21)

        def cost(gap):
            after = counts.copy()
            after[gap] -= gap < 20
            after[gap - size] += gap > size
            return int((after ** 2).sum())
        chosen = gaps.get(sequence, 20)
        assert offset == 20 - chosen
        assert cost(chosen) == min(cost(g) for g in range(size, 21) if g == 20 or counts[g])
        gaps[sequence] = chosen - size


def test_sequences_hold_the_ids(odd, encode):
    pieces = token_pieces(odd, default_vocabulary(), capacity=64).checkpoint()
    where = pack_pieces(pieces.drop("ids"), 64)
    got = {r[0]: r[1] for r in build_sequences(pieces, where).collect()}
    whole = {}
    for r in where.orderBy("doc_id", "piece").collect():
        whole[r.doc_id] = whole.get(r.doc_id, b"") + got[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
    assert whole == {i: packed(encode(t) + [0]) for i, t in enumerate(ODD_TEXTS)}


def test_contamination(spark, folder, texts):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    low = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item in items:
        words = low(item.text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for r in jobs.benchmark_contamination(spark, folder).collect():
        words, hit, found = low(texts[r.doc_id]), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_passages_lead_back_to_the_original(spark):
    text = "Ünï: (ONE, two?) Three"
    documents = spark.createDataFrame([(1, text), (2, None), (3, "one two"), (4, "twone two")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "One two!"), (8, None), (None, "three"), (9, "...")], "item_id int, text string")
    rows = {r.doc_id: r for r in find_test_passages(documents, items).collect()}
    assert [text[s.start:s.end] for s in rows[1].spans] == ["ONE, two?) Three"]
    assert rows[1].item_ids == ["7"] and rows[1].n_hit == 3
    assert (rows[2].n_words, rows[2].spans) == (0, []) and rows[3].n_hit == 2 and rows[4].n_hit == 0
    assert find_test_passages(documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_token_files(spark, folder, texts, encode):
    at = 0
    rows = sorted(jobs.token_file_documents(spark, folder).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for r in rows:
        ids = encode(texts[r.doc_id]) + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(packed(ids)))
        at += len(ids)


def test_token_lookups(spark, odd, encode):
    path = run_folder(spark, "lookups")
    write_token_files(odd, path, default_vocabulary(), shard_tokens=50)
    assert {r.doc_id: bytes(r.ids) for r in read_token_files(spark, path).collect()} == {
        i: packed(encode(t) + [2]) for i, t in enumerate(ODD_TEXTS)}
    for shard in spark.read.parquet(path).collect():
        matrix = read_matrix(shard)
        ids = matrix.values().tolist()
        assert [matrix.access(i) for i in range(min(200, len(ids)))] == ids[:200]
        for value in {*ids[:20], 2, 49_000}:
            places = [i for i, v in enumerate(ids) if v == value]
            assert matrix.count(value) == len(places)
            assert [matrix.find(value, n) for n in range(min(5, len(places)))] == places[:5]
            assert matrix.find(value, len(places)) == -1


def plain_spans(text):
    """The exact rules as single patterns."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = [(m.start(), n, kind, m.end()) for n, (kind, (rule, good)) in enumerate(rules.items())
             for m in re.finditer(rule, text) if good(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data(spark, folder, texts):
    for r in jobs.personal_data(spark, folder).collect():
        base = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in ("email", "ip", "card", "phone")]
        assert set(base) <= set(r.spans.split(",")) | {""}


#: Made-up addresses and numbers, none of them real.
@pytest.mark.parametrize("text", [
    "a@b.c@d.e", "x@@y.z", "..@a-b.co.uk.", "1.2.3.4.5.6.7.8", "1.2.3.256 01.002.0003.4", "999.1.1.1.1", "+1 (800) 555-0199.",
    "4111 1111 1111 1111", "4111-1111--1111", "+4111111111111111", "é@a.b 0000000000000000", "+1 2+3 4567890", "a@b", "1" * 400,
    "a@b.c" * 30, "+", "12.1.1.1@x.y"])
def test_exact_rules(text):
    assert [f"{k}:{a}:{b}" for k, a, b in base_spans(text)] == plain_spans(text)


def test_span_model_adds_unusual_forms(spark):
    rows = [(i, f"Call +44 20 7946 0{i:03d} or write to u{i}@mail.example, card 4111 1111 1111 1111.") for i in range(200)]
    rows += [(900, "Call 20 7946 0999 today"), (901, "In 1999 we sold 1200 units"), (902, None), (903, "")]  # made up
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.kind, s.start, s.end, s.base) for s in found[900]] == [("phone", 5, 17, False)]
    assert found[901] == found[902] == found[903] == []


def test_best_segmentation_of_all():
    """The dynamic programme against every way to choose segments, with random weights."""
    atoms, draw = ["+", "12", " ", "3456789", "-", "0123", "@", "a"], np.random.default_rng(4)
    for _ in range(20):
        field = SpanField()
        segments = list(field.segments(atoms))
        field.weights = {f: draw.normal(size=len(NEW)).tolist() for _, _, features in segments for f in features}
        scores = {(i, j): max(map(sum, zip(*(field.weights[f] for f in features)))) for i, j, features in segments}

        def best(start):
            return max([0.0, *(score + best(j) for (i, j), score in scores.items() if i >= start)])
        assert sum(scores[i, j] for _, i, j in field.best(atoms, segments)) == pytest.approx(best(0))


def test_spans_apart_from_others():
    draw = np.random.default_rng(6)
    for _ in range(200):
        spans, base = ([("ip", int(a), int(a + n)) for a, n in zip(draw.integers(0, 60, 8), draw.integers(1, 12, 8))] for _ in range(2))
        base.sort(key=lambda s: s[1])
        assert apart(spans, base) == [s for s in spans if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]


def test_text_full_of_numbers(spark):
    """A long made-up list of numbers takes seconds, and a repeated key gives one training text."""
    text = " ".join(f"+44 20 7946 {n:04d}," for n in range(10_000))
    found = find_personal_data(spark.createDataFrame([(1, text), (2, "1"), (2, "2")], "doc_id int, text string"), training_texts=1)
    start = time.monotonic()
    assert max(sum(s.base and s.kind == "phone" for s in r.spans) for r in found.collect()) == 10_000
    assert time.monotonic() - start < 60


def runs_of(text, pattern=r"[^\W_]+", lower=str.lower):
    words = re.findall(pattern, lower(text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0)}, len(words)


def alike(a, b):
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


def test_links_in_a_chain_of_near_copies(spark):
    texts = [" ".join(f"w{n}" for n in range(2 * i, 2 * i + 104)) for i in range(450)]  # each like its next few only
    sets = [runs_of(t)[0] for t in texts]
    want = [sum(alike(a, b) for b in sets) - 1 for a in sets]
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (0, n) for i, n in enumerate(want)}


def test_repeated_lines(spark, texts):
    documents = spark.createDataFrame(sorted(texts.items())[:250] + [(-1, None)], "doc_id bigint, text string")
    got = {r.doc_id: set(r.lines) for r in repeated_lines(documents).collect()}
    earlier, want = {}, {}
    for doc, text in sorted(texts.items())[:250]:
        for n, line in enumerate(text.split("\n")):
            runs, words = runs_of(line)
            if words:
                near = {k for r in runs for k in earlier.get(r, ())}
                if any(alike(runs, set(k)) for k in near):
                    want.setdefault(doc, set()).add(n)
                name = frozenset(runs)
                for r in runs:
                    earlier.setdefault(r, set()).add(name)
    assert got == want and want


def test_lines_go_and_the_rest_stays(spark):
    base = "all of these words stand in a line that is long enough to lose one of them at its end"
    rows = [(1, f"Title\n{base} here\nTitle", "x"), (2, f"Title\n\n{base} there\nNew line of text", "y"), (3, None, "z"), (4, "", None),
            (5, f"{base} here", "w")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, line string")
    left = {r.doc_id: (r.text, r.line) for r in without_lines(documents, repeated_lines(documents)).collect()}
    assert left == {1: (f"Title\n{base} here", "x"), 2: ("\nNew line of text", "y"), 3: (None, "z"), 4: ("", None), 5: ("", "w")}
    assert repeated_lines(documents.limit(0)).count() == 0


def test_texts_are_not_shuffled_to_lose_lines(spark, monkeypatch, capsys):
    """Also where the documents that lose lines are too many to broadcast, the result is the same."""
    documents = spark.createDataFrame([(i, f"one line\nline number {i}" if i % 3 else f"only {i}") for i in range(60)] + [(None, "one line")],
                                      "doc_id int, text string")
    repeated, limit = repeated_lines(documents), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = without_lines(documents, repeated, removed="gone")
        few.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        monkeypatch.setattr("backlog_analytics.llm.repeated_lines.BROADCAST_DOCUMENTS", 0)
        many = without_lines(documents, repeated, removed="gone")
        want = {(i, f"line number {i}" if i > 1 else "one line\nline number 1") if i % 3 else (i, f"only {i}") for i in range(60)} | {(None, "one line")}
        assert {r[:2] for r in few.collect()} == {r[:2] for r in many.collect()} == want
        assert many.count() == 61 and many.columns == few.columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_filter_marks_all_matches_and_few_others(spark):
    rows = spark.range(200_000).selectExpr("id a", "string(id % 7) b")
    keys = rows.where("a % 50 = 0")
    marked = mark_likely(rows, keys, ["a", "b"], "likely", 4000)
    assert marked.where("a % 50 = 0 and not likely").count() == 0 and marked.count() == 200_000
    assert marked.where("a % 50 != 0 and likely").count() < 200_000 / 12
    assert with_keys(rows, keys, ["a", "b"], max_rows=10).exceptAll(keys).count() == 0
    assert with_keys(rows, keys, ["a", "b"], max_rows=10).count() == 4000


def test_short_lines_repeat_too(spark):
    lines = ["And so.", "", "and SO", "这是一个没有空格的段落。", "---", "这是一个没有空格的段落。", "", "---", "कि", "की", "❤️", "☀️", "कि", "7", "7."]  # made up
    documents = spark.createDataFrame([(1, "\n".join(lines)), (2, "And so.\nnew")], "doc_id int, text string")
    assert {r.doc_id: r.lines for r in repeated_lines(documents).collect()} == {1: [2, 5, 12, 14], 2: [0]}


def test_lines_are_hashed_in_two_passes(spark, capsys):
    """Spark interprets functions over arrays, so every pass over the words of a line costs much time."""
    lines = ["One, two;  THREE", "", "--", "\u0301a -\u0301b", "a b c d e", "a b c d e f g", "la la la la la la la", "7.5 की"]  # made up
    runs = line_runs(spark.createDataFrame([(1, "\n".join(lines))], "doc_id int, text string"))
    assert [(r.words, len(r.runs)) for r in runs.orderBy("line").collect()][3:] == [(2, 1), (5, 1), (7, 3), (7, 1), (3, 1)]
    assert [r.words for r in runs.orderBy("line").collect()][:3] == [3, 0, 0]
    capsys.readouterr()
    runs.explain()
    assert 0 < capsys.readouterr().out.count("lambdafunction(") <= 2


def test_plans_of_line_removal_stay_short(spark, capsys):
    """Spark's driver keeps the text of its plans, and the counts of runs are part of some."""
    lines = spark.range(500_000).select(F.array(F.hash("id"), F.lit(7)).alias("runs"))
    rarity, n_runs = _rarity(lines)
    capsys.readouterr()
    lines.select(F.get(rarity, F.element_at("runs", 1).bitwiseAND(1023)).alias("rarity")).explain()
    assert len(capsys.readouterr().out) < 200_000
    assert n_runs == 1_000_000 and lines.select(F.get(rarity, F.lit(7)) > 8).first()[0]


def test_lines_that_differ_in_a_number_stay(spark):
    """Many made-up lines of three to nine words: hashes of 32 bits would take some for copies."""
    numbers = spark.range(300_000).selectExpr("id", "cast(id * 7919 + 100000 as string) n")
    lines = numbers.selectExpr("id % 50 doc_id", "concat('Invoice number ', n) a", "concat('Paid on ', n, ' by bank') b",
                               "concat('We sent number ', n, ' to the old address again') c")
    documents = lines.groupBy("doc_id").agg(F.array_join(F.collect_list(F.concat_ws("\n", "a", "b", "c")), "\n").alias("text"))
    assert repeated_lines(documents).collect() == []


def test_one_repeated_run_and_clashing_names(spark):
    documents = spark.createDataFrame([(1, "la la la la la\nnew", 1, 2), (2, "La la la la la la la\nla la la la", 3, 4), (None, "new", 5, 6)],
                                      "doc_id int, text string, _key int, lines int")
    left = without_lines(documents, repeated_lines(documents), removed="gone").collect()
    assert {tuple(r)[:-1] for r in left} == {(1, "la la la la la\nnew", 1, 2), (2, "la la la la", 3, 4), (None, "new", 5, 6)}
    assert {r.doc_id: r.gone for r in left} == {1: [], 2: [0], None: []}


@pytest.mark.parametrize("splits", [None, 6])
def test_near_duplicates(spark, texts, splits):
    documents = spark.createDataFrame(sorted(texts.items()), "doc_id bigint, text string")
    sets = {d: runs_of(t, r"[0-9A-Za-z\x80-\U0010FFFF]+", lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t))[0] for d, t in texts.items()}
    sharing, parent = {}, {d: d for d in texts}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d
    for d, runs in sets.items():
        for r in runs:
            sharing.setdefault(r, []).append(d)
    pairs = {p for ds in sharing.values() for p in combinations(sorted(ds), 2)}
    for a, b in pairs:
        if alike(sets[a], sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    rows = near_duplicate_classes(documents, splits=splits).collect()
    got = {r.doc_id: r.class_id for r in rows}
    want = {d: root(d) for d in texts}
    assert len(got) == len(want)
    wrong = [d for d in want if got[d] != want[d]]
    assert len(wrong) <= 0.01 * sum(want[d] != d for d in want) + 1
    assert all(alike(sets[d], sets[got[d]]) or root(d) == root(got[d]) for d in got)  # nothing is linked that isn't alike
    copies, similar = Counter(frozenset(s) for s in sets.values() if s), {}
    for a, b in pairs:
        if sets[a] != sets[b] and alike(sets[a], sets[b]):
            similar.setdefault(a, set()).add(frozenset(sets[b]))
            similar.setdefault(b, set()).add(frozenset(sets[a]))
    links = {d: max(0, copies[frozenset(s)] - 1) + len(similar.get(d, ())) for d, s in sets.items()}
    assert sum(r.n_links != links[r.doc_id] for r in rows) <= 0.01 * sum(n > 0 for n in links.values()) + 1
    assert all(r.n_links <= links[r.doc_id] for r in rows)


def test_nodes_are_split_more_often_in_a_larger_corpus():
    assert [splits_needed(n) for n in (0, 10 ** 6, 10 ** 7, 10 ** 9)] == [3, 3, 4, 6]
    for splits in (3, 6):  # two texts at the threshold go the same way by one drawn function on average
        apart, chance = np.random.default_rng(1), 0
        for _ in range(20_000):
            together = runs_needed(splits, 0.99)
            for _ in range(splits):
                together = apart.poisson(together)
            chance += together > 0
        assert chance / 20_000 > 0.985


def test_copies_in_one_large_group(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words + [f"n{i}"]), "s") for i in range(300)] + [(1000, None, "s"), (1001, "", "s"), (1002, "", "s"), (1003, "a b", "s")]
    got = {r.doc_id: r for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string, set string")).collect()}
    assert {(got[i].class_id, got[i].n_links) for i in range(300)} == {(0, 299)}
    assert all(got[i].class_id == i and got[i].n_links == 0 for i in range(1000, 1004))
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id int, text string")).count() == 0

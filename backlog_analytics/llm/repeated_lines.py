"""Remove lines that repeat an earlier line exactly or nearly, with an exact set-similarity join in DataFrame operations.

A line becomes the set of its five-word runs. Runs are ordered from rare to common, and two sets as similar as the
threshold always share a run in the first part of that order, their prefix. So only lines that share a prefix run are
compared, if their sizes and the run's places still allow the threshold. The Jaccard similarity of the full sets
decides. Of two similar lines the later one goes, by document key and then line number.

Within the lines of one run, all are first compared with the earliest. Those that match it are gone; only the others
are compared with the rest. Exact copies count as one line from the start.

Every line with a letter or digit takes part; blank lines and rules stay. Lines of one to five words are one run, so they
match exact copies only, as do whole paragraphs in scripts without spaces. Marks belong to the letter before them, since
they can tell words apart.

Words and whole lines are compared by 64-bit hashes. Runs have 32 bits, as they take the most room; a line always has two
or more of them where they decide.

Null and empty texts come back as they are, as do documents without a key. Documents with equal keys share their line
numbers. Other columns stay, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_analytics.operators.joins import broadcast_if_small, mark_likely, with_keys
from backlog_analytics.session import checkpoint_root, run_folder

#: A letter or digit with all letters, digits and marks that follow it.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"
RUN_WORDS = 5
LEAST_WORDS = 1
THRESHOLD = 0.8
#: Runs are counted in so many groups, whatever the size of the corpus.
COUNT_GROUPS = 1 << 16
#: A run over so many doublings more common than the average is dealt out over ``SPREAD`` partitions.
HOT_DOUBLINGS = 4
SPREAD = 64
#: Lists of lines to remove are broadcast up to so many documents.
BROADCAST_DOCUMENTS = 300_000


def line_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line as doc, line (from 0), words (their number), runs (their hashes) and name.

    Lines of one name have the same runs. It is a hash of all words or, in lines with a single run, of that run's.
    """
    spoken = (documents.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "value"))
                       .select("doc", "line", F.regexp_extract_all(F.lower("value"), F.lit(WORD), F.lit(0)).alias("spoken")))
    # Spark interprets functions over arrays, so a run is put together from pairs: its first two words, the next two, the last two.
    pairs = spoken.withColumn("pairs", F.zip_with("spoken", F.slice("spoken", F.lit(2), F.greatest(F.size("spoken"), F.lit(1))),
                                                  lambda a, b: F.xxhash64(a, b)))
    starts = F.slice("pairs", F.lit(1), F.greatest(F.size("spoken") - (RUN_WORDS - 1), F.lit(1)))
    runs = pairs.withColumn("runs", F.array_distinct(F.transform(
        starts, lambda pair, i: F.hash(pair, F.get("pairs", i + 2), F.get("pairs", i + (RUN_WORDS - 2))))))
    named = F.when(F.size("runs") == 1, F.slice("spoken", 1, RUN_WORDS)).otherwise(F.col("spoken"))
    return runs.select("doc", "line", F.size("spoken").alias("words"), F.xxhash64(named).alias("name"), "runs")


def _rarity(lines: DataFrame) -> tuple[Column, int]:
    """How many times each group of runs doubles beyond the average, as one array, and the number of runs."""
    counts = dict(lines.select(F.explode("runs").alias("run")).groupBy(F.col("run").bitwiseAND(COUNT_GROUPS - 1).alias("group"))
                       .count().collect())  # at most COUNT_GROUPS small rows
    doublings = [counts.get(g, 0).bit_length() for g in range(COUNT_GROUPS)]
    average = round(sum(doublings) / COUNT_GROUPS)
    # Spark's driver keeps the text of every plan, with this array in it, so its numbers are short.
    return F.split(F.lit(",".join(str(max(0, d - average)) for d in doublings)), ",").cast("array<bigint>"), sum(counts.values())


def _shared(a: str, b: str, threshold: float) -> Column:
    """Runs that two sets of these sizes must have in common."""
    return F.ceil((F.col(a) + F.col(b)) * (threshold / (1 + threshold)) - 1e-9)


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Length and positional filters for two rows of one run, with ``size`` and ``at`` (the run's place in the order)."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.at"), F.col(f"{b}.size") - F.col(f"{b}.at"))
    return ((F.least(f"{a}.size", f"{b}.size") >= threshold * F.greatest(f"{a}.size", f"{b}.size") - 1e-9)
            # Runs before the first one in common aren't shared, so those left must suffice.
            & (left >= _shared(f"{a}.size", f"{b}.size", threshold)))


def _runs_of(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``at`` and ``runs`` of every line in ``pairs`` (``a``, ``b``), with repeats if documents have equal keys."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct().select("at.doc", "at.line")
    return with_keys(lines.select("doc", "line", "runs"), needed, ["doc", "line"]).select(F.struct("doc", "line").alias("at"), "runs")


def _sketch(runs: Column) -> Column:
    """The number of runs and 64 bits, of which every run sets one. Each bit that differs stands for a run that differs."""
    bits = F.aggregate(runs, F.lit(0).cast("bigint"), lambda found, run: found.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), run.bitwiseAND(63))))
    return F.struct(F.size(runs).alias("size"), bits.alias("bits"))


def _matching(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """The later lines (``doc``, ``line``) of those ``pairs`` (``a`` before ``b``) that are similar."""
    pairs = pairs.distinct().checkpoint()
    # Sketches rule out most pairs, so that few runs are shuffled.
    sketches = broadcast_if_small(_runs_of(pairs, lines).select("at", _sketch(F.col("runs")).alias("sketch")).distinct().checkpoint())
    likely = (pairs.join(sketches.select(F.col("at").alias("a"), F.col("sketch").alias("left")), "a")
                   .join(sketches.select(F.col("at").alias("b"), F.col("sketch").alias("right")), "b")
                   .where(F.bit_count(F.col("left.bits").bitwiseXOR(F.col("right.bits")))
                          <= F.col("left.size") + F.col("right.size") - 2 * _shared("left.size", "right.size", threshold))
                   .select("a", "b").checkpoint())
    runs = _runs_of(likely, lines).groupBy("at").agg(F.min("runs").alias("runs"))
    both = (likely.join(runs.select(F.col("at").alias("a"), F.col("runs").alias("left")), "a")
                  .join(runs.select(F.col("at").alias("b"), F.col("runs").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    return (both.where(shared >= threshold * (F.size("left") + F.size("right") - shared) - 1e-9)
                .select("b.doc", "b.line").distinct().checkpoint())


def repeated_lines(documents: DataFrame, threshold: float = THRESHOLD, least_words: int = LEAST_WORDS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``lines``, the numbers of the lines to remove, for every document that has some."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    folder = run_folder(spark, "line-runs")
    line_runs(documents.where(F.col(key).isNotNull()), key, text).write.parquet(folder)
    lines = spark.read.parquet(folder).where(F.col("words") >= least_words)

    doublings, n_runs = _rarity(lines)
    by_rarity = F.sort_array(F.transform("runs", lambda r: F.shiftleft(F.get(doublings, r.bitwiseAND(COUNT_GROUPS - 1)), 32) + r))
    prefix = F.slice(by_rarity, F.lit(1), F.size("runs") - F.ceil(F.size("runs") * threshold - 1e-9).cast("int") + 1)
    # Most lines have no copy, so only the others are shuffled to find the first of each name.
    copied = lines.groupBy("name").count().where("count > 1").select("name").checkpoint()
    marked = mark_likely(lines.select("name", "doc", "line", "runs"), copied, ["name"], "copied", copied.count())
    # Lines with one run only match those of the same name, so they need no prefix.
    it = F.struct("doc", "line", F.size("runs").alias("size"), F.when(F.size("runs") > 1, prefix).alias("prefix"))
    folder = run_folder(spark, "first-lines")
    (marked.where("copied").groupBy("name").agg(F.min(it).alias("it")).select("it.*")
           .unionByName(marked.where("not copied").select(it.alias("it")).select("it.*")).write.parquet(folder))
    first = spark.read.parquet(folder)
    hot = F.shiftright(F.col("run") + (1 << 31), 32) > HOT_DOUBLINGS
    # Most runs stand in one line only. They are told by their hashes alone, so that those lines' rows need not be shuffled.
    repeated = first.select(F.explode("prefix").alias("run")).groupBy("run").count().where("count > 1").select("run")
    rows = (mark_likely(first.select("doc", "line", "size", F.posexplode("prefix").alias("at", "run")), repeated, ["run"], "likely",
                        int(n_runs * (1 - threshold)) // 8).where("likely")
                 .select("run", F.when(hot, F.pmod(F.hash("doc", "line"), F.lit(SPREAD))).otherwise(0).alias("part"),
                         F.struct("doc", "line", "size", "at").alias("it"))
                 .where("run is not null and part is not null").repartition("run", "part"))  # one exchange for both uses below
    # A run is shared if the hashes of its rows differ.
    hashes = (rows.groupBy("run", "part").agg(F.min(F.xxhash64("it")).alias("low"), F.max(F.xxhash64("it")).alias("high"))
                  .where((F.col("low") < F.col("high")) | hot)
                  .groupBy("run").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_set("part").alias("parts"))
                  .where("low < high").select("run", F.explode("parts").alias("part")))
    shared = rows.join(hashes, ["run", "part"]).select("run", "it").checkpoint()

    place = lambda it: F.struct(F.col(f"{it}.doc").alias("doc"), F.col(f"{it}.line").alias("line"))
    later = (shared.join(shared.groupBy("run").agg(F.min("it").alias("first")), "run")
                   .where(place("it") > place("first")).checkpoint())
    gone = _matching(later.where(_may_match("first", "it", threshold)).select(place("first").alias("a"), place("it").alias("b")),
                     lines, threshold)
    left = later.join(gone.select(F.struct("doc", "line").alias("gone")), place("it") == F.col("gone"), "left_anti")
    others = (left.select("run", F.col("it").alias("b")).join(later.select("run", F.col("it").alias("a")), "run")
                  .where((place("a") < place("b")) & _may_match("a", "b", threshold)).select(place("a").alias("a"), place("b").alias("b")))
    gone = gone.unionByName(_matching(others, lines, threshold))

    kept = first.select("doc", "line").join(broadcast_if_small(gone), ["doc", "line"], "left_anti")
    return (lines.select("doc", "line", F.lit(None).cast("int").alias("kept"))
                 .unionByName(kept.select("doc", "line", F.col("line").alias("kept")))
                 .groupBy("doc").agg(F.array_except(F.collect_set("line"), F.collect_set("kept")).alias("lines"))
                 .where(F.size("lines") > 0).select(F.col("doc").alias(key), F.sort_array("lines").alias("lines")))


def without_lines(documents: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text",
                  removed: str | None = None) -> DataFrame:
    """The documents without those lines; all columns stay. ``removed`` names a column for the numbers of the lines."""
    free = "_" * (1 + max(map(len, documents.columns)))  # longer than any name in use
    owner, lines, parts = free + "key", free + "lines", free + "parts"
    found = repeated.select(F.col(key).alias(owner), F.col("lines").alias(lines)).checkpoint()
    n = found.count()
    if n <= BROADCAST_DOCUMENTS:
        rows = documents.join(F.broadcast(found), F.col(key) == F.col(owner), "left")
    else:  # only texts that lose lines are shuffled
        marked = mark_likely(documents, found.select(F.col(owner).alias(key)), [key], free + "likely", n)
        rows = (marked.where(F.col(free + "likely")).join(found, F.col(key) == F.col(owner), "left").select(*documents.columns, lines)
                      .unionByName(marked.where(~F.col(free + "likely"))
                                         .select(*documents.columns, F.lit(None).cast("array<int>").alias(lines))))
    rows = (rows.withColumn(parts, F.when(F.col(lines).isNotNull(), F.split(text, "\n"))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(lines))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    more = [F.coalesce(lines, F.array().cast("array<int>")).alias(removed)] if removed else []
    return (rows.withColumn(text, F.when(F.col(lines).isNull(), F.col(text)).otherwise(shorter))
                .select(*documents.columns, *more))

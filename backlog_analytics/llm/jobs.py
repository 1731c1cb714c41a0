"""Whole-table jobs ``job(spark, data_dir)`` over the text tables, one for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_analytics.llm import credentials, personal_data as personal
from backlog_analytics.llm.contamination import find_test_passages
from backlog_analytics.llm.fill_in_middle import fill_in_middle, restored_text
from backlog_analytics.llm.near_duplicates import near_duplicate_classes
from backlog_analytics.llm.packing import pack_pieces, token_pieces
from backlog_analytics.llm.quality import fit_quality, score_quality
from backlog_analytics.llm.repeated_lines import repeated_lines, without_lines
from backlog_analytics.llm.token_files import read_token_files, write_token_files
from backlog_analytics.llm.tokens import default_vocabulary
from backlog_analytics.llm.toxicity import fit_toxicity, score_toxicity
from backlog_analytics.llm.vector_search import top_k_inner_product, whole_vectors
from backlog_analytics.session import run_folder
from backlog_analytics.sources.tables import read_table

#: From this score on a text counts as good.
GOOD_QUALITY = 0.3
#: A document is contaminated if at least one in so many of its words lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20
#: One in so many labelled documents is kept out of training.
HELD_OUT_ONE_IN = 5


def _held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the documents that models may learn from."""
    return read_table(spark, data_dir, "labels").where(~_held_out())


def placed_pieces(documents: DataFrame) -> DataFrame:
    """Where each piece of each of ``documents`` goes in training sequences, with a checksum of its ids."""
    pieces = token_pieces(documents, default_vocabulary())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return placed_pieces(read_table(spark, data_dir, "documents"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """The rule for documents that hold too much benchmark text."""
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, from which items, and whether that is too much."""
    found = find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier line, and the numbers of the lines that went."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_lines(documents, repeated_lines(documents), removed="removed_lines")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected toxicity grade of each document, learnt from those labelled toxic or not."""
    documents = read_table(spark, data_dir, "documents")
    grades = training_labels(spark, data_dir).select("doc_id", F.col("toxic").alias("grade"))
    return score_toxicity(documents, fit_toxicity(documents, grades))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, the 20 others with the highest inner product."""
    return top_k_inner_product(whole_vectors(read_table(spark, data_dir, "embeddings")), F.col("id") % 20 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, with the documents kept out of training marked."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, training_labels(spark, data_dir))
    return (score_quality(documents.select("doc_id", "text"), model)
            .select("doc_id", _held_out().alias("held_out"), "score",
                    (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document is in."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and show each document's place and checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, default_vocabulary())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _counted_spans(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """How many base spans of each kind documents hold, their checksum, and a list of all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return (found.withColumn("base", F.filter("spans", lambda s: s.base))
                 .select("doc_id", *map(count, kinds), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                         listed(F.col("spans")).alias("spans")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it is."""
    return _counted_spans(personal.find_personal_data(read_table(spark, data_dir, "documents")), personal.KINDS)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and where they are."""
    return _counted_spans(credentials.find_credentials(read_table(spark, data_dir, "documents")), credentials.KINDS)


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of each document, as checksums of the example and of the text restored from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Corpus jobs over a folder of tables (documents, labels, benchmark, pages, embeddings).

Each job applies one operator to its whole table and returns a row per document, page, vector
or piece.  Where a job learns from labels, one fold of the documents (by a hash of their id) is
left out of training, so that ``held_out`` rows measure accuracy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.clustering import cluster_vectors
from lakeforge.llm.common import fold
from lakeforge.llm.decontaminate import find_contamination
from lakeforge.llm.embeddup import link_embeddings
from lakeforge.llm.langid import identify_language
from lakeforge.llm.linedup import drop_repeated_lines
from lakeforge.llm.neardup import near_duplicates
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.pii import pseudonymise
from lakeforge.llm.quality import score_quality
from lakeforge.llm.repeats import remove_repeats
from lakeforge.llm.toxicity import score_toxicity
from lakeforge.llm.urlfilter import filter_urls
from lakeforge.sources.tables import read_table

#: Hosts and path prefixes that are accepted or rejected outright.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of all embeddings with a cosine of at least 0.9."""
    return link_embeddings(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, with the nearest labelled examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), trainable=fold("doc_id", 4) != 2)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), trainable=fold("doc_id", 5) != 0)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms.  The setting
    ``spark.lakeforge.pseudonym.secret`` links them across runs."""
    return pseudonymise(read_table(spark, data_dir, "documents"), spark.conf.get("spark.lakeforge.pseudonym.secret", None))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every page's URL."""
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "ratio")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), 4, 85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         F.col("sequence_id").cast("long").alias("sequence_id"), F.col("offset").cast("long").alias("offset"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify_language(docs, fold("doc_id", 3) != 1).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat in the corpus."""
    left = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that a document with a smaller id holds."""
    left = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among eight, with the spread of the clusters."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))

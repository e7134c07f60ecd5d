"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir) and returns a table
that is written and read again as the next step's documents; all but the last keep the columns
of ``documents``.  ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import delete_tables, fold, recorded_tables, stored
from lakeforge.llm.decontaminate import find_contamination
from lakeforge.llm.langid import UNDETERMINED, identify_language
from lakeforge.llm.neardup import near_duplicates
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.pii import pseudonymise
from lakeforge.llm.queries import tokenizer_file
from lakeforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters; fill in missing ``lang``.

    Short and mixed texts stay, however unsure their likeliest language is.
    """
    found = identify_language(docs, fold("doc_id", 3) != 1)
    known = found.where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    hidden = pseudonymise(docs, spark.conf.get("spark.lakeforge.pseudonym.secret", None))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece of every document and its place in a training sequence."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; returns the packed pieces.

    What a stage wrote on its way goes when its result stands, and that when the next one does.
    """
    docs, last = read_table(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        with recorded_tables() as made:
            docs = stored(stage(spark, docs, data_dir), f"pipeline/{name}")
        delete_tables(spark, last + made[:-1])
        last = made[-1:]
    return docs

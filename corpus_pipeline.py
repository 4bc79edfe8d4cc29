"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the input columns, including extra columns of any name. Every stage
processes texts of any length without truncation and accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise.llm.mixing import repetition_rates, replicate
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.packing import pack_pieces
from tillwise.llm.pii import redact_personal_data
from tillwise.llm.quality import fit_quality_model
from tillwise.llm.queries import read_table, tokenize_documents
from tillwise.llm.staging import stage_and_release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality rules or the tree model fitted to ``labels``.

    Null and empty texts are dropped. Long texts are evaluated in full, duplicate rows get the same
    result, and extra columns of any name pass through unchanged.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Documents match at 80% Jaccard similarity or more on five-word shingles. Null and empty texts
    never match and are kept. Long texts are shingled in full, duplicate rows collapse to one, and
    extra columns of any name pass through unchanged.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are left as is, long texts are
    scanned in full, and extra columns of any name pass through unchanged.
    """
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size.

    Copies keep the original id. Null and empty texts are sampled like any other, unless their
    entire source has no text. Long texts are copied in full, duplicate rows get the same number of
    copies, and extra columns of any name pass through unchanged.
    """
    return replicate(docs, repetition_rates(docs), numbered=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including each copy, and pack the ids into 2,048-token sequences.

    Sequences are numbered in shuffled order. A null or empty text becomes a single end-of-text
    token, long texts are split into pieces, and extra columns of any name are ignored.
    """
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing each stage's output in the shared directory.

    Once an output is written, the previous output and all intermediate tables are released.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, transform) = stages
        return stage_and_release(
            spark, lambda: transform(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)

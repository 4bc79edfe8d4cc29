"""Queries that run each operator on a directory of Parquet tables and return a compact report.

The reports replace large outputs (token ids, windows, remaining bytes) with counts and digests,
which are enough to audit a run or compare two runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
)

from tillwise.llm.byte_tokenizers import load_byte_level, load_sentencepiece
from tillwise.llm.chat import format_conversations, parse_windows
from tillwise.llm.html_extraction import extract_main_text, infer_wrappers
from tillwise.llm.language import fit_language_model
from tillwise.llm.minhash import MinHashSettings
from tillwise.llm.mixing import repetition_rates, replicate
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.neighbours import build_index, search_index
from tillwise.llm.ngram_model import NgramModel
from tillwise.llm.packing import pack_pieces
from tillwise.llm.pii import find_personal_data
from tillwise.llm.pii_labelers import CHECKED_KINDS
from tillwise.llm.quality import fit_quality_model
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.staging import stage
from tillwise.llm.token_alignment import align_tokens
from tillwise.llm.token_links import count_links, summarise_links
from tillwise.llm.tokens import tokenize_into_pieces
from tillwise.llm.vector_codes import fit_codebooks
from tillwise.llm.word_lanes import encode_corpus
from tillwise.sources.files import child_path
from tillwise.workspace import prepare_lookup_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(child_path(data_dir, f"{name}.parquet"))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of up to 2,048 token ids using the word tokenizer.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    path = _resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(documents, path, by_word=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of three-word shingles."""
    settings = MinHashSettings(shingle_words=3, min_percent=85)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), settings)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and targets.

    SHA-256 cannot be partially aggregated, so unlike formatting this holds each conversation in one
    row. A section's windows are already co-located, so only multi-section conversations shuffle.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    window = struct(
        "section",
        "part",
        array_join(transform("turns", format_turn), "").alias("turns"),
        array_join("targets", "").alias("targets"),
    )
    agg_exprs = (
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        sort_array(collect_list(window)).alias("windows"),
    )
    windows = parse_windows(format_conversations(turns))
    single_section = windows.filter("n_sections = 1").groupBy(
        "conv_id", "n_sections", "section"
    )
    multi_section = windows.filter("n_sections > 1").groupBy("conv_id").agg(*agg_exprs)
    conversations = (
        single_section.agg(*agg_exprs)
        .select(*multi_section.columns)
        .union(multi_section)
    )
    targets = array_join("windows.targets", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("windows.turns", ""), 256).alias("turns_sha256"),
        length(targets).cast("long").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
        size("windows").alias("n_windows"),
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the labels and return each document's statistics and prediction."""
    documents = read_table(spark, data_dir, "documents")
    return fit_quality_model(documents, read_table(spark, data_dir, "labels")).judge(
        documents
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in CHECKED_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = fit_language_model(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise what remains of each document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return replicate(documents, repetition_rates(documents))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code.

    Each row also has its quantization error, its label's total error and the codebooks' digest. An
    error or total that overflows 64 bits is null.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    codes = stage(
        codebooks.encode(embeddings).select("vec_id", "label", "code", "error"), "codes"
    )
    by_label = codes.groupBy(col("label").alias("own_label"))
    total_error = when(count("error") == count("code"), try_sum("error"))
    label_errors = prepare_lookup_table(by_label.agg(total_error.alias("label_error")))
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel()))
    return codes.join(label_errors, col("label").eqNullSafe(col("own_label"))).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and summarise link frequencies."""
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"),
        load_byte_level(_resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)),
        load_sentencepiece(_resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)),
    )
    return summarise_links(aligned, count_links(aligned))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a trigram model.

    The tenth of the documents marked ``held_out`` is excluded from training.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    train_corpus, test_corpus = (
        encode_corpus(documents.filter(split)) for split in (~held_out, held_out)
    )
    model = NgramModel.fit(train_corpus)
    return model.score(train_corpus.union(test_corpus)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)

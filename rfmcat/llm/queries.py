"""The corpus operators applied to the tables of one folder.

Every query takes the session and the folder that holds ``documents.parquet``
and, where named, ``benchmark.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rfmcat.llm.chat import format_conversations
from rfmcat.llm.decontamination import contaminated_documents
from rfmcat.llm.exact_dedup import exact_duplicates
from rfmcat.llm.jaccard_join import ngram_components
from rfmcat.llm.language_id import LanguageModel, fit_languages, identify_languages
from rfmcat.llm.paragraph_dedup import repeated_paragraphs, repeated_runs
from rfmcat.llm.pieces import PieceTransducer, encode_texts
from rfmcat.llm.sharding import shuffle_into_shards
from rfmcat.llm.simhash import simhash_components
from rfmcat.llm.source_divergence import source_divergence


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_file() -> str:
    """The public piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_model() -> PieceTransducer:
    return PieceTransducer.load(piece_file())


def _fold(parts: int):
    """Fold of a document: crc32 of its id written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model(documents: DataFrame) -> LanguageModel:
    return fit_languages(documents, sorted(piece_model().ids))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets overlap by 90 %."""
    return ngram_components(read(spark, folder, "documents"), width=3, percent=90, rows=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of 50 words or more that repeat an earlier one, nearly or exactly,
    and repeated passages anywhere in the texts, which have words instead of a paragraph."""
    documents = read(spark, folder, "documents")
    runs = repeated_runs(documents).withColumn("n_shingles", (F.col("n_words") - 4).cast("long"))
    return repeated_paragraphs(documents).unionByName(runs, allowMissingColumns=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    documents = read(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = language_model(documents.where(~held_out))
    predicted = identify_languages(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, decoded again to prove them."""
    return encode_texts(read(spark, folder, "documents"), piece_model())


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, white space aside."""
    return exact_duplicates(read(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt at random into 24 shards whose row counts are at most one apart."""
    text = F.col("text")
    placed = shuffle_into_shards(read(spark, folder, "documents").select("doc_id", "text"), 24)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every conversation that is not the beginning of another."""
    return format_conversations(read(spark, folder, "conversations"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash_components(read(spark, folder, "documents"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every source, how far the others of its language are and which terms set it apart."""
    return source_divergence(read(spark, folder, "documents"))

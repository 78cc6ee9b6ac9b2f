"""From raw documents to piece ids: five stages, each written before the next starts.

Every stage takes (spark, docs, folder of the input tables) and returns a table;
all but the last return the columns of ``documents`` and, from the first stage on,
``_row``: a key of each row's own, by which rows are kept or dropped.  Ids may be
NULL or repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmcat.llm.decontamination import contaminated_documents
from rfmcat.llm.exact_dedup import exact_duplicates
from rfmcat.llm.jaccard_join import ngram_components
from rfmcat.llm.language_id import UNDETERMINED, identify_languages
from rfmcat.llm.pieces import encode_texts
from rfmcat.llm.queries import language_model, piece_model, read
from rfmcat.runtime import materialize


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row keys are the ``doc_id`` of ``kept``."""
    return docs.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Number the rows in the order of their ids, so that of copies the smallest id stays."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return materialize(ordered.withColumn("_row", F.monotonically_increasing_id()))


def with_language(spark: SparkSession, docs: DataFrame, folder: str, languages: Sequence[str] = ()) -> DataFrame:
    """Keep documents in a known language (one of ``languages``, if any are named),
    and write the language found into ``lang``.

    Documents without a letter go, and so do those for which no language is likelier
    than all others together.  Without any labelled row no language is known; then
    all documents with a letter stay as they are.
    """
    docs, model = _keyed(docs), language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, "_row").where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0.5))
    if languages:
        found = found.where(F.col("lang_pred").isin(list(languages)))
    named = docs.join(found.withColumnRenamed("doc_id", "_found"), F.col("_row") == F.col("_found"))
    return named.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the fullest of the documents that are equal but for white space; NULL texts
    equal empty ones."""
    return _keep(docs, exact_duplicates(docs, "_row").where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each component of near copies; texts without words all stay."""
    return _keep(docs, ngram_components(docs, "_row").where("doc_id = component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; an empty benchmark drops none."""
    leaks = contaminated_documents(docs, read(spark, folder, "benchmark"), "_row")
    return docs.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of the documents that are left, one row each; NULL texts have none."""
    return encode_texts(docs, piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

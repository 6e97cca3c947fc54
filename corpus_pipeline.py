"""From raw documents to token ids: the stages that a training corpus passes.

``STAGES`` lists them in order. Each takes the session, the documents that the stage before
kept, and the folder of the tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardstat.llm import contamination, language, lines, queries, similarity, tokens
from wardstat.llm.storage import stored
from wardstat.session import share_package

#: Languages that stay.
LANGUAGES = ("de", "en", "es", "fr")


#: Equal words with a benchmark item that a document needs before it is dropped. Short items, such as "Yes", occur anywhere.
LEAKED_WORDS = 8


def _like(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``documents``, in their order and types."""
    return changed.select(*(F.col(f"`{f.name}`").cast(f.dataType) for f in documents.schema.fields))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and set ``lang`` to the predicted one.

    An unsure prediction is no reason to drop a text: short ones have low scores. Only texts
    without letters and those in another language go.
    """
    model = language.train_language_model(docs.where(~queries.held_out()))
    found = language.predict_language(docs, model).where(F.col("lang_pred").isin(*LANGUAGES))
    return _like(docs, found.withColumn("lang", F.col("lang_pred")))


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; documents without a word left go."""
    cleaned = lines.drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return _like(docs, cleaned.withColumn("n_chars", F.length("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    others = similarity.near_groups(docs).where("component_id <> doc_id").select("doc_id")
    return _like(docs, docs.join(others.distinct(), "doc_id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item with at least LEAKED_WORDS equal words."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = contamination.find_contamination(docs, benchmark).where(F.col("n_matched") >= LEAKED_WORDS).select("doc_id").distinct()
    return _like(docs, docs.join(leaks, "doc_id", "left_anti"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return tokens.encode_documents(docs, tokens.load_vocabulary(tokens.vocabulary_path()))


STAGES = [
    ("language", identify_language),
    ("lines", drop_known_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass the documents table through all stages; each stage's result is written and read again."""
    share_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Jobs over the text tables: ``documents``, ``pages``, ``benchmark`` and ``conversations``.

Each function takes the session and the folder that holds the tables as Parquet, applies
one operator with production parameters to the whole table, and returns one digest row
per input row unless its docstring says otherwise.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm import contamination, extraction, fingerprints, language, lines, manifest, passages, phrases, similarity, token_files, tokens, urls
from wardstat.session import share_package

#: URL rules of the crawl, as host and path.
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled: the longest fitting rule decides, else the trained filter."""
    model = urls.train_url_model(urls.shipped_labels(spark))
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, model, ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page, without menus, adverts, comments and the like."""
    model = extraction.train_page_model(extraction.shipped_training_pages())
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.extract_pages(pages, model).withColumn("n_chars", F.length("text").cast("bigint"))


def held_out() -> Column:
    """Documents that language models don't learn from: a quarter, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, with a quarter of the labels held out to measure accuracy."""
    documents = _table(spark, folder, "documents")
    model = language.train_language_model(documents.where(~held_out()))
    predicted = language.predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id already has."""
    cleaned = lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the encoded documents and of what their ids decode to."""
    ranks = tokens.load_vocabulary(vocabulary or tokens.vocabulary_path())
    decoded = tokens.decode_documents(tokens.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each named by its smallest doc_id."""
    return similarity.near_groups(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 words and more that a document with a smaller id already has."""
    kept = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version that ends like the next document begins.

    The estimates show how well fingerprints tell an edited copy from another text.
    """
    marked = fingerprints.fingerprint_documents(_table(spark, folder, "documents"))
    pairs = fingerprints.with_next(marked, ["text", "fingerprint"])
    length = F.length("text")
    moved = F.floor(length / 4).cast("int")
    edited = F.concat(F.left("text", length - moved), F.left("next_text", moved))
    pairs = pairs.select("doc_id", length.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    marked = pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    near = lambda other: fingerprints.likeness(F.col("fingerprint"), F.col(other))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item; one row for each such pair."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in the hash tree of its source, and a test that finds changed texts.

    In a fifth of the documents, by the CRC-32 of their id, the text is folded to lower case
    before the root is computed anew from its leaf and the siblings of the original tree.
    """
    documents = _table(spark, folder, "documents")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select(
        "doc_id", "source", manifest.leaf_hash(*columns, F.col("text")).alias("leaf"),
        F.when(changed, manifest.leaf_hash(*columns, lower)).alias("changed"))
    proofs = manifest.build_manifest(leaves, "source", "doc_id", ["changed"]).proofs()
    folded = manifest.fold(F.coalesce("item.changed", "leaf"), F.col("path"))
    found = proofs.select("item.doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_archive(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token ids, read the files back, and return where each document lies.

    ``tokenizer`` is a definition file of the tokenizers library, by default the byte-level one in the
    folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        files = token_files.write_token_files(_table(spark, folder, "documents"), file.read())
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of two to five words in each language of the documents."""
    return phrases.collocations(_table(spark, folder, "documents"))

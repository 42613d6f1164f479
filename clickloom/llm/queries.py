"""Each operator applied to the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.fingerprints import document_fingerprints, likeness, min_hashes, packed, with_next
from clickloom.llm.languages import identify, train
from clickloom.llm.licenses import find_licenses
from clickloom.llm.mixing import mixture
from clickloom.llm.near_duplicates import similar_documents
from clickloom.llm.packing import pack_documents
from clickloom.llm.pages import page_texts
from clickloom.llm.quality import quality_verdicts
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.secrets import find_secrets
from clickloom.llm.sharding import shard_documents
from clickloom.sources.tables import read_table


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 24 of nearly equal bytes, and its slot there."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the tokenizer lies in TOKENIZER_DIR."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, by limits of its language and source."""
    verdicts = quality_verdicts(read_table(spark, tables_dir, "documents"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_table(spark, tables_dir, "pages"))


def fingerprints_of_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they and the next document look.

    In the edited copy the second half is replaced by the beginning of the next document."""
    documents = with_next(
        document_fingerprints(read_table(spark, tables_dir, "documents")).drop("fingerprint"), "doc_id", ["text", "hashes"]
    )
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.expr("left(text, n_chars - n_chars div 2)"), F.left(F.col("next.text"), half))
    return (
        documents.withColumn("n_chars", F.char_length("text"))
        .withColumn("edited", edited)
        .withColumn("edited_hashes", min_hashes(F.col("edited")))
        .select(
            "doc_id",
            F.col("n_chars").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            packed(F.col("hashes")).alias("fingerprint"),
            packed(F.col("edited_hashes")).alias("edited_fingerprint"),
            likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
            likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"),
        )
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = train(documents.where(~held_out).select("text", "lang"))
    return identify(documents.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, for five-word runs and a likeness of 0.8 or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in the documents: where it stands and its checksum, never the secret itself."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def documents_mixed_to_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of every document for flatter shares of sources, languages and topics."""
    return mixture(read_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that also occur elsewhere."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, and how far they reach."""
    return find_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "reach"
    )

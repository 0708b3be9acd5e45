"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm import settings
from hearthcast.llm.bpe import pack_ids
from hearthcast.llm.columns import or_empty
from hearthcast.llm.embeddings import group_similar_embeddings
from hearthcast.llm.jaccard.join import near_duplicate_groups
from hearthcast.llm.language.identification import fit_identifier
from hearthcast.llm.mixing import plan_mix
from hearthcast.llm.pii import pseudonymize
from hearthcast.llm.quality import rate_quality
from hearthcast.llm.repeats import remove_repeats
from hearthcast.llm.sharding import shuffle_into_shards
from hearthcast.llm.tables import read_documents, read_embeddings, read_pages
from hearthcast.llm.web.extraction import fit_extractor
from hearthcast.llm.web.layouts import generate_synthetic_pages


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines and passages seen earlier in the corpus, returning the remaining text and removed spans."""
    return remove_repeats(read_documents(spark, data_dir), settings.REPEAT_SEGMENTER)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer = settings.tokenizer(tokenizer_dir)
    encoded_df = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate such as menus, ads and comments."""
    text = fit_extractor(generate_synthetic_pages(spark)).main_text("html")
    extracted_df = read_pages(spark, data_dir).select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document and report the types replaced."""
    return pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"),
        settings.pseudonym_secret(spark),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not ``held_out``."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 3 <=> 1 AS held_out"
    )
    identifier = fit_identifier(docs.filter("NOT held_out"))
    return identifier.with_verdicts(docs).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.rejected",
        "verdict.bits",
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with each document's position in a uniform random shuffle, its size and its checksum.

    ``law`` is set to ``rows`` because shards are balanced by row count. Changing the shard count requires a
    full reshuffle, so ``grown_shard`` is null. Null text is treated as empty, and ``size`` includes a separator.
    """
    text = or_empty("text")
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = shuffle_into_shards(manifest_df, settings.N_SHARDS, key=["doc_id"])
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, using cosine similarity >= 0.9."""
    return group_similar_embeddings(read_embeddings(spark, data_dir))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, its quality probability and whether it passes the filter."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_documents(spark, data_dir)
    return plan_mix(
        docs, settings.source_weight(), settings.MIX_VOLUME, settings.MIX_MAX_COPIES
    )

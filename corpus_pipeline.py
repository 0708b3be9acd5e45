"""Convert raw documents to training tokens: filter, deduplicate, pseudonymize, mix and encode.

Each stage reads the previous stage's output from a Parquet table. All stages except the last preserve
their input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --conf spark.hearthcast.pseudonymSecret=<secret> \
        corpus_pipeline.py <data folder> <output folder>
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm import settings
from hearthcast.llm.jaccard.join import drop_near_duplicates
from hearthcast.llm.mixing import apply_mix, plan_mix
from hearthcast.llm.pii import pseudonymize_text
from hearthcast.llm.quality import filter_by_quality
from hearthcast.llm.tables import read_documents
from hearthcast.sessions import create_spark_session
from hearthcast.sources.folders import resolve_output_folder
from hearthcast.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including all rows with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or a null ID are not clustered."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in every row. Preserves nulls and text length, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text"), settings.pseudonym_secret(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Rows with no words are dropped."""
    return apply_mix(
        docs,
        plan_mix(
            docs, settings.source_weight(), settings.MIX_VOLUME, settings.MIX_MAX_COPIES
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and flag whether they decode to the original text. Null text has no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        settings.tokenizer().encode_checked("text").alias("encoded"),
    )
    token_exprs = (
        "encoded.ids AS token_ids",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.round_trips",
    )
    return encoded_df.selectExpr("doc_id", "lang", "source", *token_exprs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii", pseudonymize),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each result to a table named after its stage."""
    output_folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_folder, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for one table per stage")
    options = parser.parse_args()
    run(create_spark_session("corpus pipeline"), options.data_dir, options.output_dir)

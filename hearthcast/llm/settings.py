"""Production settings shared by the corpus queries and the pipeline."""

import os
import warnings

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.bpe import ByteTokenizer
from hearthcast.llm.repeats import Segmenter

# Only remove duplicates of about 25 words or more. A license line or short notice does not make a document a duplicate.
REPEAT_SEGMENTER = Segmenter("line", min_unit_chars=150, min_passage_words=25)

N_SHARDS = 8

# Weights are assigned round-robin to sources in alphabetical order. The mix targets 150% of the corpus
# word count, with each source capped at twice its own word count.
MIX_WEIGHTS = [3, 1, 2]
MIX_VOLUME = 1.5
MIX_MAX_COPIES = 2

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

SECRET_CONFIG_KEY = "spark.hearthcast.pseudonymSecret"
_DEMO_SECRET = "for-trials-only"


def source_weight() -> Column:
    """Return a source's mix weight based on its ``position``."""
    return F.lit(MIX_WEIGHTS)[((F.col("position") - 1) % len(MIX_WEIGHTS)).cast("int")]


def tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the multilingual tokenizer from a directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return ByteTokenizer.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret. If unset, warn and fall back to a public, demo-only secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    return secret or _DEMO_SECRET

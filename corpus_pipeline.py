"""Pipeline that converts raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tickerloom.llm.bpe import encode_texts
from tickerloom.llm.exact_dedup import drop_exact_duplicates
from tickerloom.llm.mixing import assign_cyclic_weights, mix_sources
from tickerloom.llm.near_dedup import drop_near_duplicates
from tickerloom.llm.quality import drop_low_quality
from tickerloom.llm.queries import SOURCE_WEIGHTS, read_table, tokenizer_path
from tickerloom.llm.staging import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their ``doc_id``."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and the decoded text's SHA-256."""
    encoded_df = encode_texts(docs, tokenizer_path(), round_trip=True)
    return encoded_df.select(
        "doc_id", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Build a cleaned, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage consumes the previous stage's output, which is materialized as Parquet in shared
storage so that losing an executor never recomputes an earlier stage. All stages except the last
return rows from their input and preserve its schema, regardless of column names. Any column may
contain nulls, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import queries
from kerbside.llm.bpe import BpeCodec
from kerbside.llm.mixing import SourceMixer, assign_round_robin_weights
from kerbside.llm.quality_rules import QualityRules
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or mostly boilerplate.

    Long documents are evaluated on all their lines. Duplicate rows are all kept or all dropped.
    """
    return QualityRules.fit(docs).keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by the classifier. Without labels, all documents are kept.

    The classifier is trained on the labelled rows of the raw table, because the quality rules have
    already removed most negative examples. Long documents are scored on all their passages, and
    null text is treated as empty. Duplicate rows are all kept or all dropped.
    """
    return queries.train_classifier(spark, sf_dir).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the row with the smallest id in each cluster.

    Fingerprints cover the full text, regardless of length. Exact duplicates fall in one cluster,
    as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero to three times.

    Documents are never split or truncated. Duplicate rows are treated as separate documents.
    """
    return SourceMixer(
        docs, assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    ).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with SHA-256 digests of the ids and the decoded text.

    Text is never truncated, null text produces no ids, and duplicate rows are preserved.
    """
    encoded = BpeCodec().round_trip(docs.select("doc_id", "text"), keep_ids=True)
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

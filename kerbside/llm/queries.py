"""Run the corpus jobs with production settings on a directory of Parquet tables.

Each function runs one job on a full table and returns a compact per-row summary for auditing.
Use the underlying modules to get the actual texts, ids and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import sharding, simhash, spelling, warc
from kerbside.llm.alignment import TokenAligner
from kerbside.llm.batches import use_small_batches
from kerbside.llm.bpe import BpeCodec
from kerbside.llm.context_mixing import ContextMixingModel
from kerbside.llm.frames import in_fold, text_bytes, word_count
from kerbside.llm.impact_search import ImpactIndex, quantize_embeddings
from kerbside.llm.minhash import MinHashGrouper
from kerbside.llm.mixing import SourceMixer, assign_round_robin_weights
from kerbside.llm.quality_classifier import QualityClassifier
from kerbside.llm.quality_rules import QualityRules
from kerbside.llm.token_store import TokenStore
from kerbside.llm.unigram import compute_unigram_scores
from kerbside.operators.partitioning import repartition_if_small
from kerbside.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)

# (number of folds, index of the held-out fold)
CLASSIFIER_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (5, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return use_small_batches(spark).read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 24
) -> DataFrame:
    """Assign documents, in ``doc_id`` order, to contiguous shards of nearly equal byte size.

    Null text gets the checksum of an empty string. ``grown_shard`` is null because adding a
    shard moves every shard boundary.
    """
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    sort_cols = ["doc_id", "text_crc32"]
    return sharding.assign_shards(
        doc_sizes, shard_count, F.col("size"), sort_cols
    ).select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, content share and filter decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return QualityRules.fit(docs).assess(docs).drop("text", "boilerplate_lines")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the documents as token shards and return per-document checksums of the stored data."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, target or new_scratch_path(spark, "tokens"), tokenizer_path
    )
    return store.checksums()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_matches(
    spark: SparkSession, data_dir: str, every: int = 100, k: int = 10
) -> DataFrame:
    """Return top-k inner product matches for embeddings whose id is a multiple of ``every``."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return ImpactIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % every == 0), k
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC archives and return each page's record metadata."""
    target = target or new_scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    normalised = warc.normalise_archives(
        warc.write_archives(pages, new_scratch_path(spark, "streams")), target
    )
    if corrupt_archive := normalised.filter(F.col("damage").isNotNull()).first():
        raise OSError(
            f"{corrupt_archive['source']} is damaged: {corrupt_archive['damage']}"
        )
    records = warc.read_records(warc.read_index(spark, target))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", in_fold(*LANGUAGE_MODEL_FOLD).alias("held_out")
    )
    is_training = ~F.col("held_out")
    scored = compute_unigram_scores(
        docs, is_training, ContextMixingModel.fit(docs.filter(is_training)).measures()
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = repartition_if_small(docs).select(
        "doc_id", "source", word_count().alias("size")
    )
    decisions = SourceMixer(
        doc_sizes, assign_round_robin_weights(docs, SOURCE_WEIGHTS), F.col("size")
    ).decisions()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def train_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*CLASSIFIER_FOLD))
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", in_fold(*CLASSIFIER_FOLD).alias("held_out"))
    return train_classifier(spark, data_dir).score(docs).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return BpeCodec(tokenizer_path).round_trip(docs)


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its group at 80% overlap.

    Grouping is transitive, and the document with the smallest id is marked as ``kept``.
    """
    return MinHashGrouper(shingle_words).groups(
        read_table(spark, data_dir, "documents")
    )


def aligned_tokens(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common the links are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return TokenAligner(a_path, b_path).link(docs).per_document()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the corpus's longer words to a much more frequent spelling at edit distance 1."""
    words = spelling.occurrences(read_table(spark, data_dir, "documents"))
    return spelling.group_spelling_variants(spelling.count_words(words))

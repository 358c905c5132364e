"""Jobs that run the corpus operators on a data directory, each called as `job(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2

from tastemill.llm import language_id, mixing, packing, quality_classifier
from tastemill.llm.frames import or_empty
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.quality_rules import apply_rules
from tastemill.llm.sharding import shuffle_into_shards
from tastemill.llm.spans import tokenizer_path
from tastemill.llm.spot_signatures import measure_edit_sensitivity
from tastemill.llm.token_counts import count_tokens
from tastemill.partitioning import repartition_if_small

SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"

# The threshold is low because dropping good text is worse than keeping low-quality text.
MIN_QUALITY_SCORE = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 24
_RECORD_HEADER_BYTES = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and any other columns."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table: `doc_id` and `quality` (0 or 1) for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes the rules, and any violations.

    `base_failed` flags documents that are too short or mostly repetition, which are never kept.
    """
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return apply_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            n_words,
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its token ids."""
    return packed(read_documents(spark, data_dir)).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and compare it with a half-replaced copy and the next document."""
    return measure_edit_sensitivity(read_documents(spark, data_dir)).select(
        *("doc_id", "n_chars", sha2("edited_text", 256).alias("edited_sha256")),
        *("fingerprint", "edited_fingerprint", "near_edited", "near_next"),
        *("matches_edited", "matches_next"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    token_counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit")
    return token_counts_df.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% `held_out` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = (_fold_id(4) == 2).alias("held_out")
    profiles = language_id.learn_profiles(docs.where(~held_out))
    predictions_df = language_id.identify_languages(docs, profiles)
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words `taken` from each document."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan = planned_mix(read_documents(spark, data_dir))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with 20% `held_out` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = (_fold_id(5) == 0).alias("held_out")
    model = quality_classifier.fit_classifier(
        docs, read_labels(spark, data_dir).where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select("doc_id", held_out, "score", predicted)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards of equal row count and return each document's shard and slot.

    The sharding strategy (`law`) is "rows". Adding a shard reshuffles, so `grown_shard` is null.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (_text_bytes() + _RECORD_HEADER_BYTES).alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
        *(lit("rows").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 85% Jaccard similarity of four-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir), width=4, percent=85
    ).components()


JOBS = (
    judge_by_rules,
    pack_documents,
    fingerprint_documents,
    count_document_tokens,
    identify_document_languages,
    mix_documents,
    score_document_quality,
    shard_documents,
    group_near_duplicates,
)


def planned_mix(docs: DataFrame) -> DataFrame:
    """Plan the data mix for `docs` with this module's source weights, budget and epoch limit."""
    weights = mixing.cycled_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        docs, weights, budget_share=MIX_BUDGET_SHARE, most_epochs=MAX_EPOCHS
    )


def packed(docs: DataFrame) -> DataFrame:
    """Pack `docs` with this module's tokenizer and sequence length."""
    return packing.pack(
        docs, tokenizer_path(PACKING_TOKENIZER), packing.PackingConfig(SEQUENCE_LENGTH)
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(or_empty(col("doc_id").cast("string"))) % num_folds


def _text_bytes() -> Column:
    return octet_length(or_empty("text")).cast("bigint")

"""Turn raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return a DataFrame with the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.llm import queries
from tastemill.llm.frames import unwrap_columns, wrap_columns
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.language_id import identify_languages, learn_profiles
from tastemill.llm.mixing import apply_mix_plan
from tastemill.llm.quality_classifier import fit_classifier, score_quality
from tastemill.sources.scratch import materialize

# Below this score, most of a text's frequent n-grams are missing from even the closest profile.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labeled neighbors are low quality. No-op without labels."""
    model = fit_classifier(docs, queries.read_labels(spark, data_dir))
    scored = score_quality(_select_operator_inputs(docs, "text"), model)
    return unwrap_columns(scored.where(col("score") >= queries.MIN_QUALITY_SCORE))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`.

    If no document has a language label, no profiles can be fitted and all documents are kept.
    """
    profiles = learn_profiles(docs)
    if not profiles.ngrams:
        return docs
    identified = identify_languages(_select_operator_inputs(docs, "text"), profiles)
    return unwrap_columns(identified.where(col("score") >= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component at 80% Jaccard similarity of 5-word shingles."""
    return JaccardJoin(docs, width=5, percent=80).one_per_component()


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return unwrap_columns(
        apply_mix_plan(
            queries.planned_mix(
                _select_operator_inputs(docs, "doc_id", "text", "source")
            )
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the chunks with their token ids."""
    return queries.packed(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only `columns` to an operator, so its output can't overwrite the other columns."""
    return wrap_columns(docs, **{name: col(name) for name in columns})

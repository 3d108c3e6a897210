"""Clean raw documents and tokenize them for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import new_shared_path, temp_shared_dir, materialize
from stratafold.llm import quality
from stratafold.llm.bpe import BytePairCodec
from stratafold.llm.decontamination import drop_contaminated
from stratafold.llm.jaccard_join import deduplicate_by_class
from stratafold.llm.markov import RandomnessModel, generate_training_samples
from stratafold.llm.queries import BPE_FILE, tokenizer_path
from stratafold.llm.secret_scan import SecretScanner
from stratafold.sources.tables import read_input


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base and learned quality rules, dropping null or empty text."""
    return quality.filter_by_quality(
        docs, quality.learn_rules(docs, read_input(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return deduplicate_by_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a text window from any benchmark item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, keeping every document."""
    masked = SecretScanner(RandomnessModel.fit(generate_training_samples(docs))).mask(
        docs
    )
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and a round-trip decoding flag."""
    codec = BytePairCodec(spark, tokenizer_path(BPE_FILE))
    encoded = codec.encode(docs, decoded=True)
    checked = encoded.withColumn("decodes_back", F.expr("decoded = coalesce(text, '')"))
    return checked.drop("text", "decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write the result to ``output`` and return it.

    ``output`` must not exist and defaults to a new path in the shared directory. Each stage is
    materialized as Parquet, so losing an executor recomputes at most part of one stage.
    """
    docs = read_input(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temp_shared_dir(spark, "stages") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return materialize(
            final_stage(spark, docs, sf_dir), output or new_shared_path(spark, "corpus")
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the input tables")
    parser.add_argument("output", help="unused path for the token table")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.data, args.output)

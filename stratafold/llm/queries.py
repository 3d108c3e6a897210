"""Queries that run each corpus operator on a data directory's tables with default settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import new_shared_path
from stratafold.llm import quality, warc
from stratafold.llm.bpe import BytePairCodec
from stratafold.llm.decision_list import RuleLearner
from stratafold.llm.decontamination import WINDOW_WORDS, find_contamination
from stratafold.llm.jaccard_join import jaccard_join
from stratafold.llm.language_model import LanguageModel
from stratafold.llm.lattice import PieceModel
from stratafold.llm.lsh_forest import LshForest
from stratafold.llm.markov import RandomnessModel, generate_training_samples
from stratafold.llm.secret_scan import PATTERNS, RANDOM_KIND, SecretScanner
from stratafold.llm.substring_dedup import (
    PassageSearch,
    remove_passages,
    find_repeated_passages,
)
from stratafold.llm.toxicity import LexiconLearner
from stratafold.llm.url_filter import UrlModel, label_by_rules
from stratafold.llm.urls import ALLOW, BLOCK, UrlRule
from stratafold.sources.tables import read_input

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def substring_dedup(
    spark: SparkSession, data_dir: str, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove passages that occur in an earlier document and report duplicate word counts."""
    docs = _read_texts(spark, data_dir)
    return remove_passages(docs, find_repeated_passages(docs, search)).select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "removed_spans",
        "text",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, forest: LshForest = LshForest()
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(_read_texts(spark, data_dir), forest).select(
        "doc_id", "class_id", "n_links"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts, a digest of the full pattern match spans, and all spans."""
    docs = _read_texts(spark, data_dir)
    scanner = SecretScanner(
        RandomnessModel.fit(generate_training_samples(docs)), whole_matches=True
    )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        parts = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
    return scanner.scan(docs).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return find_contamination(
        _read_texts(spark, data_dir), benchmark, window_words
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the documents."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _is_held_out(2, of=7))
    vocabulary = PieceModel.load(tokenizer_path(PIECES_FILE, tokenizer_dir))
    model = LanguageModel.fit(docs.filter("NOT held_out"), vocabulary)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, learner: LexiconLearner = LexiconLearner()
) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(0, of=5)
    lexicon = learner.fit(docs, read_input(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return lexicon.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, learner: RuleLearner = RuleLearner()
) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = _read_texts(spark, data_dir)
    rules = quality.learn_rules(docs, read_input(spark, data_dir, "labels"), learner)
    return quality.judge(docs, rules).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BPE_FILE, tokenizer_dir))
    return codec.encode(
        _read_texts(spark, data_dir), packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write pages to a new WARC archive (in the shared directory by default) and read them back."""
    pages = read_input(spark, data_dir, "pages")
    index = warc.write_archive(pages, archive or new_shared_path(spark, "archive"))
    return warc.read_pages(index, index).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: tuple[tuple[str, str, str], ...] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by URL rule, falling back to trees trained on rule-labelled URLs."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    url_rules = [UrlRule(*rule) for rule in rules]
    return (
        UrlModel.fit(label_by_rules(pages, url_rules))
        .judge(pages, url_rules)
        .drop("url")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(bucket: int, of: int) -> Column:
    """Flag a deterministic holdout split by CRC32 of ``doc_id``. Null IDs are always held out."""
    return F.expr(f"coalesce(crc32(string(doc_id)) % {of} = {bucket}, true)")

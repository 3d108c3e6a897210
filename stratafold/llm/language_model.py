"""Document scoring with a subword lattice model and a word-count baseline.

Text is split on whitespace, ASCII-lowercased and terminated by an end-of-text token. Its
probability is the product of each word's marginal over all segmentations and the probability of
the end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import checkpoint, temp_shared_dir, materialize
from stratafold.functions.syntax import double
from stratafold.llm.frames import PassthroughColumns, with_struct_fields
from stratafold.llm.lattice import END, PieceModel
from stratafold.llm.words import TokenizedTexts
from stratafold.llm.workers import (
    iter_chunk_slices,
    to_list_array,
    map_partitions,
    map_text_chunks,
    to_struct_array,
    make_text_udf,
)

# Size limit for the frequent-word broadcast. Each word costs its length plus 12 bytes.
FREQUENT_WORDS_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Subword probabilities and training ``word_counts`` (columns ``word`` and ``n``).

    ``n_tokens`` and ``n_distinct`` include the end-of-text token, which occurs ``n_texts`` times.
    """

    pieces: PieceModel
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: PieceModel,
        em_steps: int = 2,
        prior_count: float = 10_000,
    ) -> LanguageModel:
        """Count the words in ``docs`` and fit the vocabulary's scores to them.

        The set of pieces is fixed. Each expectation-maximisation step runs over distinct words
        only, using the initial scores as a prior with a total pseudocount of ``prior_count``. With
        no steps or no rows, the initial scores are unchanged. Null text is treated as empty.
        """
        texts = docs.select("text")
        partial_counts = map_text_chunks(texts, _count_words, "word binary, n long")
        counts = checkpoint(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_words, n_distinct = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        n_texts, piece_model = texts.count(), vocabulary
        for _ in range(em_steps):
            piece_counts = _expected_piece_counts(counts, piece_model)
            piece_counts[END] = n_texts
            piece_model = vocabulary.reweighted(piece_counts, prior_count)
        return cls(
            piece_model,
            counts,
            n_texts,
            n_words + n_texts,
            n_distinct + min(n_texts, 1),
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = FREQUENT_WORDS_BYTES
    ) -> DataFrame:
        """Replace ``text`` with score columns. Null or empty text is a single end-of-text token.

        ``score`` is the log10 probability under the lattice model, and ``base_score`` under word
        counts with add-one smoothing. Of the ``n_tokens``, ``n_known`` were seen in training.

        Frequent words are looked up in a broadcast, so they are never shuffled. Only the long tail
        of rare words, which has no hot keys, is joined with the counts.
        """
        passthrough = PassthroughColumns(docs)
        scanned = with_struct_fields(
            passthrough.rows, self._scan(broadcast_bytes)("text")
        ).drop("text")
        log_total = double(math.log10(self.n_tokens + self.n_distinct + 1))
        with temp_shared_dir(docs.sparkSession, "scores") as scratch_dir:
            # Assign row ids while materializing so task retries cannot produce duplicate ids.
            with_row_ids = scanned.withColumn("row", F.monotonically_increasing_id())
            scanned = materialize(with_row_ids, f"{scratch_dir}/scanned")
            rare_stats = (
                scanned.select("row", F.explode("rare_words").alias("word"))
                .join(self.word_counts, "word")
                .groupBy("row")
                .agg(
                    F.count("*").alias("n_rare"),
                    F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"),
                )
            )
            scores = scanned.join(rare_stats, "row", "left").selectExpr(
                *passthrough.rows.drop("text").columns,
                "n_tokens",
                "n_frequent + coalesce(n_rare, 0) AS n_known",
                f"frequent_sum + coalesce(rare_sum, 0) - n_tokens * {log_total} AS base_score",
                "score",
            )
            return passthrough.extended(checkpoint(scores))

    def _scan(self, broadcast_bytes: int) -> Callable[..., Column]:
        """Build a UDF for the score components that do not require a join."""
        spark = self.word_counts.sparkSession
        n_texts = self.n_texts
        model_bc = spark.sparkContext.broadcast(
            (self.pieces, self._frequent_words(broadcast_bytes))
        )

        def score_batch(texts: pa.Array) -> pa.StructArray:
            piece_model, frequent = model_bc.value
            words = TokenizedTexts.of(texts)
            stats = frequent.take(pc.index_in(words.distinct, frequent["word"]))
            counts, log_probs = (
                stats[name].fill_null(0).to_numpy() for name in ("n", "log_prob")
            )
            log_probs = log_probs.copy()
            log_probs[counts == 0] = piece_model.word_log_probs(
                words.distinct.filter(counts == 0)
            )
            counts = counts[words.codes]
            log_probs = words.totals(log_probs[words.codes])
            rare_idx = np.flatnonzero(counts == 0)
            rare_words = words.distinct.take(words.codes[rare_idx]).cast(pa.binary())
            return to_struct_array(
                n_tokens=words.counts + 1,
                n_frequent=words.totals(counts > 0) + min(n_texts, 1),
                frequent_sum=words.totals(np.log10(counts + 1))
                + math.log10(n_texts + 1),
                rare_words=to_list_array(
                    np.searchsorted(rare_idx, words.bounds), rare_words
                ),
                score=(log_probs + piece_model.log_probs[END]) / math.log(10),
            )

        totals_schema = "n_tokens long, n_frequent long, frequent_sum double"
        return make_text_udf(
            spark,
            score_batch,
            f"{totals_schema}, rare_words array<binary>, score double",
        )

    def _frequent_words(self, max_bytes: int) -> pa.Table:
        """Collect counts and lattice scores for the most frequent words, up to ``max_bytes``."""
        freq_bin = F.floor(4 * F.log2("n"))
        sizes = (
            self.word_counts.groupBy(freq_bin)
            .agg(F.sum(F.octet_length("word") + 12))
            .collect()
        )
        min_bin, total_bytes = math.inf, 0
        for candidate_bin, n_bytes in sorted(sizes, reverse=True):
            if (total_bytes := total_bytes + n_bytes) <= max_bytes:
                min_bin = candidate_bin
        spark = self.word_counts.sparkSession
        score_words = self.pieces.word_log_probs
        log_prob = make_text_udf(
            spark, lambda words: pa.array(score_words(words)), "double"
        )
        frequent = self.word_counts.filter(freq_bin >= min_bin).withColumn(
            "log_prob", log_prob("word")
        )
        return frequent.toArrow().combine_chunks()


def _count_words(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(docs["text"])
    distinct = words.distinct.cast(pa.binary())
    return pa.record_batch({"word": distinct, "n": np.bincount(words.codes)})


def _expected_piece_counts(
    word_counts: DataFrame, piece_model: PieceModel
) -> np.ndarray:
    """Compute the expected count of each piece over the training words (the E-step)."""
    model_bc = word_counts.sparkSession.sparkContext.broadcast(piece_model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model_bc.value.pieces))
        for chunk in (
            batch[part]
            for batch in batches
            for part in iter_chunk_slices(batch["word"])
        ):
            counts += model_bc.value.expected_uses(chunk["word"], chunk["n"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = map_partitions(word_counts, count_partition, "piece long, uses double")
    totals = totals.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(piece_model.pieces))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return counts

"""Language identification with one Kneser-Ney character model per language.

A text is assigned the language whose model has the lowest cross-entropy per character. It is
rejected as an unknown language if that cross-entropy exceeds a length-dependent threshold, which
is calibrated on held-out labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    arrow_udf,
    col,
    get,
    greatest,
    ifnull,
    isnull,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spendscope.functions.constants import lookup_value
from spendscope.llm.columns import sanitize_utf8
from spendscope.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    fit_models,
    compute_information_bits,
)
from spendscope.llm.tables import SideTable, top_n_per_group
from spendscope.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_CALIBRATION_SAMPLE_MODULUS = 10
# Above roughly this length, topic affects a text's cross-entropy more than sampling noise does.
_STABLE_ENTROPY_CHARS = 500
# Roughly the cost of one unusual word, which alone should not get even the shortest text rejected.
_SLACK_BITS = 32
_FIT_SCHEMA = "best int, cross_entropy double, n_chars long, score double"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their median (``typical``) cross-entropies and rejection thresholds."""

    models: Mapping[str, CharacterModel]
    order: int
    typical: Mapping[str, float] = field(default_factory=dict)
    max_surprise: float = 0.0
    min_excess_bits: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        order: int = 4,
        texts_per_language: int = 1000,
        false_rejection_rate: float = 0.005,
        min_excess_bits: float = 1.0,
    ) -> LanguageIdentifier:
        """Train on full texts that have a ``lang`` and contain a letter, without pruning n-grams.

        Each model is fitted on at most ``texts_per_language`` distinct texts, those with the lowest
        hashes, which bounds the data collected and broadcast. A tenth of all texts, also selected
        by hash, is held out unless a language has no others. The threshold is calibrated to reject
        at most ``false_rejection_rate`` of the held-out set, whatever its size, and never a text
        within ``min_excess_bits`` per character of the median. A language absent from the held-out
        set has no median and rejects nothing. Duplicate texts count once.
        """
        texts_df = labelled_df.filter(
            col("lang").isNotNull() & _has_letter("text")
        ).select(
            "lang", xxhash64("text").alias("hash"), sanitize_utf8("text").alias("text")
        )
        is_holdout = pmod("hash", _CALIBRATION_SAMPLE_MODULUS) == 0
        hashes_df = texts_df.select("lang", "hash").distinct()
        sampled_df = top_n_per_group(
            hashes_df, "lang", [is_holdout, "hash"], texts_per_language
        )
        training_keys = SideTable.of(
            sampled_df.filter(~is_holdout | (col("rank") == 1))
        )
        joined_df = training_keys.join_few(texts_df, ["lang", "hash"])
        training_df = joined_df.dropna().select("lang", "text").distinct()
        counts_df = materialize(count_ngrams(training_df, order))
        identifier = cls(
            fit_models(counts_df, order), order, min_excess_bits=min_excess_bits
        )
        return identifier._calibrated(
            joined_df.filter(is_holdout & isnull("rank")), false_rejection_rate
        )

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per row.

        The prediction depends only on the text, which is never truncated, so duplicate rows get the
        same result. ``score`` is the language's probability among the trained languages, scaled
        down as the fit worsens and halved at the rejection threshold. Ties are broken by language
        name, and ``cross_entropy`` is in bits per character. A rejected text keeps its best-fitting
        language. A text that is null or has no letters is ``und``, scores 0 and is rejected. If no
        models were trained, every other text is also ``und``, but is not rejected. Other columns
        are ignored, and empty input gives an empty result.
        """
        predictions_df = self._judged(docs_df.select("doc_id", "text"))
        return predictions_df.select(
            "doc_id", "lang_pred", "score", "cross_entropy", "rejected"
        )

    def drop_rejected(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that `identify` does not reject, with all their columns."""
        predictions_df = self._judged(
            docs_df.select(struct("*").alias("row")), "row.text"
        )
        return predictions_df.filter(~col("rejected")).select("row.*")

    def _judged(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        has_letter = ifnull(_has_letter(text_col), lit(False))
        scored_df = df.withColumn(
            "fit", self._nearest(df, when(has_letter, sanitize_utf8(text_col)))
        )
        lang = get(lit(list(self.models)).cast("array<string>"), col("fit.best"))
        excess_entropy = col("fit.cross_entropy") - lookup_value(lang, self.typical)
        n_chars = col("fit.n_chars")
        thresholds = (
            self.min_excess_bits + _SLACK_BITS / n_chars,
            self.max_surprise * _cross_entropy_scale(n_chars),
        )
        excess_ratio = greatest(excess_entropy / greatest(*thresholds), lit(0.0))
        return scored_df.select(
            *df.columns,
            ifnull(lang, lit(UNDETERMINED)).alias("lang_pred"),
            zeroifnull(col("fit.score") / (1 + excess_ratio**4)).alias("score"),
            "fit.cross_entropy",
            (~has_letter | (excess_ratio > 1)).alias("rejected"),
            "fit.n_chars",
        )

    def _nearest(self, df: DataFrame, text: Column) -> Column:
        """Return a struct of the best model's index and fit metrics, or null for a null text."""
        if not self.models:
            return lit(None).cast(f"struct<{_FIT_SCHEMA}>")
        # Pickle the classes by value; a plain broadcast would require executors to import them.
        pickled_models = cloudpickle.dumps(list(self.models.values()))
        broadcast_models = df.sparkSession.sparkContext.broadcast(pickled_models)
        order = self.order

        @arrow_udf(_FIT_SCHEMA)
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            models = cloudpickle.loads(broadcast_models.value)
            for texts in batches:
                yield _select_best_fits(*compute_information_bits(texts, models, order))

        return nearest_language(text)

    def _calibrated(
        self, holdout_df: DataFrame, false_rejection_rate: float
    ) -> LanguageIdentifier:
        predictions_df = self._judged(holdout_df.select("text"))
        metrics_df = materialize(
            predictions_df.select("lang_pred", "cross_entropy", "n_chars").distinct()
        )
        medians_df = metrics_df.groupBy("lang_pred").agg(
            approx_percentile("cross_entropy", 0.5)
        )
        median_by_lang = dict(medians_df.collect())
        excess_entropy = col("cross_entropy") - lookup_value(
            "lang_pred", median_by_lang
        )
        threshold = approx_percentile(
            excess_entropy / _cross_entropy_scale(col("n_chars")),
            1 - false_rejection_rate,
        )
        return replace(
            self,
            typical=median_by_lang,
            max_surprise=metrics_df.agg(threshold).first()[0] or 0.0,
        )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _cross_entropy_scale(n_chars: Column) -> Column:
    """Return the expected spread of cross-entropy at a given text length.

    ``max_surprise`` is a threshold on excess cross-entropy divided by this scale.
    """
    return sqrt(1 / n_chars + 1 / _STABLE_ENTROPY_CHARS)


def _select_best_fits(bits: np.ndarray, n_chars: np.ndarray) -> pa.StructArray:
    min_bits = bits.min(axis=1)
    fit_columns = {
        "best": bits.argmin(axis=1).astype(np.int32),
        "cross_entropy": min_bits / np.maximum(n_chars, 1),
        "n_chars": n_chars,
        "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
    }
    return pa.StructArray.from_arrays(
        fit_columns.values(), list(fit_columns), mask=pa.array(n_chars == 0)
    )

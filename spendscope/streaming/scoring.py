"""Streaming inference of the probability that a reported purchase is a vaccine."""

from pyspark.sql import DataFrame

from spendscope.learning.cohort import DRUG_PURCHASES, Cohort
from spendscope.learning.svm import SvmClassifier
from spendscope.operators.joins import LookupTable
from spendscope.sources.deltas import compact, filter_by_id_ranges
from spendscope.sources.store import Release, TableStore
from spendscope.streaming.batches import StreamJob
from spendscope.workspace import materialize


def score_changes(
    feed: DataFrame,
    classifier: SvmClassifier,
    store: TableStore,
    cohort: Cohort = DRUG_PURCHASES,
) -> StreamJob:
    """Score each change in the cohort with a linear classifier and append it to ``scores``.

    Each change is scored once, no matter how late it is redelivered. Deduplicating against the
    output table avoids unbounded streaming state.
    """
    features = list(classifier.model.features)
    eligible = feed.filter(cohort.contains()).dropna(subset=features)

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        incoming = materialize(batch_df.distinct())
        if "scores" in release:
            incoming = _filter_unscored(incoming, release.read("scores"))
        scored = classifier.with_probability(incoming).select(
            "change_id", "txn_id", "probability"
        )
        release.append("scores", scored)

    return StreamJob(
        eligible.select("change_id", "txn_id", *features), store, apply_batch
    )


def compact_scores(store: TableStore) -> None:
    """Compact ``scores``, sorting by ``change_id``. Call only while the stream is stopped."""
    compact(store, "scores", lambda scores: scores.orderBy("change_id"))


def _filter_unscored(incoming: DataFrame, scores: DataFrame) -> DataFrame:
    # IDs increase over time, so the range filter skips nearly all earlier scores.
    in_range = filter_by_id_ranges(scores, incoming, "change_id")
    scored = in_range.join(
        LookupTable.of_stored(incoming.select("change_id")).hinted, "change_id"
    )
    return incoming.join(scored, "change_id", "left_anti")

"""Score document likelihood under a subword lattice model and a baseline word unigram model.

In addition to its subword pieces, each training word has a whole-word arc in the lattice. The arc
is weighted by the word's count minus an absolute discount, and the discounted mass goes to the
pieces, which can represent any word (Ney, Essen and Kneser, 1994). Using pieces alone would
penalise a common word once per piece.

The word count table grows with the corpus and is never collected. Only a bounded number of the
most frequent words are broadcast, with their marginal probabilities precomputed. These cover most
tokens, so texts are scored within their partitions and only their rare words are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from spendscope.llm.lattice import END, Lattice, Vocabulary
from spendscope.llm.tables import SideTable, write_aside
from spendscope.llm.word_blocks import (
    Words,
    split_batches_by_size,
    offsets,
    text_as_bytes,
)
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# These cap the broadcast at 26 MB. They decide if a word is broadcast or joined, not its score.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_BYTES = 32
DISCOUNT = 0.75

_LATTICE_BYTES = 2**18
# Rare-word contributions are summed in fixed point with this unit, so the sum is order-independent.
_LIFT_UNIT = 2.0**-32
_PARTLY_SCORED = """doc_id long, n_tokens long, n_known long, gain double, score double,
    rare array<struct<word: binary, spelt: double>>"""


def read_vocabulary(path: str) -> Vocabulary:
    """Load pieces and scores from a SentencePiece model file without modifying or retraining it.

    Unigram model scores are log probabilities. BPE model scores are negated integer ranks and are
    converted with `Vocabulary.of_ranks`.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    are_ranks = all(score.is_integer() for score in scores.values())
    return Vocabulary.of_ranks(scores) if are_ranks else Vocabulary.of(scores)


@dataclass(frozen=True)
class LanguageModel:
    """A weighted subword ``vocabulary`` and the materialized ``counts`` of each training ``word``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    The probability of a whole-word arc is ``per_count`` times the word's discounted count.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    most_rare_count: int
    per_count: float

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Vocabulary, adaptation: float = 0.5
    ) -> LanguageModel:
        """Count the tokens of all ``docs`` and adapt the vocabulary's weights to them.

        Weighting all segmentations of the distinct words by the vocabulary's scores gives each
        piece's expected count in an unseen word. ``adaptation`` is the fraction of the pieces'
        probability mass that is redistributed according to those counts. If it is 0, or there are
        no documents, the scores are unchanged and no whole-word arcs are added.
        """
        if not 0 <= adaptation < 1:
            raise ValueError("adaptation must be at least 0 and below 1")
        block_counts = docs.select(text_as_bytes()).mapInArrow(
            _count_words, "word binary, n long"
        )
        counts = write_aside(
            block_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        )
        if adaptation:
            vocabulary = vocabulary.mixed_with(
                _expected_piece_counts(counts, vocabulary), adaptation
            )

        # A log-scale histogram with eight bins per power of two collects at most 504 rows.
        by_bin = counts.groupBy(floor(8 * log2("n")))
        bins = sorted(
            by_bin.agg(F.max("n"), count("*"), F.sum("n")).collect(), reverse=True
        )
        _, max_counts, n_words, n_tokens = zip(*bins) if bins else ((),) * 4
        cutoffs = (
            n
            for n, total in zip(max_counts, accumulate(n_words))
            if total > MAX_COMMON_WORDS
        )
        per_count = 1 / sum(n_tokens) if adaptation and bins else 0.0
        return cls(
            vocabulary, counts, sum(n_tokens), sum(n_words), next(cutoffs, 0), per_count
        )

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, log10 scores and perplexity.

        ``score`` is the log10 probability marginalised over all segmentations into pieces and known
        words, and ``perplexity`` is the corresponding per-token perplexity. ``base_score`` is the
        log10 probability under a unigram model with additive ``smoothing`` and a single token for
        all out-of-vocabulary words. Unlike ``score``, it ignores how an unknown word is spelled.

        Texts and words are never truncated. A null or blank text is scored as just the end token.
        Duplicate rows and null ids are preserved, and identical texts get identical scores. Other
        columns are ignored, and empty input produces an empty result.
        """
        is_common = (col("n") > self.most_rare_count) & (
            length("word") <= MAX_COMMON_BYTES
        )
        is_common |= col("word") == lit(END)
        partial_scores = self._scored_in_place(
            docs, self.counts.filter(is_common), smoothing
        )
        tokens = partial_scores.select(
            "row", "doc_id", posexplode("rare").alias("place", "token")
        )
        tokens = tokens.select("row", "doc_id", "place", "token.*")
        rare_counts = SideTable.of_stored(self.counts.filter(~is_common))
        adjustments = rare_counts.join(
            tokens, ["word"], "inner", spread_by=["row", "place"]
        ).select(
            "row",
            "doc_id",
            lit(1).alias("n_known"),
            _log_prob_gain(smoothing),
            rint(self._lift() / _LIFT_UNIT).cast("long").alias("lift"),
        )
        sum_cols = ("n_tokens", "n_known", "gain", "score", "lift")
        totals = (
            partial_scores.drop("rare")
            .unionByName(adjustments, allowMissingColumns=True)
            .groupBy("row", "doc_id")
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
            .withColumn("score", col("score") + zeroifnull("lift") * _LIFT_UNIT)
        )
        oov_log_prob = math.log10(
            smoothing / (self.n_tokens + smoothing * (self.n_distinct + 1))
        )
        return totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("n_tokens") * oov_log_prob + col("gain")).alias("base_score"),
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )

    def _lift(self) -> Column:
        """Return the log10 gain of a count-``n`` word's arc over its subword score ``spelt``."""
        log_odds = log10((col("n") - DISCOUNT) * self.per_count) - col("spelt")
        return zeroifnull(
            greatest(log_odds, lit(0.0)) + log10(1 + F.pow(10.0, -F.abs(log_odds)))
        )

    def _scored_in_place(
        self, docs: DataFrame, common: DataFrame, smoothing: float
    ) -> DataFrame:
        """Materialize both partial scores for each ``row``, treating rare words as unknown."""
        sc = docs.sparkSession.sparkContext
        subword_mass = 1 - (self.n_tokens - DISCOUNT * self.n_distinct) * self.per_count
        spell = partial(
            _marginal_log_probs, _BroadcastVocabulary(sc, self.vocabulary), subword_mass
        )
        subword_scores = common.select("word", "n").mapInArrow(
            partial(_with_marginal_log_probs, spell),
            "word binary, n long, spelt double",
        )
        word_score = (col("spelt") + self._lift()).alias("score")
        common_scores = subword_scores.select(
            "word", _log_prob_gain(smoothing), word_score
        )
        score_fn = partial(_score_blocks, spell, sc.broadcast(common_scores.toArrow()))
        texts = docs.select(col("doc_id").cast("long"), text_as_bytes())
        scored = texts.mapInArrow(score_fn, _PARTLY_SCORED)
        return write_aside(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )


class _BroadcastVocabulary:
    """A vocabulary broadcast as plain values, so executors can read it without this library."""

    def __init__(self, sc: SparkContext, vocabulary: Vocabulary) -> None:
        self._shared = sc.broadcast({"fields": (vocabulary.pieces, vocabulary.scores)})

    @property
    def value(self) -> Vocabulary:
        """Return the vocabulary, cached so that each worker builds its trie only once."""
        state = self._shared.value
        return state.setdefault("vocabulary", Vocabulary(*state["fields"]))


def _log_prob_gain(smoothing: float) -> Column:
    """Return a word's unigram log10 probability minus that of an unknown word."""
    return log10(1 + col("n") / smoothing).alias("gain")


def _expected_piece_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_bc = _BroadcastVocabulary(counts.sparkSession.sparkContext, vocabulary)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(vocab_bc.value.pieces))
        for block in split_batches_by_size(batches, "word", _LATTICE_BYTES):
            expected += Lattice(block["word"], vocab_bc.value).expected_uses(
                np.ones(len(block))
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    partial_counts = counts.select("word").mapInArrow(
        count_pieces, "piece long, uses double"
    )
    piece_ids, totals = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), totals.to_numpy(), len(vocabulary.pieces))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches):
        words = Words.of(block["text"], WHITE_SPACE)
        yield pa.record_batch({"word": words.vocabulary, "n": np.bincount(words.ids)})
        yield pa.record_batch({"word": [END], "n": [len(block)]})


def _marginal_log_probs(
    vocabulary: _BroadcastVocabulary, share: float, words: pa.BinaryArray
) -> np.ndarray:
    """Return each word's log10 probability under the subword model, of total mass ``share``."""
    blocks = split_batches_by_size(
        [pa.record_batch({"word": words})], "word", _LATTICE_BYTES
    )
    log_probs = (
        Lattice(block["word"], vocabulary.value).log_likelihoods() for block in blocks
    )
    return np.concatenate([[], *log_probs]) / math.log(10) + math.log10(share)


def _with_marginal_log_probs(
    spell: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("spelt", pa.array(spell(batch["word"])))


def _score_blocks(
    spell: Callable, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches):
        words = Words.of(block["text"], WHITE_SPACE)
        tokens = pa.concat_arrays([words.vocabulary, pa.array([END])])
        common_indices = pc.index_in(tokens, common.value["word"])
        is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)
        common_scores = common.value.select(["gain", "score"]).take(common_indices)
        gains, scores = (
            column.fill_null(0.0).to_numpy().copy() for column in common_scores.columns
        )
        scores[is_rare] = spell(tokens.filter(is_rare))

        token_metrics = np.ones(len(tokens)), ~is_rare, gains, scores
        n_tokens, n_known, gain, score = (
            np.bincount(words.text, values[words.ids], len(block)) + float(values[-1])
            for values in token_metrics
        )
        rare_positions = np.flatnonzero(is_rare[words.ids])
        rare_ids = words.ids[rare_positions]
        rare_words = pa.ListArray.from_arrays(
            offsets(np.bincount(words.text[rare_positions], minlength=len(block))),
            pa.StructArray.from_arrays(
                [tokens.take(rare_ids), scores[rare_ids]], ["word", "spelt"]
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "gain": gain,
                "score": score,
                "rare": rare_words,
            }
        )

"""A unigram subword vocabulary, and the lattice of all segmentations of words into its pieces.

The model (Kudo, 2018) samples pieces independently until it samples the end-of-text marker, and a
text's probability is the sum over all its segmentations. Every word is prefixed with a space, and
only a piece's first byte may be a space. Every path through a text's lattice therefore passes
through every word boundary, and the sum factorises into a product of per-word sums.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendscope.llm.word_blocks import offsets
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# End-of-text marker, used as both a word and a piece. No other word contains whitespace.
END = b"\n"

_SPACE_MARKER = "▁"
_VALID_PIECE_RE = re.compile(rb" ?[^A-Z\x20\x09-\x0D]*")


@dataclass(frozen=True)
class Vocabulary:
    """Distinct byte-string ``pieces`` and their natural-log probabilities."""

    pieces: list[bytes]
    scores: np.ndarray
    _trie: list[np.ndarray] = field(default_factory=list, repr=False)

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> Vocabulary:
        """Build a vocabulary from SentencePiece pieces (U+2581 for a space) and their log weights.

        Pieces that cannot occur in a lower-cased word are dropped. The end marker and each byte
        that is not already a piece get the minimum weight, so that any text can be segmented. The
        weights are then normalised to sum to 1.
        """
        piece_scores = {
            p.replace(_SPACE_MARKER, " ").encode(): score
            for p, score in scores.items()
            if p
        }
        min_score = min(piece_scores.values(), default=0.0)
        piece_scores = {bytes([byte]): min_score for byte in range(256)} | piece_scores
        valid_scores = {
            p: s for p, s in piece_scores.items() if _VALID_PIECE_RE.fullmatch(p)
        } | {b" " + END: min_score}
        log_weights = np.array(list(valid_scores.values()), float)
        return cls(list(valid_scores), log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def of_ranks(cls, ranks: Mapping[str, float]) -> Vocabulary:
        """Build a vocabulary from ordinal scores (most frequent highest) using Zipf's law.

        A BPE model lists its single characters after all its merges, so they are ranked separately.
        """
        sorted_pieces = sorted(ranks, key=ranks.get, reverse=True)
        groups = [p for p in sorted_pieces if len(p) == 1], [
            p for p in sorted_pieces if len(p) > 1
        ]
        return cls.of(
            {p: -math.log(rank) for group in groups for rank, p in enumerate(group, 1)}
        )

    def mixed_with(self, piece_counts: np.ndarray, weight: float) -> Vocabulary:
        """Interpolate the probabilities with normalised ``piece_counts``, weighted by ``weight``."""
        if not piece_counts.any():
            return self
        mixture = (1 - weight) * np.exp(
            self.scores
        ) + weight * piece_counts / piece_counts.sum()
        return Vocabulary(self.pieces, np.log(mixture))

    def trie(self) -> list[np.ndarray]:
        """Return the trie as two arrays: each node's child by byte, and each node's piece ID.

        A child of 0 (also the root's index) means no child, and a piece ID of -1 means no piece.
        """
        if not self._trie:
            prefixes = sorted(
                {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
            )
            node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
            children = np.zeros(
                (len(node_by_prefix), 256), np.min_scalar_type(len(node_by_prefix))
            )
            for prefix in prefixes[1:]:
                children[node_by_prefix[prefix[:-1]], prefix[-1]] = node_by_prefix[
                    prefix
                ]
            piece_ids = np.full(len(node_by_prefix), -1, np.int32)
            piece_ids[[node_by_prefix[piece] for piece in self.pieces]] = np.arange(
                len(self.pieces)
            )
            self._trie.extend([children, piece_ids])
        return self._trie


class Lattice:
    """A segmentation lattice for a batch of words: a node per byte boundary, an arc per match.

    The forward and backward passes are vectorised across words: each step processes all arcs that
    end at the same offset within their word.
    """

    def __init__(self, words: pa.BinaryArray, vocabulary: Vocabulary) -> None:
        # No piece contains a tab, so one after each word stops arcs there and adds a final node.
        text = b"".join(
            [b" ", b"\t ".join(words.to_numpy(zero_copy_only=False)), b"\t"]
        )
        sizes = pc.binary_length(words).to_numpy() + 2
        bounds = offsets(sizes)
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)

        arcs = _find_arcs(np.frombuffer(text, np.uint8, bounds[-1]), *vocabulary.trie())
        end_offsets = arcs[1] - self._firsts[self._word[arcs[1]]]
        sort_order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max(initial=0))),
            kind="stable",
        )
        self._starts, self._ends, self._pieces = (column[sort_order] for column in arcs)
        self._scores = vocabulary.scores[self._pieces]
        self._steps = offsets(np.bincount(end_offsets))
        self._n_pieces = len(vocabulary.pieces)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward()[self._lasts]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        forward = self._forward()
        backward = self._sums(self._lasts, self._ends, self._starts, self._steps[::-1])
        word_indices = self._word[self._ends]
        arc_log_probs = forward[self._starts] + self._scores + backward[self._ends]
        arc_posteriors = np.exp(arc_log_probs - forward[self._lasts][word_indices])
        return np.bincount(
            self._pieces, arc_posteriors * word_counts[word_indices], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sums(self._firsts, self._starts, self._ends, self._steps)

    def _sums(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its origin."""
        log_sums = np.full(len(self._word), -np.inf)
        log_sums[origins] = 0.0
        for bounds in pairwise(steps):
            arcs = slice(*sorted(bounds))
            np.logaddexp.at(
                log_sums, targets[arcs], log_sums[sources[arcs]] + self._scores[arcs]
            )
        return log_sums


def _find_arcs(
    text: np.ndarray, children: np.ndarray, piece_ids: np.ndarray
) -> list[np.ndarray]:
    """Return each match's start, end and piece ID, traversing the trie from all offsets at once."""
    starts = ends = np.arange(len(text), dtype=np.int32)
    nodes = np.zeros(len(text), children.dtype)
    matches = []
    while len(starts) or not matches:
        nodes = children[nodes, text[ends]]
        active = np.flatnonzero(nodes)
        starts = starts[active]
        ends = ends[active] + 1
        nodes = nodes[active]
        terminal = np.flatnonzero(piece_ids[nodes] >= 0)
        matches.append((starts[terminal], ends[terminal], piece_ids[nodes[terminal]]))
    return [np.concatenate(column) for column in zip(*matches)]

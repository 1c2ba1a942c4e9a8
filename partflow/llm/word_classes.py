"""A tree of word classes with one leaf per vocabulary word.

Each class has ``width`` children, which are words or subclasses. Frequent words are at depth two,
and rarer words are as deep as the vocabulary size requires, as in a canonical Shannon code. Paths
are derived from word ranks, and words of equal weight are run-length encoded, so memory usage
depends on the number of distinct weights rather than the number of words.
"""

from typing import NamedTuple

import numpy as np

from partflow.llm.words import counts_to_offsets, stable_argsort

_MIN_DEPTH = 2
_DEPTH_STEP = 1 / 32


class PathSteps(NamedTuple):
    """Parallel arrays of word index, class id, child index and prior row for each path step."""

    words: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    priors: np.ndarray


class _Level(NamedTuple):
    """One tree level. Classes between consecutive ``edges`` share a row index in ``priors``."""

    first_rank: int
    words: int
    first_class: int
    edges: np.ndarray
    priors: np.ndarray


class WordClasses:
    """A class tree built from descending word ``weights`` and their run lengths, ``repeats``."""

    def __init__(self, width: int, weights: np.ndarray, repeats: np.ndarray) -> None:
        self._width, self._levels = width, []
        self.prior_logits = np.empty((0, width), np.float32)
        depths = _compute_depths(width, weights, repeats)
        class_weights = weights[:0]
        class_repeats = repeats[:0]
        num_classes = 0
        for depth in range(depths.max(), 0, -1):
            at_depth = depths == depth
            bounds = counts_to_offsets(
                np.concatenate([repeats[at_depth], class_repeats])
            )
            edges = np.union1d(bounds // width, -(-bounds // width))
            runs = (
                np.searchsorted(
                    bounds, edges[:-1, None] * width + np.arange(width), "right"
                )
                - 1
            )
            child_weights = np.concatenate([weights[at_depth], class_weights, [0]])[
                runs
            ]
            class_weights = child_weights.sum(axis=1)
            class_repeats = np.diff(edges)
            with np.errstate(divide="ignore"):
                logits = np.log(child_weights / class_weights[:, None]).astype(
                    np.float32
                )
            first_rank = repeats[depths < depth].sum()
            prior_rows = len(self.prior_logits) + np.arange(len(logits))
            self.prior_logits = np.concatenate([self.prior_logits, logits])
            self._levels.append(
                _Level(
                    first_rank, repeats[at_depth].sum(), num_classes, edges, prior_rows
                )
            )
            num_classes += edges[-1]

    def choices(self, ranks: np.ndarray) -> PathSteps:
        """Return the tree path for each rank. Words are identified by their index in ``ranks``."""
        order = stable_argsort(ranks)
        ranks = ranks[order]
        steps, class_ids, stop = [], ranks[:0], len(ranks)
        for level in self._levels:
            start = np.searchsorted(ranks, level.first_rank)
            positions = np.concatenate(
                [ranks[start:stop] - level.first_rank, class_ids + level.words]
            )
            class_ids, child_indices = np.divmod(positions, self._width)
            bounds = class_ids.searchsorted(level.edges)
            prior_rows = level.priors.repeat(bounds[1:] - bounds[:-1])
            steps.append(
                (
                    order[start:],
                    class_ids + level.first_class,
                    child_indices,
                    prior_rows,
                )
            )
            stop = start
        return PathSteps(*map(np.concatenate, zip(*steps)))


def _compute_depths(width: int, weights: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Return Shannon code lengths, reduced uniformly as far as all words fit under one root."""
    lengths = np.log(weights @ repeats / weights) / np.log(width)
    lengths -= lengths.max() - _MIN_DEPTH
    while True:
        depths = np.maximum(np.ceil(lengths), _MIN_DEPTH).astype(int)
        num_classes = 0
        for depth in range(depths.max(), 0, -1):
            num_classes = -(-(num_classes + repeats[depths == depth].sum()) // width)
        if num_classes == 1:
            return depths
        lengths += _DEPTH_STEP

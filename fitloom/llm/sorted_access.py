"""Per-shard top-k retrieval using the No Random Access (NRA) algorithm of Fagin, Lotem and Naor (PODS 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Postings read per list in the first round, and the factor by which that number grows each round.
FIRST_DEPTH = 64
DEPTH_GROWTH = 4


class Matches(NamedTuple):
    """Document indices in descending score order, their exact scores, and the number of postings read."""

    places: np.ndarray
    scores: np.ndarray
    postings_read: int


@dataclass(frozen=True)
class ImpactLists:
    """Posting lists in descending impact order.

    List i spans ``bounds[i]:bounds[i + 1]``. ``places`` holds document indices in ``range(documents)``.
    """

    bounds: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    documents: int

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> Matches:
        """Return the top ``k`` documents whose weighted impact sum is at least ``min_score``.

        Ties go to the lower document index. A document's lower bound is the sum of its weighted impacts read so
        far. Its upper bound adds the next weighted impact of each list it has not yet appeared in. A candidate
        is pruned once its upper bound cannot beat the k-th lower bound. A list is scanned while it may still
        contain a candidate, so the bounds of all remaining candidates converge to their exact scores.
        """
        cursors = self.bounds[list_ids]
        ends = self.bounds[list_ids + 1]
        lower = np.zeros(self.documents, np.int64)
        is_candidate = np.ones(self.documents, bool)
        top_docs = seen_docs = seen_lists = np.empty(0, np.int64)
        is_active, depth = cursors < ends, FIRST_DEPTH
        while is_active.any():
            read_counts = np.minimum(ends - cursors, depth) * is_active
            source_lists = np.repeat(np.arange(len(list_ids)), read_counts)
            cursors = cursors + read_counts
            depth = min(depth * DEPTH_GROWTH, self.documents)
            postings = (
                np.arange(len(source_lists))
                + (cursors - read_counts.cumsum())[source_lists]
            )
            candidate_hits = np.flatnonzero(is_candidate[self.places[postings]])
            doc_indices = self.places[postings[candidate_hits]]
            source_lists = source_lists[candidate_hits]
            np.add.at(
                lower,
                doc_indices,
                weights[source_lists] * self.impacts[postings[candidate_hits]],
            )
            seen_docs = np.append(seen_docs, doc_indices)
            seen_lists = np.append(seen_lists, source_lists)

            next_impacts = (
                weights * self.impacts.take(cursors, mode="clip") * (cursors < ends)
            )
            upper = lower + next_impacts.sum()
            np.subtract.at(upper, seen_docs, next_impacts[seen_lists])
            is_candidate &= upper >= min_score
            top_docs = _top_k(np.flatnonzero(is_candidate), lower, k)
            if len(top_docs) == k:
                is_candidate &= upper >= lower[top_docs[-1]] + (
                    np.arange(self.documents) > top_docs[-1]
                )

            retained = np.flatnonzero(is_candidate[seen_docs])
            seen_docs = seen_docs[retained]
            seen_lists = seen_lists[retained]
            is_active = (next_impacts > 0) & (
                np.bincount(seen_lists, minlength=len(list_ids))
                < np.count_nonzero(is_candidate)
            )
        return Matches(
            top_docs, lower[top_docs], int((cursors - self.bounds[list_ids]).sum())
        )


def _top_k(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    if len(places) > k:
        places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]

"""Where two aligned texts agree for long enough."""

from __future__ import annotations

import numpy as np


def alike_spans(same: np.ndarray, words: int, equal: int, share: float, cost: int) -> list[tuple[int, int]]:
    """Spans of at least so many words and equal words, with at least that share of them equal.

    ``same`` tells which words are equal.  Of each stretch the span that scores best is taken, at ``cost`` for a word
    that differs; where that one has too few equal words, the longest one that has enough.  The rest on both sides is
    searched in turn, so that a stretch is given up only if no span of it will do.
    """
    found, waiting = [], [(0, len(same))]
    while waiting:
        low, high = waiting.pop()
        at = np.flatnonzero(same[low:high])
        if high - low < words or len(at) < max(1, equal):
            continue
        gain = np.concatenate([[0], np.cumsum(np.where(same[low:high], 1, -cost))])
        end = int((gain - np.minimum.accumulate(gain)).argmax())
        begin = int(gain[:end + 1].argmin())
        n = int(np.count_nonzero(same[low + begin:low + end]))
        if end - begin < words or n < equal or n < share * (end - begin):
            rank = np.arange(len(at))
            lead = rank - share * at  # a span from one equal word to another has its share if this falls by 1 - share at most
            first = np.searchsorted(-np.minimum.accumulate(lead), -(lead + 1 - share + 1e-6))
            sizes = np.where(rank - first + 1 >= equal, at - at[first] + 1, 0)
            last = int(sizes.argmax())
            if sizes[last] < max(1, words):
                continue
            begin, end = int(at[first[last]]), int(at[last]) + 1
        found.append((low + begin, low + end))
        waiting += [(low, low + begin), (low + end, high)]
    return sorted(found)

"""Two-stage suffix sorting in numpy."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(data: bytes, begins: np.ndarray, ends: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Some suffixes of several texts in one buffer, in order.

    Text k is ``data[begins[k]:stops[k]]``; its suffixes that begin before
    ``ends[k]`` are returned.  They are ordered as far as their text reaches from
    the last of these beginnings, which is all that callers may compare.

    A suffix that is smaller than the one after it is sorted directly.  The
    others follow from one scan over the buckets of first bytes: the suffixes of
    a bucket, taken in order, put those that begin one byte earlier in order.
    """
    text = np.frombuffer(data, np.uint8)
    step = np.zeros(len(text), np.int8)  # 1: smaller than the next suffix
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[stops - 1] = 1  # nothing follows the last byte of a text: it is sorted directly
    known = np.flatnonzero(step)
    direct = np.zeros(len(text), bool)
    direct[:known[-1] + 1] = np.repeat(step[known] > 0, np.diff(np.concatenate([[-1], known])))
    # Beyond the last wanted suffix, those up to the next direct one are needed to place it.
    anchors = np.flatnonzero(direct)
    reach = anchors[np.searchsorted(anchors, ends - 1)] + 1
    wanted = np.zeros(len(text) + 1, np.int32)
    np.add.at(wanted, begins, 1)
    np.add.at(wanted, reach, -1)
    wanted = wanted[:-1].cumsum() > 0
    chosen = np.flatnonzero(wanted & direct)
    limit = stops[np.searchsorted(stops, chosen, side="right")]
    slices = [data[a:b] for a, b in zip(chosen.tolist(), limit.tolist())]
    chosen = chosen[sorted(range(len(slices)), key=slices.__getitem__)]
    first = np.searchsorted(text[chosen], np.arange(257))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        induced = pending[byte]
        more = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        while len(more := more[more > 0] - 1):  # runs of one byte are induced within their own bucket
            more = more[wanted[more] & ~direct[more] & (text[more] == byte)]
            induced.append(more)
        bucket = np.concatenate([*induced, chosen[first[byte]:first[byte + 1]]])
        order.append(bucket)
        earlier = bucket[bucket > 0] - 1
        earlier = earlier[wanted[earlier] & ~direct[earlier] & (text[earlier] > byte)]
        letters = text[earlier]
        for letter in np.unique(letters):
            pending[letter].append(earlier[letters == letter])
    order = np.concatenate(order)
    owner = np.searchsorted(begins, order, side="right") - 1
    return order[order < ends[owner]]


def repeated_beginnings(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Of sorted suffixes, those that share ``length`` bytes with a neighbour."""
    at = order.tolist()
    same = np.array([data[a:a + length] == data[b:b + length] for a, b in zip(at, at[1:])], bool)
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order

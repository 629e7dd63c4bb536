"""DartMinHash: weighted minwise signatures whose cost follows the darts kept, not the signature size.

Every element owns a strip as wide as its weight. Hashed darts land on the strip at times that
depend on the element alone; a text looks only at darts that land before its own deadline, which
is set so that all its strips together catch about k ln k + 2k darts. Each dart belongs to one of
k coordinates, and the earliest dart of a coordinate is its signature value. Two texts agree at a
coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from ballotlake.llm.text_arrays import mix, repeated, with_salt

_STEP = np.uint64(0xD1B54A32D192ED03)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper bits of hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def _throw(strips: np.ndarray, widths: np.ndarray, docs: np.ndarray, deadlines: np.ndarray):
    """All darts on the strips before the deadline of their text: dart hash, time and text."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    darts, times = mix(strips + _STEP), np.zeros(len(strips))
    while len(darts):
        times = times - np.log(_uniform(darts))
        early = times < deadlines[docs]
        darts, times, docs, widths = darts[early], times[early], docs[early], widths[early]
        on_strip = _uniform(mix(darts ^ _STEP)) <= widths  # a part of a strip catches only its share
        found.append((darts[on_strip], times[on_strip], docs[on_strip]))
        darts = mix(darts + _STEP)
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [strips, times, docs]


def unit_strips(elements: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One strip of width 1 for each occurrence of an element in its text: weights are counts."""
    keys = with_salt(elements, docs)
    twice, _ = repeated(keys)
    nth = np.zeros(len(keys), np.uint64)
    many = np.flatnonzero(twice)
    if len(many):
        order = many[np.argsort(keys[many], kind="stable")]
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        run = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        nth[order] = run.astype(np.uint64)
    return mix(elements + nth * _STEP)


def signatures(strips: np.ndarray, docs: np.ndarray, n_docs: int, k: int, widths: np.ndarray | None = None) -> np.ndarray:
    """An (n_docs, k) array of signature values; a text without strips has only zeros.

    strips: hashes of unit strips; docs: their text, ascending; widths: at most 1, for fractional weights.
    """
    widths = np.ones(len(strips)) if widths is None else widths
    out = np.zeros((n_docs, k), np.uint64)
    weight = np.bincount(docs, widths, n_docs)
    deadline = (k * np.log(k) + 2 * k) / np.maximum(weight, 1e-9)
    open_docs = weight > 0
    while open_docs.any():
        use = open_docs[docs]
        darts, times, of = _throw(strips[use], widths[use], docs[use], deadline)
        slot = of * k + (mix(darts) % np.uint64(k)).astype(np.int64)
        order = np.lexsort((times, slot))
        slot, darts = slot[order], darts[order]
        first = np.concatenate([[True], slot[1:] != slot[:-1]]) if len(slot) else np.zeros(0, bool)
        out.reshape(-1)[slot[first]] = darts[first] | np.uint64(1)
        open_docs = open_docs & (out == 0).any(axis=1)
        deadline = deadline * 2  # an empty coordinate waits for later darts; earlier ones stay the earliest
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of `rows` signature values."""
    n, k = signature.shape
    parts = signature.reshape(n, k // rows, rows)
    total = np.broadcast_to(np.arange(k // rows, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        total = mix(total * _STEP + parts[:, :, i])
    return total

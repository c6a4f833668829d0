"""Exact links among a bounded block of items, given as a link matrix."""

from __future__ import annotations

import numpy as np


def forest(links: np.ndarray) -> np.ndarray:
    """For each item of a symmetric link matrix, the smallest item that it reaches."""
    n = len(links)
    label = np.arange(n)
    while True:
        near = np.minimum(label, np.where(links, label[None, :], n).min(axis=1, initial=n))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def shared_counts(sets: list[np.ndarray], often: int = 32) -> np.ndarray:
    """How many elements each two of the sets have in common.

    Elements that many sets hold are counted by a matrix product, the others
    by lining up each element's holders.
    """
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    element = np.concatenate(sets) if m else np.zeros(0, np.uint64)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], element[1:] != element[:-1]))) if len(element) else np.zeros(0, int)
    df = np.diff(np.append(start, len(element)))
    each = np.repeat(df, df)
    out = np.zeros((m, m), np.float32)
    heavy = each > often
    rank = np.cumsum(df > often)[np.repeat(np.arange(len(df)), df)[heavy]] - 1
    who = owner[heavy]
    for lo in range(0, int(rank[-1]) + 1 if len(rank) else 0, 2048):
        a, b = np.searchsorted(rank, (lo, lo + 2048))
        held = np.zeros((m, min(2048, int(rank[-1]) + 1 - lo)), np.float32)
        held[who[a:b], rank[a:b] - lo] = 1
        out += held @ held.T
    light = (each > 1) & ~heavy
    element, owner = element[light], owner[light]
    code = [owner[:-k][same] * m + owner[k:][same] for k in range(1, min(often, len(owner)))
            if (same := element[k:] == element[:-k]).any()]
    if code:
        pair, times = np.unique(np.concatenate(code), return_counts=True)
        out[pair // m, pair % m] += times
        out[pair % m, pair // m] += times
    return out

"""Hashed character n-grams of whole texts, counted or averaged block by block in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes handled at once; keeps the working arrays in cache and memory flat for texts of any length.
BLOCK = 1 << 18


def _blocks(texts: Sequence[str | None], sizes: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: documents in it, where the windows of each begin and end, and a bucket per window and size.

    Texts are lower-cased and framed by one space, so that word ends count.
    Windows never reach into the next document.
    """
    gap = b" " * (max(sizes) + 1)
    parts = [b" " + (t.lower() if isinstance(t, str) else "").encode("utf-8", "surrogatepass") for t in texts]
    flat = np.frombuffer(gap.join([*parts, b""]), dtype=np.uint8)
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + len(gap))[:-1]))
    ends = starts + lengths
    for at in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        stop = min(at + BLOCK, int(ends[-1]))
        here = np.flatnonzero((starts < stop) & (ends > at))
        if not len(here):
            continue
        chunk = flat[at : stop + max(sizes) - 1].astype(np.uint32)
        rolling, buckets = np.zeros(stop - at, dtype=np.uint32), []
        for n in range(1, max(sizes) + 1):
            rolling = rolling * np.uint32(0x01000193) + chunk[n - 1 : n - 1 + stop - at] + np.uint32(n)
            if n in sizes:
                buckets.append((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
        yield here, np.stack([np.maximum(starts[here], at) - at, np.minimum(ends[here], stop) - at]), np.stack(buckets)


def bag(text: str | None, sizes: Sequence[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text's n-grams, and the share of all its n-grams that fall into each."""
    counts: dict[str, np.ndarray] = {"n": np.zeros(1 << bits, dtype=np.int64)}
    for _, (a, b), buckets in _blocks([text], sizes, bits):
        counts["n"] += np.bincount(buckets[:, a[0] : b[0]].ravel(), minlength=1 << bits)
    found = np.flatnonzero(counts["n"])
    return found.astype(np.int32), (counts["n"][found] / max(1, counts["n"].sum())).astype(np.float32)


def average(texts: Sequence[str | None], table: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Per text the mean of the table rows of all its n-grams: (texts, columns), for a table of (columns, buckets)."""
    bits = table.shape[1].bit_length() - 1
    total, count = np.zeros((len(texts), table.shape[0])), np.zeros(len(texts))
    for docs, spans, buckets in _blocks(texts, sizes, bits):
        count[docs] += (spans[1] - spans[0]) * len(sizes)
        edges = spans.T.ravel()
        for k, row in enumerate(table):
            values = row[buckets[0]]
            for b in buckets[1:]:
                values = values + row[b]
            # One more value lets the last span end at the block's end; every other sum is a gap between texts.
            total[docs, k] += np.add.reduceat(np.append(values, np.float32(0)), edges, dtype=np.float64)[::2]
    return total / np.maximum(count, 1)[:, None]


class Bags:
    """The bags of a training sample as a sparse matrix with products in both directions."""

    def __init__(self, texts: Sequence[str | None], sizes: Sequence[int], bits: int):
        found = [bag(t, sizes, bits) for t in texts]
        self.rows = np.concatenate([[0], np.cumsum([len(i) for i, _ in found])[:-1]]).astype(np.int64)
        idx, self.share = np.concatenate([i for i, _ in found]), np.concatenate([s for _, s in found])
        self.features, self.idx = np.unique(idx, return_inverse=True)
        doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(i) for i, _ in found])
        order = np.argsort(self.idx, kind="stable")
        self.doc_by_feature, self.share_by_feature = doc[order], self.share[order]
        self.columns = np.searchsorted(self.idx[order], np.arange(len(self.features)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """(documents, k) from one row of weights per known feature."""
        return np.stack([np.add.reduceat(w[self.idx] * self.share, self.rows) for w in weights.T.astype(np.float32)], axis=1)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """(features, k) from one row of errors per document."""
        return np.stack([np.add.reduceat(e[self.doc_by_feature] * self.share_by_feature, self.columns)
                         for e in errors.T.astype(np.float32)], axis=1)

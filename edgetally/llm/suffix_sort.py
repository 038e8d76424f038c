"""Per-task steps of the suffix sort: extract anchored suffixes from texts and sort a single bucket of them.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the start of its eight-byte substring with
the smallest hash (a minimizer: Roberts et al., 2004). The anchor depends only on the window's contents, so equal
windows have their anchors at the same offset, and neighbouring windows usually share one. A *record* is the suffix
at an anchor plus the preceding text, both trimmed to the windows that share that anchor.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SYMBOL_BYTES = 8
"""Suffixes are compared one machine word at a time."""

_LEADING_BYTES = 24
_WINDOWS_AT_ONCE = 2**16
_POSITION_BITS = np.uint64(2**20 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def multikey_ranks(
    data: np.ndarray, starts: np.ndarray, length: int, within: np.ndarray | None = None
) -> np.ndarray:
    """Rank the ``length``-byte substrings at ``starts``. Each rank is the number of substrings that sort earlier.

    Uses multikey quicksort (Bentley and Sedgewick, 1997), vectorised over all unsorted partitions: each is split three
    ways around a random pivot symbol, and only the equal partition advances to the next symbol. ``within`` continues
    an earlier sort by acting as the primary sort key.
    """
    symbols = np.ndarray(
        max(len(data) - SYMBOL_BYTES + 1, 0), ">u8", data, strides=(1,)
    )
    count = len(starts)
    ranks = (
        np.zeros(count, np.int64)
        if within is None
        else np.searchsorted(np.sort(within), within)
    )
    pivots = np.empty(count, np.uint64)
    active = np.random.default_rng(count).permutation(count)
    partition = ranks[active]
    start = starts[active]
    depth = np.zeros(count, np.int64)
    while len(active):
        symbol = symbols[start + np.minimum(depth, length - SYMBOL_BYTES)].astype(
            np.uint64
        )
        pivots[partition] = symbol
        pivot = pivots[partition]
        ge_pivot = symbol >= pivot
        gt_pivot = symbol > pivot
        subpartition = 3 * partition + ge_pivot + gt_pivot
        sizes = np.bincount(subpartition, minlength=3 * count)
        partition = (
            partition
            + ge_pivot * sizes[3 * partition]
            + gt_pivot * sizes[3 * partition + 1]
        )
        depth += SYMBOL_BYTES * (ge_pivot & ~gt_pivot)
        is_unsorted = (sizes[subpartition] > 1) & (depth < length)
        if not is_unsorted.all():
            ranks[active] = partition
            active = active[is_unsorted]
            partition = partition[is_unsorted]
            start = start[is_unsorted]
            depth = depth[is_unsorted]
    return ranks


class Suffixes:
    """Builds and sorts suffix records for a fixed window length."""

    def __init__(self, length: int):
        self.length = length
        self.leading = min(_LEADING_BYTES, length)
        self.reach = length - self.leading
        # ``text`` has the anchor at offset ``reach`` and is zeroed outside the windows, which start at offsets
        # ``first`` through ``last``. ``origin`` is the position of ``text[0]`` in the document.
        content_fields = [
            ("text", "u1", (self.reach + length,)),
            ("first", "<u2"),
            ("last", "<u2"),
        ]
        self.content_bytes = np.dtype(content_fields).itemsize
        self.record = np.dtype(
            [*content_fields, ("doc", "<i8"), ("variant", "<i8"), ("origin", "<i4")]
        )

    def records(
        self, documents: Sequence[tuple[int, int, bytes]]
    ) -> Iterator[np.ndarray]:
        """Yield records that together cover each window of the ``(doc, variant, text)`` documents exactly once."""
        doc_ids, variants, texts = zip(*documents)
        doc_ids = np.array(doc_ids, np.int64)
        variants = np.array(variants, np.int64)
        doc_offsets = np.cumsum([0, *map(len, texts)])
        window_stops = np.maximum(doc_offsets[1:] - self.length + 1, doc_offsets[:-1])
        split_points = np.union1d(doc_offsets, window_stops)
        data = np.frombuffer(
            b"".join([bytes(self.reach), *texts, bytes(self.length)]), np.uint8
        )
        contexts = sliding_window_view(data, self.reach + self.length)
        offsets = (
            np.arange(self.reach + self.length) - np.arange(self.reach + 1)[:, None]
        )
        start_masks = (offsets >= 0).view(np.uint8)
        end_masks = (offsets < self.length).view(np.uint8)

        num_windows = doc_offsets[-1] - self.length + 1
        for batch_start in range(0, num_windows, _WINDOWS_AT_ONCE):
            batch_end = min(batch_start + _WINDOWS_AT_ONCE, num_windows)
            anchors = self._anchors(
                data[self.reach + batch_start :], batch_end - batch_start
            )
            is_record_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            is_record_start[
                split_points[
                    slice(*np.searchsorted(split_points, [batch_start, batch_end]))
                ]
                - batch_start
            ] = True
            first = np.flatnonzero(is_record_start) + batch_start
            last = np.append(first[1:], batch_end) - 1
            doc_idx = np.searchsorted(doc_offsets, first, side="right") - 1
            is_within_doc = first < window_stops[doc_idx]
            first = first[is_within_doc]
            last = last[is_within_doc]
            doc_idx = doc_idx[is_within_doc]
            anchor = anchors[first - batch_start] + batch_start
            batch = np.empty(len(anchor), self.record)
            batch["first"], batch["last"] = (
                first - anchor + self.reach,
                last - anchor + self.reach,
            )
            batch["text"] = (
                contexts[anchor]
                * start_masks[batch["first"]]
                * end_masks[batch["last"]]
            )
            batch["doc"], batch["variant"] = doc_ids[doc_idx], variants[doc_idx]
            batch["origin"] = anchor - self.reach - doc_offsets[doc_idx]
            yield batch

    def sort_keys(self, records: np.ndarray) -> np.ndarray:
        """Return each suffix's prefix salted with a hash of its position, so that splitters can divide a hot key."""
        salt = (records["doc"] ^ records["variant"]).view(np.uint64) * _GOLDEN_RATIO
        salt = ((salt + records["origin"].astype(np.uint64)) * _GOLDEN_RATIO).astype(
            ">u8"
        )
        prefixes = records["text"][:, self.reach : self.length]
        keys = np.concatenate(
            [prefixes, salt.view(np.uint8).reshape(-1, SYMBOL_BYTES)], axis=1
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def sort_bucket(
        self, records: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
        """Yield runs of windows as ``(record indices, first offsets, last offsets, is_duplicate)``.

        Duplicates have an earlier occurrence within the bucket. The rest are single windows that are first occurrences
        here but have the bucket's smallest or largest prefix, so a neighbouring bucket may hold an earlier one.
        """
        data = records.view(np.uint8)
        record_offsets = np.arange(len(records)) * self.record.itemsize
        prefix_ranks = multikey_ranks(data, record_offsets + self.reach, self.leading)
        at_boundary = (prefix_ranks == 0) | (prefix_ranks == prefix_ranks.max())
        first = records["first"].astype(np.int32)
        last = records["last"].astype(np.int32)

        def filter_candidates(indices: np.ndarray) -> np.ndarray:
            return indices[
                at_boundary[indices]
                | (np.bincount(prefix_ranks[indices])[prefix_ranks[indices]] > 1)
            ]

        candidates = filter_candidates(np.arange(len(records)))
        positions = np.array(
            [records[name][candidates] for name in ("origin", "variant", "doc")]
        )
        order = np.lexsort(positions)
        candidates, positions = candidates[order], positions[:, order]
        position_ranks = np.zeros(len(records), np.int64)
        position_ranks[candidates[1:]] = np.cumsum(
            (positions[:, 1:] != positions[:, :-1]).any(axis=0)
        )

        def split_first_and_duplicates(
            indices: np.ndarray, offset: int, length: int
        ) -> tuple[np.ndarray, np.ndarray]:
            ranks = multikey_ranks(
                data, record_offsets[indices] + offset, length, prefix_ranks[indices]
            )
            _, first_idx, group_ids = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            return (
                indices[np.sort(first_idx)],
                indices[
                    position_ranks[indices]
                    > position_ranks[indices[first_idx]][group_ids]
                ],
            )

        # Most duplicates are whole records. Only distinct records that share a prefix are compared window by window.
        candidates, duplicate_records = split_first_and_duplicates(
            candidates, 0, self.content_bytes
        )
        yield duplicate_records, first[duplicate_records], last[duplicate_records], True
        candidates = filter_candidates(candidates)
        duplicate_flags = np.zeros((len(records), self.reach + 3), np.int8)
        for offset in range(self.reach + 1):
            window_candidates = filter_candidates(
                candidates[(first[candidates] <= offset) & (offset <= last[candidates])]
            )
            first_seen, duplicates = split_first_and_duplicates(
                window_candidates, offset, self.length
            )
            duplicate_flags[duplicates, offset + 1] = 1
            first_seen = first_seen[at_boundary[first_seen]]
            yield first_seen, np.full(len(first_seen), offset), np.full(
                len(first_seen), offset
            ), False
        transitions = np.diff(duplicate_flags[candidates])
        (candidate_idx, run_starts), (_, run_ends) = np.nonzero(
            transitions > 0
        ), np.nonzero(transitions < 0)
        yield candidates[candidate_idx], run_starts, run_ends - 1, True

    def _anchors(self, data: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the anchors of the first ``num_windows`` windows, using a sliding minimum over doubling spans."""
        num_positions = self.reach + 1
        min_hashes = (
            np.ndarray(num_windows + self.reach, "<u8", data, strides=(1,))
            * _GOLDEN_RATIO
        )
        min_hashes &= ~_POSITION_BITS
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        span = 1
        while span < num_positions:
            step = min(span, num_positions - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return (min_hashes & _POSITION_BITS).view(np.int64)

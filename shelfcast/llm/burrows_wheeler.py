"""Find long repeated substrings in a block of strings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward extension of BWT intervals. The search stops at the minimum repeat length,
so any entry still unset marks a repeat. See Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

from collections.abc import Sequence

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_SYMBOLS = 2**POSITION_BITS
END = 0
SEPARATOR = 1
FIRST_BYTE = 2
ALPHABET = 258
SYMBOLS_PER_KEY = 5


def find_repeated_spans(
    strings: Sequence[bytes], min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of spans covered by ``min_length``-byte repeats."""
    sizes = np.array(list(map(len, strings)), np.int64)
    data = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + FIRST_BYTE
    symbols = np.append(
        np.insert(data, sizes_to_offsets(sizes)[1:], SEPARATOR), np.uint16(END)
    )
    suffix_array = build_suffix_array(symbols)
    meets_min_length = (
        build_lcp_array(symbols[suffix_array - 1], min_length) == min_length
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array[meets_min_length[:-1] | meets_min_length[1:]]] = True

    # A prefix within a single string contains no separator, so neither does its duplicate.
    offsets = sizes_to_offsets(sizes + 1)[:-1]
    starts = concat_ranges(offsets, np.maximum(sizes - min_length + 1, 0))
    starts = starts[is_repeated[starts]]
    is_run_start = run_start_mask(starts - np.arange(len(starts)))
    span_starts = starts[is_run_start]
    span_ends = starts[np.roll(is_run_start, -1)] + min_length
    string_indices = offsets.searchsorted(span_starts, "right") - 1
    return (
        string_indices,
        span_starts - offsets[string_indices],
        span_ends - offsets[string_indices],
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The input must end in a unique ``END`` sentinel."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, SYMBOLS_PER_KEY))
    for offset in range(SYMBOLS_PER_KEY):
        keys = keys * ALPHABET + padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    slots = suffixes = np.arange(size)
    prefix_length = SYMBOLS_PER_KEY
    while len(suffixes):
        packed = np.sort(keys << POSITION_BITS | suffixes)
        suffix_array[slots] = suffixes = packed & (MAX_SYMBOLS - 1)
        is_run_start = run_start_mask(packed >> POSITION_BITS)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << POSITION_BITS | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array from a BWT, with values capped at ``max_lcp`` and 0 at both ends.

    The queue holds the row intervals of substrings of the current length. Prepending a symbol
    LF-maps its first and last occurrence in an interval to a new interval. If no shorter
    substring's interval ended at the same boundary, the LCP there is exactly the current length.
    """
    size = len(bwt)
    rows = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[rows] = np.arange(size)
    is_run_start = run_start_mask(bwt[rows])
    prev_occurrence = np.where(is_run_start, -1, np.roll(rows, 1))[lf_mapping]
    next_occurrence = np.where(np.roll(is_run_start, -1), size, np.roll(rows, -1))[
        lf_mapping
    ]

    bucket_offsets = np.append(np.flatnonzero(is_run_start), size)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[bucket_offsets] = 0
    starts = bucket_offsets[:-1]
    ends = bucket_offsets[1:]
    for length in range(1, max_lcp):
        widths = ends - starts
        interval_rows = concat_ranges(starts, widths)
        first_rows = interval_rows[
            prev_occurrence[interval_rows] < np.repeat(starts, widths)
        ]
        last_rows = interval_rows[
            next_occurrence[interval_rows] >= np.repeat(ends, widths)
        ]
        # Intervals at the same depth are disjoint, so sorting aligns each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp

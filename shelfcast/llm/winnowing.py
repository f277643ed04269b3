"""Document fingerprinting with the winnowing algorithm.

Each n-gram of ``gram`` code points is hashed, and the minimum of each sliding ``window`` of hashes
is selected, taking the rightmost on ties. Texts with a common substring of ``gram + window - 1``
code points are guaranteed to share a selected hash, and its positions locate the match. The
expected density is about ``2 / (window + 1)``. See Schleimer, Wilkerson and Aiken, "Winnowing:
Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sizes_to_offsets, run_start_mask
from shelfcast.llm.documents import sanitize_text
from shelfcast.llm.hashing import RollingHash, sliding_window_min

GRAM = 16
WINDOW = 49
# Outside the Unicode range, so padding cannot make two different texts equal.
PADDING = 0x110000


def fingerprint(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Return a struct of the selected ``hashes`` and their zero-based code point ``positions``.

    A text shorter than ``gram`` is treated as one n-gram, and fewer than ``window`` n-grams as one
    window. Null and empty texts have empty fingerprints. The result depends only on the text.
    """
    if min(gram, window) < 1:
        raise ValueError("gram and window must be at least 1")

    @F.arrow_udf("positions array<int>, hashes array<long>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        hasher = RollingHash(gram, window)
        positions, hashes = zip(*(winnow(text.as_py(), hasher) for text in texts))
        offsets = sizes_to_offsets(list(map(len, positions))).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(v))
            for v in (positions, hashes)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["positions", "hashes"])

    return winnow_texts(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = left["hashes"]
    right_hashes = right["hashes"]
    intersection = F.array_intersect(left_hashes, right_hashes)
    union = F.array_union(left_hashes, right_hashes)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def compare_texts(
    df: DataFrame,
    other_columns: Mapping[str, str],
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Compare each row's ``text`` with the text in ``other_columns`` by fingerprint.

    Adds ``fingerprint``, plus ``NAME_fingerprint`` and the Jaccard similarity ``near_NAME`` for
    each ``NAME: column`` entry, replacing any columns with those names. Rows are processed
    independently, so null ids and duplicate rows pass through and there is no shuffle.
    """
    text_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in other_columns.items()
    }
    fingerprints = {
        name: fingerprint(column, gram, window) for name, column in text_columns.items()
    }
    similarities = {
        f"near_{name}": jaccard_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in other_columns
    }
    return df.withColumns(fingerprints).withColumns(similarities)


def build_fingerprint_postings(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Return one row of ``doc_id``, ``position`` and ``hash`` per selected hash.

    Join a passage's postings to those of a corpus on ``hash`` to find where it is quoted.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint("text", gram, window).alias("selected")
    )
    pairs = F.arrays_zip("selected.positions", "selected.hashes")
    return fingerprints_df.select("doc_id", F.inline(pairs).alias("position", "hash"))


def winnow(text: str, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's selected positions in ascending order, and the corresponding hashes."""
    if not text:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(code_points) < hasher.gram:
        code_points = np.pad(
            code_points, (0, hasher.gram - len(code_points)), constant_values=PADDING
        )
    positions, selected_hashes = [], []
    for start, hashes in hasher.stretches(code_points):
        min_indices = find_rightmost_minima(hashes, min(hasher.window, len(hashes)))
        positions.append(start + min_indices)
        selected_hashes.append(hashes[min_indices])
    positions = np.concatenate(positions)
    selected_hashes = np.concatenate(selected_hashes)
    dedup_mask = run_start_mask(positions)
    return positions[dedup_mask].astype(np.int32), selected_hashes[dedup_mask].view(
        np.int64
    )


def find_rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions that are the rightmost minimum of at least one sliding window.

    The selection changes only when the minimum changes or the incoming hash equals it. A window
    needs to be scanned only when its minimum changes to a hash other than the incoming one.
    """
    minima = sliding_window_min(hashes, window)
    incoming_is_min = hashes[window - 1 :] == minima
    changed_windows = np.flatnonzero(run_start_mask(minima) | incoming_is_min)
    positions = changed_windows + window - 1
    needs_scan = ~incoming_is_min[changed_windows]
    positions[needs_scan] -= hashes[
        positions[needs_scan, None] - np.arange(window)
    ].argmin(axis=1)
    return positions

"""Find similar titles with locality-sensitive hashing, at a fixed cost per title and band.

In each *band*, a seeded weighted MinHash orders a title's terms, with higher-weight terms tending
to come first. Similar titles often share their leading terms, so sorting by this sketch places
them close together (Bawa et al., "LSH Forest", 2005). The sorted titles are split into small
blocks and scored exactly within each. A common term therefore creates no oversized bucket: the
subsequent terms subdivide its titles.

In a larger catalog, similar titles sort further apart. Adding a band compensates with the fewest
comparisons, but shuffles every title again, whereas widening the blocks adds no shuffle. The band
count is therefore increased once, and the block width is then set to the minimum that keeps the
miss rate within half of the allowed rate. The miss rate is measured on a sample of the probes
(query vectors), using an exact search against all titles as ground truth. Further bands are only
added if even the widest blocks miss the target.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.numbering import number_rows
from shelfcast.operators.similarity import Search, keep_top_matches
from shelfcast.runtime import run_in_parallel, input_bytes, task_count_for_bytes
from shelfcast.sources.scratch import stage

# Sketch length: titles are sorted by this many leading terms, with ties broken by a hash.
DECIMAL_PLACES = 6


@dataclass(frozen=True)
class HashedSearch(Search):
    """Approximate search that achieves at least ``recall``, measured on ``audited`` sampled probes.

    Every title is hashed and queried, and all reported similarities are exact.
    """

    recall: float = 0.9
    bands: int = 12
    block_size: int = 64
    audited: int = 1_000
    max_block_size: int = 2**14

    def _best_matches(
        self, vectors: DataFrame, probes: DataFrame, top_k: int
    ) -> DataFrame:
        vectors, num_bands = stage(vectors), self.bands
        exact_matches, positions = run_in_parallel(
            vectors.sparkSession,
            lambda: stage(self._audit(vectors, probes, top_k)),
            lambda: self._positions(vectors, 0, self.bands),
        )
        width = self._block_width(positions, exact_matches)
        if width > self.block_size:
            num_bands = math.ceil(num_bands * 1.5)
            positions = positions.union(self._positions(vectors, self.bands, num_bands))
            width = self._block_width(positions, exact_matches)
        best = stage(
            keep_top_matches(self._match_bands(vectors, positions, width, top_k), top_k)
        )
        while self._missed_share(best, exact_matches, top_k) > self._tolerance:
            start_band = num_bands
            num_bands = math.ceil(num_bands * 1.5)
            new_matches = self._match_bands(
                vectors, self._positions(vectors, start_band, num_bands), width, top_k
            )
            best = stage(keep_top_matches(best.unionByName(new_matches), top_k))
        return best

    @property
    def _tolerance(self) -> float:
        return (1 - self.recall) / 2

    def _positions(
        self, vectors: DataFrame, start_band: int, end_band: int
    ) -> DataFrame:
        """Return each id's sort ``position`` for each ``band`` in ``[start_band, end_band)``."""

        def hash_weighted_term(term: Column, weight: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64("band", term), 11) + 1) / 2.0**53
            return F.struct(
                (-F.log(uniform) / (weight * weight)).alias("time"), term.alias("term")
            )

        sketch = F.slice(
            F.sort_array(F.zip_with("terms", "weights", hash_weighted_term))["term"],
            1,
            DECIMAL_PLACES,
        )
        banded = vectors.withColumn(
            "band", F.explode(F.sequence(F.lit(start_band), F.lit(end_band - 1)))
        )
        banded = banded.select("id", "band", sketch.alias("winners"))
        positions = number_rows(
            banded, ["winners", F.xxhash64("band", "id")], within=["band"]
        )
        return positions.select("id", "band", "position")

    def _widths(self) -> Iterator[int]:
        width = self.block_size
        while width < self.max_block_size:
            yield width
            width = min(math.ceil(width * 1.5), self.max_block_size)
        yield width

    def _block_width(self, positions: DataFrame, exact_matches: DataFrame) -> int:
        """Return the smallest width that reaches the target recall, or else the best achievable."""
        probe_positions = positions.join(F.broadcast(exact_matches), "id")
        pair_positions = positions.toDF("match", "band", "other").join(
            F.broadcast(probe_positions), ["match", "band"]
        )
        same_block_pairs = (
            pair_positions.withColumn("width", F.explode(F.lit(list(self._widths()))))
            .filter("position div width = other div width")
            .select("width", "id", "match", "draws")
            .distinct()
        )
        hits_by_width = dict(
            same_block_pairs.groupBy("width").agg(F.sum("draws")).collect()
        )
        total_matches = exact_matches.agg(F.zeroifnull(F.sum("draws"))).first()[0]
        target_hits = min(
            total_matches * (1 - self._tolerance),
            max(hits_by_width.values(), default=0),
        )
        return min(
            (width for width in hits_by_width if hits_by_width[width] >= target_hits),
            default=self.block_size,
        )

    def _match_bands(
        self, vectors: DataFrame, positions: DataFrame, width: int, top_k: int
    ) -> DataFrame:
        block_key = F.xxhash64("band", F.floor(positions.position / width)).alias(
            "term"
        )
        postings = positions.select("id", block_key).join(vectors, "id")
        num_partitions = task_count_for_bytes(
            vectors.sparkSession, self.bands * input_bytes(vectors)
        )
        return self._match_lists(postings, top_k, num_partitions)

    def _audit(self, vectors: DataFrame, probes: DataFrame, top_k: int) -> DataFrame:
        """Return exact matches for sampled probes, with each vector's sample count in ``draws``."""
        sample = probes.orderBy(F.xxhash64("id")).limit(self.audited)
        sample_counts = F.broadcast(
            sample.groupBy("signature").agg(F.count("*").alias("draws"))
        )
        flagged = vectors.join(sample_counts, "signature", "left")
        flagged = flagged.withColumn("probe", F.col("probe") & F.isnotnull("draws"))
        exact_matches = self._others(
            super()._best_matches(flagged, probes, top_k), top_k
        )
        return exact_matches.join(flagged.filter("probe").select("id", "draws"), "id")

    def _missed_share(
        self, best: DataFrame, exact_matches: DataFrame, top_k: int
    ) -> float:
        min_scores = F.broadcast(
            exact_matches.groupBy("id", "draws").agg(F.min("score").alias("lowest"))
        )
        recalled = (
            self._others(best, top_k).join(min_scores, "id").filter("score >= lowest")
        )
        hits = F.zeroifnull(recalled.agg(F.sum("draws")).scalar())
        total_matches = exact_matches.agg(F.sum("draws").alias("due"))
        return total_matches.select(F.zeroifnull(1 - hits / F.col("due"))).first()[0]

    def _others(self, matches: DataFrame, top_k: int) -> DataFrame:
        """Drop self-matches in a self-join, which requests one extra match to allow for them."""
        return matches.filter("id != match") if top_k > self.count else matches

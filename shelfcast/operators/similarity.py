"""Find the most similar catalog titles for each title or request, without comparing all pairs.

A *probe* is a query vector, and ``held`` marks the candidate vectors it is matched against. Four
optimizations reduce the work while keeping the results exact:

1. Identical vectors are queried once, and only their lowest few ids are kept as candidates.
2. With terms ordered rarest first, a term's suffix norm (``tail``) is the norm of the vector from
   that term on. The similarity of two vectors is bounded by the product of their suffix norms at
   their rarest shared term, so each is only indexed under terms whose suffix norm reaches the
   threshold (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). A posting stores
   only that suffix of the vector.
3. Where it saves work, an oversized posting list is split by a pair's second-rarest shared term.
4. A posting list that is still oversized is split into tiles by descending suffix norm. A probe is
   compared with the first tile, and then only with tiles that could still improve its matches.

Each task thus compares blocks of at most ``tile_size`` probes and candidates, and returns only the
top matches per probe. Splitting and tiling replicate postings, so they only apply to lists that
are too large for one task. Every other list is shuffled once and processed within a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.block_matches import SCORE_SCALE, EPSILON, match_blocks
from shelfcast.operators.numbering import number_rows, top_n_per_group
from shelfcast.operators.skew import lookup_join
from shelfcast.runtime import (
    fits_broadcast,
    run_in_parallel,
    input_bytes,
    task_count_for_bytes,
)
from shelfcast.sources.scratch import stage_unless_small, stage

# Rounding tolerance: a pair this far below the threshold may still reach it at six decimals.
_SLACK = 1 / SCORE_SCALE
# Approximate cost of shuffling one vector entry, measured in comparisons.
_ENTRY_COST = 32
# Approximate size of a typical title's postings, as a multiple of its vector size.
_LISTED_COPIES = 4


@dataclass(frozen=True)
class Search:
    """Exact search for up to ``count`` matches with a cosine similarity of at least ``threshold``.

    Matches are ranked by similarity at six decimals, then by ascending id. Inputs are L2-normalized
    TF-IDF weights, with ``id``, ``feature``, ``title_count`` and ``value``. Results have
    ``id``, ``match_rank``, ``match`` and ``similarity``.
    """

    count: int = 5
    threshold: float = 0.5
    tile_size: int = 2**16

    def within(self, weights: DataFrame) -> DataFrame:
        """Find each vector's top matches in the same dataset, excluding self-matches."""
        # Terms unique to one title cannot match. Dropping them lets more vectors be deduplicated.
        vectors = self._vectors(weights.filter(F.col("title_count") > 1))
        top_k = self.count + 1
        role_flags = {"probe": F.col("copy") == 1, "held": F.lit(True)}
        search_vectors = _limit_duplicate_vectors(vectors, top_k).withColumns(
            role_flags
        )
        best = self._best_matches(search_vectors, vectors, top_k)
        return self._ranked(
            _expand_to_duplicates(best, vectors).filter(F.col("id") != F.col("match"))
        )

    def between(
        self, probe_weights: DataFrame, candidate_weights: DataFrame
    ) -> DataFrame:
        """Find each probe's top matches among the candidate vectors."""
        probes, candidates = run_in_parallel(
            probe_weights.sparkSession,
            lambda: self._vectors(probe_weights),
            lambda: self._vectors(candidate_weights),
        )
        vectors = _limit_duplicate_vectors(probes, 1).withColumn("probe", F.lit(True))
        vectors = vectors.unionByName(
            _limit_duplicate_vectors(candidates, self.count).withColumn(
                "probe", F.lit(False)
            )
        )
        best = self._best_matches(
            vectors.withColumn("held", ~vectors.probe), probes, self.count
        )
        return self._ranked(_expand_to_duplicates(best, probes))

    @property
    def _least_score(self) -> int:
        return round(self.threshold * SCORE_SCALE)

    def _vectors(self, weights: DataFrame) -> DataFrame:
        suffix_window = Window.partitionBy("id").orderBy(
            F.desc("title_count"), F.desc("term")
        )
        suffix_norm = F.sqrt(F.sum(F.col("value") * F.col("value")).over(suffix_window))
        entry = F.struct("title_count", "term", "value", "tail")
        return stage(
            weights.withColumn("term", F.xxhash64("feature"))
            .withColumn("tail", suffix_norm)
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(entry)).alias("vector"))
            .filter(self._can_match(F.col("vector")[0]["tail"]))
            .select(
                "id",
                F.unhex(F.md5(F.col("vector").cast("string"))).alias("signature"),
                F.col("vector.term").alias("terms"),
                F.col("vector.value").alias("weights"),
                F.col("vector.tail").alias("tails"),
            )
        )

    def _can_match(self, suffix_norm: Column) -> Column:
        return suffix_norm >= self.threshold - _SLACK

    def _by_term(self, vectors: DataFrame) -> DataFrame:
        """Index each vector under every term that could be the rarest it shares with a match."""
        offset, size = F.col("at"), F.size("terms")
        suffixes = (
            F.slice(name, offset + 1, size).alias(name)
            for name in ("terms", "weights", "tails")
        )
        exploded_norms = F.posexplode(F.filter("tails", self._can_match)).alias(
            "at", "tail"
        )
        term = F.col("terms")[offset].alias("term")
        return vectors.select("*", exploded_norms).select(
            "id", "probe", "held", term, "tail", *suffixes
        )

    def _by_pair(self, postings: DataFrame) -> DataFrame:
        """Reindex postings by their term and each possible second term, or by the term alone."""
        offset, size = F.col("at"), F.size("terms")
        second_term_norms = F.array_append(F.slice("tails", 2, size), 0.0)
        pair_norms = F.transform(
            second_term_norms, lambda norm: F.hypot(F.col("weights")[0], norm)
        )
        exploded_norms = F.posexplode(F.filter(pair_norms, self._can_match)).alias(
            "at", "tail"
        )
        suffixes = (
            F.concat(F.slice(name, 1, 1), F.slice(name, offset + 2, size)).alias(name)
            for name in ("terms", "weights")
        )
        pair_key = F.xxhash64("first", F.get("terms", offset + 1)).alias("term")
        expanded = (
            postings.drop("tail")
            .withColumnRenamed("term", "first")
            .select("*", exploded_norms)
        )
        return expanded.select(
            "id", "probe", "held", "first", pair_key, "tail", *suffixes
        )

    def _crowded(self, postings: DataFrame) -> DataFrame:
        return _count_postings(postings, "term").filter(
            F.col("listed") > self.tile_size
        )

    def _split_crowded(self, postings: DataFrame) -> DataFrame:
        """Split oversized posting lists by term pair where that lowers the estimated cost."""
        hot_terms = stage(self._crowded(postings))
        pair_counts = _count_postings(
            self._by_pair(_join_posting_counts(postings, hot_terms, "inner")),
            "first",
            "term",
        )
        split_cost = F.sum(F.col("comparisons") + _ENTRY_COST * F.col("entries")).alias(
            "split_cost"
        )
        costs = pair_counts.groupBy(F.col("first").alias("term")).agg(split_cost)
        terms_to_split = stage(
            hot_terms.join(costs, "term").filter("split_cost < comparisons")
        )
        with_counts = _join_posting_counts(postings, terms_to_split, "left")
        parts = with_counts.filter("listed IS NULL"), self._by_pair(
            with_counts.filter("listed IS NOT NULL")
        )
        return DataFrame.union(
            *(part.select(postings.drop("tails").columns) for part in parts)
        )

    def _best_matches(
        self, vectors: DataFrame, probes: DataFrame, top_k: int
    ) -> DataFrame:
        postings = self._by_term(vectors)
        num_partitions = task_count_for_bytes(
            vectors.sparkSession, _LISTED_COPIES * input_bytes(vectors)
        )
        if self._crowded(postings).isEmpty():
            return keep_top_matches(
                self._match_lists(postings, top_k, num_partitions), top_k
            )

        postings = self._split_crowded(postings)
        with_counts = _join_posting_counts(
            postings, stage(self._crowded(postings)), "left"
        )
        small_lists = with_counts.filter(F.isnull("listed"))
        oversized_lists = with_counts.filter(F.col("probes") > 0)
        tiles = self._tiles(oversized_lists.filter("held"))
        probe_postings = oversized_lists.filter("probe").select(
            "id", "terms", "weights", "term", "tail"
        )
        first_tile_matches = self._match_tiles(
            probe_postings.withColumn("tile", F.lit(0)), tiles, top_k, num_partitions
        )
        matches = self._match_lists(small_lists, top_k, num_partitions).unionByName(
            first_tile_matches
        )
        best = stage(keep_top_matches(matches, top_k))

        pending_probes = stage(
            _filter_pending_probes(
                probe_postings, tiles, best, top_k, self._least_score
            )
        )
        tile_probes = pending_probes.withColumn(
            "tile", F.explode(F.sequence(F.lit(1), "last_tile"))
        )
        return keep_top_matches(
            best.unionByName(
                self._match_tiles(tile_probes, tiles, top_k, num_partitions)
            ),
            top_k,
        )

    def _match_lists(
        self, postings: DataFrame, top_k: int, num_partitions: int
    ) -> DataFrame:
        blocks = postings.withColumnRenamed("term", "block").repartition(
            num_partitions, "block"
        )
        return match_blocks(
            blocks.sortWithinPartitions("block"), top_k, self._least_score
        )

    def _tiles(self, held: DataFrame) -> DataFrame:
        """Assign each candidate in an oversized posting list to a ``tile``."""
        numbered = number_rows(held, [F.desc("tail"), "id"], within=["term"])
        tile = F.floor(numbered.position / self.tile_size).cast("int").alias("tile")
        return stage(
            numbered.select("id", "terms", "weights", "term", "tail", "probes", tile)
        )

    def _match_tiles(
        self, tile_probes: DataFrame, tiles: DataFrame, top_k: int, num_partitions: int
    ) -> DataFrame:
        """Match probes with tiles by salting the probes and replicating each tile per salt."""
        join_keys = ["term", "tile"]
        probe_counts = stage_unless_small(
            tile_probes.groupBy(*join_keys).agg(F.count("*").alias("visitors"))
        )
        num_salts = F.ceil(F.col("visitors") / self.tile_size)

        def assign_blocks(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
            with_counts = lookup_join(
                df, probe_counts, join_keys, popularity="visitors", spread_by=["id"]
            )
            role_flags = F.lit(is_probe).alias("probe"), F.lit(not is_probe).alias(
                "held"
            )
            block_key = F.xxhash64(*join_keys, "party").alias("term")
            return with_counts.withColumn("party", salt).select(
                block_key, "id", *role_flags, "terms", "weights"
            )

        probes = assign_blocks(tile_probes, F.pmod(F.xxhash64("id"), num_salts), True)
        candidates = assign_blocks(
            tiles, F.explode(F.sequence(F.lit(0), num_salts - 1)), False
        )
        return self._match_lists(probes.union(candidates), top_k, num_partitions)

    def _ranked(self, matches: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            matches, self.count, [F.desc("score"), "match"], ["id"], "match_rank"
        )
        similarity = (ranked.score / SCORE_SCALE).alias("similarity")
        return ranked.select("id", "match_rank", "match", similarity)


def _count_postings(postings: DataFrame, *keys: str) -> DataFrame:
    return postings.groupBy(*keys).agg(
        F.count("*").alias("listed"),
        F.count_if("probe").alias("probes"),
        (F.count_if("probe") * F.count_if("held").cast("double")).alias("comparisons"),
        F.sum(F.size("terms")).alias("entries"),
    )


def _join_posting_counts(postings: DataFrame, counts: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        postings, counts, ["term"], how, popularity="listed", spread_by=["id"]
    )


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the lowest ``count`` ids per distinct vector, with a one-based rank in ``copy``.

    Duplicates are detected from ids and signatures alone, so the vectors are only shuffled if
    there are too many duplicate ids to broadcast.
    """
    top_ids = top_n_per_group(
        vectors.select("id", "signature"), count, ["id"], ["signature"], "copy"
    )
    ranks = vectors.select("id").join(top_ids.drop("signature"), "id", "left")
    duplicates = stage(ranks.fillna(count + 1, ["copy"]).filter("copy > 1"))
    retained = (
        vectors.join(duplicates, "id", "left")
        .fillna(1, ["copy"])
        .filter(F.col("copy") <= count)
    )
    return retained if fits_broadcast(duplicates) else stage(retained)


def _group_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("signature").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def keep_top_matches(matches: DataFrame, count: int) -> DataFrame:
    """Keep each probe's top ``count`` matches, using the max (full) score of duplicate pairs."""
    pairs = (
        matches.repartition("id")
        .groupBy("id", "match")
        .agg(F.max("score").alias("score"))
    )
    return top_n_per_group(
        pairs, count, [F.desc("score"), "match"], ["id"], "place"
    ).drop("place")


def _filter_pending_probes(
    probe_postings: DataFrame,
    tiles: DataFrame,
    best: DataFrame,
    top_k: int,
    min_score: int,
) -> DataFrame:
    """Return probes whose matches later tiles could improve, with the ``last_tile`` to search.

    A tile must be able to outscore the probe's worst match, or tie it with a lower id. The
    tiebreak rule limits a large group of equally similar near-duplicates to one tile.
    """
    worst_matches = (
        best.groupBy("id")
        .agg(
            F.max(_match_sort_key(best.score, best.match)).alias("weakest"),
            F.count("*").alias("found"),
        )
        .filter(F.col("found") == top_k)
    )
    # Group tiles by max suffix norm at three decimals to keep each term's array of bounds small.
    tile_bounds = (
        tiles.filter(tiles.tile > 0)
        .groupBy("term", "probes", "tile")
        .agg(F.max("tail").alias("longest_tail"), F.min("id").alias("lowest_id"))
        .groupBy("term", "probes", F.round("longest_tail", 3))
        .agg(
            F.max("longest_tail").alias("longest_tail"),
            F.min("lowest_id").alias("lowest_id"),
            F.max("tile").alias("tile"),
        )
        .groupBy("term", "probes")
        .agg(
            F.collect_list(F.struct("longest_tail", "lowest_id", "tile")).alias("steps")
        )
    )

    def can_improve_matches(tile_group: Column) -> Column:
        upper_bound = F.floor(
            (tile_group.longest_tail * F.col("tail") + EPSILON) * SCORE_SCALE + 0.5
        )
        improves = F.isnull("weakest") | (
            _match_sort_key(upper_bound, tile_group.lowest_id) < F.col("weakest")
        )
        return (upper_bound >= min_score) & improves

    scored_probes = probe_postings.join(worst_matches, "id", "left")
    return (
        lookup_join(
            scored_probes,
            stage_unless_small(tile_bounds),
            ["term"],
            popularity="probes",
            spread_by=["id"],
        )
        .withColumn(
            "last_tile", F.array_max(F.filter("steps", can_improve_matches).tile)
        )
        .filter(F.isnotnull("last_tile"))
        .select("id", "terms", "weights", "term", "last_tile")
    )


def _match_sort_key(score: Column, match: Column) -> Column:
    """Return a struct that sorts by descending score, then by ascending match id."""
    return F.struct((-score).alias("shortfall"), match.alias("match"))


def _expand_to_duplicates(best: DataFrame, vectors: DataFrame) -> DataFrame:
    """Propagate each deduplicated probe's matches to all ids with the same vector."""
    match_lists = best.groupBy("id").agg(
        F.collect_list(F.struct("match", "score")).alias("matches")
    )
    matches_by_signature = (
        _group_duplicate_vectors(vectors).join(match_lists, "id").drop("id")
    )
    signatures = vectors.select("id", "signature")
    expanded = lookup_join(
        signatures,
        matches_by_signature,
        ["signature"],
        popularity="copies",
        spread_by=["id"],
    )
    return expanded.select("id", F.inline("matches"))

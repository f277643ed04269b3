"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its current size. Each document's copy count
is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the
document. No task needs to read a whole source, and task retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage

# Approximate upper bound on the copies of one document generated by a single task.
COPIES_PER_CHUNK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and randomly order the rows so that each source has its target share of bytes.

    Targets come from ``compute_sampling_rates``. All columns are preserved, and a zero-based
    ``copy_no`` is added, replacing any column of that name. Sampling is keyed on id and text, so
    rows with null ids are still sampled independently and duplicate rows get the same copy count.
    """
    rates = compute_sampling_rates(
        docs, weights, temperature=temperature, epochs=epochs
    )
    cdfs = stage(_build_poisson_cdfs(rates.filter(F.col("rate") > 0)))
    rows = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform)
    )
    joined = lookup_join(
        rows, cdfs, ["key"], spread_by=["draw"], popularity="n_documents"
    )

    last_copy = F.col("last")
    chunk_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_CHUNK))
    )
    chunks = joined.select("row", "draw", (n_copies - 1).alias("last"))
    chunks = chunks.withColumn("first", F.explode(chunk_starts))
    if not cdfs.filter(F.col("rate") > COPIES_PER_CHUNK).isEmpty():
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, "draw", "first")
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + COPIES_PER_CHUNK - 1, last_copy)
    )
    shuffle_key = F.xxhash64("draw", "copy_no")
    return (
        chunks.select("row", "draw", F.explode(copy_numbers).alias("copy_no"))
        .repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select(F.col("row").withField("copy_no", F.col("copy_no")).alias("row"))
        .select("row.*")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``n_documents``, ``size``, ``target_share`` and sampling ``rate`` for each source.

    A document's size is its UTF-8 byte length plus one for the end marker, so null and empty texts
    still count. Null is treated as its own source. Weights are normalised over the sources
    present, and a source with no weight is excluded from the mix. If ``weights`` is None, each
    source is weighted by ``size ** (1 / temperature)``. The mix is ``epochs`` times the input size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights not negative"
        )
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sources = docs.groupBy("source").agg(
        F.count("*").alias("n_documents"), F.sum(size).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = stage(sources.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.withColumns({"target_share": share, "rate": rate}).drop("weight")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_source)).cast("array<string>"),
        F.lit(list(by_source.values())).cast("array<double>"),
    )
    null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
    return F.coalesce(
        null_source_weight, F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )


def _source_key() -> Column:
    return F.to_json(F.array("source")).alias("key")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, starting at its minimum plausible copy count, ``fewest``.

    Tails beyond eight standard deviations are negligible at double precision and are truncated.
    Probabilities are computed from the ratios of consecutive terms to avoid overflow for any rate.
    """
    rate, copies = F.col("rate"), F.col("copies")
    half_width = 8 * F.sqrt(rate) + 16
    running_window = Window.partitionBy("key").orderBy("copies")
    log_ratio = F.when(copies > F.col("fewest"), F.log(rate / copies)).otherwise(0.0)
    cdf = F.sum("mass").over(running_window) / F.sum("mass").over(
        Window.partitionBy("key")
    )
    return (
        rates.select(_source_key(), "n_documents", "rate")
        .withColumn("fewest", F.greatest(F.floor(rate - half_width), F.lit(0)))
        .withColumn(
            "copies", F.explode(F.sequence("fewest", F.ceil(rate + half_width)))
        )
        .withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn("share", cdf)
        .groupBy("key", "n_documents", "rate", "fewest")
        .agg(F.sort_array(F.collect_list("share")).alias("cumulative"))
    )

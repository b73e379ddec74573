"""One magnitude scale for all exposures of a band, from the sources that they share.

Exposures differ in transparency and exposure time, so each needs a zero point
of its own.  The zero points and the sources' magnitudes that fit all
detections best solve one large, sparse least-squares problem.  It is solved by
conjugate gradients over tables: the problem's matrix is never built, and no
two exposures of a source are ever paired.  The tables of a step meet in
shuffles, so that only a few sums per step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.operators.catalog import dedup_catalog
from skyframe.operators.components import connected_components
from skyframe.session import cut_lineage, work_dir
from skyframe.sources.store import write_and_read

_SOURCE = ("filter", "cy", "cx")

#: The solution is found once no zero point would move by more than this many magnitudes by itself.
SETTLED = 1e-10


def _shared_sources(seen: DataFrame) -> DataFrame:
    """Rows of ``seen`` whose source was seen in several exposures, with the source's totals and smallest path."""
    sources = seen.groupBy(*_SOURCE).agg(
        F.sum("n").alias("source_n"), F.sum("mag").alias("source_mag"), F.min("path").alias("first"), F.max("path").alias("last")
    )
    return seen.join(sources.filter("first != last").drop("last").hint("merge"), list(_SOURCE))


def _residual_of(shared: DataFrame, vector: DataFrame) -> DataFrame:
    """Per path, how far the exposure's ``p`` lies from the mean over all detections of each source, summed (``q``)."""
    placed = shared.select(*_SOURCE, "path", "n", "source_n").join(vector.select("path", "p").hint("merge"), "path")
    means = placed.groupBy(*_SOURCE).agg((F.sum(F.col("n") * F.col("p")) / F.first("source_n")).alias("mean"))
    return placed.join(means.hint("merge"), list(_SOURCE)).groupBy("path").agg(F.sum(F.col("n") * (F.col("p") - F.col("mean"))).alias("q"))


def _solve(shared: DataFrame) -> DataFrame:
    """``path, z``: offsets that bring the magnitudes of shared sources together, each group's up to a constant."""
    share = F.col("n") / F.col("source_n")
    state = shared.groupBy("path").agg(
        F.sum(F.col("n") * (1 - share)).alias("weight"),
        F.sum(share * F.col("source_mag") - F.col("mag")).alias("r"),
    )
    state = cut_lineage(state.select("path", "weight", F.lit(0.0).alias("z"), "r", (F.col("r") / F.col("weight")).alias("p")))
    while True:
        step = cut_lineage(state.join(_residual_of(shared, state).hint("merge"), "path"))
        sums = [F.sum(F.expr(e)) for e in ("r * r / weight", "r * q / weight", "q * q / weight", "p * q")]
        left, rr, rq, qq, pq = step.agg(F.max(F.abs(F.col("r") / F.col("weight"))), *sums).first()
        if left is None or left <= SETTLED:
            return step.select("path", "z")
        length = rr / pq
        turn = max(0.0, rr - 2 * length * rq + length * length * qq) / rr
        moved = step.select("path", "weight", (F.col("z") + length * F.col("p")).alias("z"), (F.col("r") - length * F.col("q")).alias("r"), "p")
        state = moved.withColumn("p", F.col("r") / F.col("weight") + turn * F.col("p"))


def relative_zero_points(
    catalog: DataFrame, pointings: DataFrame, max_magerr: float = 0.1, max_fluxerr: float = 2000.0, mean: float = 25.0
) -> DataFrame:
    """The zero point of every exposure with well-measured detections: ``path, filter, linked_to, detections, zero_point``.

    Detections of one band within the same square arcsecond of sky are one
    source.  Exposures linked by shared sources, directly or through others,
    form a group, named by its smallest path (``linked_to``); only differences
    within a group mean anything, so its zero points average ``mean``.  An
    exposure that shares no source is a group of its own.  Copies of a
    detection count once; detections without a position, or in images without a pointing, are left out.
    """
    spark = catalog.sparkSession
    good = dedup_catalog(catalog).filter(
        (F.col("magerr_iso") < max_magerr) & (F.col("fluxerr_iso") < max_fluxerr) & F.col("alpha_sky").isNotNull() & F.col("delta_sky").isNotNull()
    )
    band = F.floor(F.col("delta_sky") * 3600)
    cell = F.floor(F.col("alpha_sky") * 3600 * F.cos(F.radians(F.col("cy") / 3600)))
    seen = (
        good.join(pointings.select("path", "filter"), "path")
        .withColumn("cy", band)
        .withColumn("cx", cell)
        .groupBy(*_SOURCE, "path")
        .agg(F.count("*").alias("n"), F.sum("mag_iso").alias("mag"))
    )
    seen = write_and_read(seen, work_dir(spark, "seen_sources"))
    shared = write_and_read(_shared_sources(seen), work_dir(spark, "shared_sources"))
    groups = connected_components(shared.select("first", "path").distinct())
    solved = _solve(shared).join(groups.select(F.col("id").alias("path"), "component"), "path")
    centres = solved.groupBy("component").agg(F.avg("z").alias("centre"))
    offsets = solved.join(centres, "component").select("path", "component", (F.col("z") - F.col("centre")).alias("offset"))
    exposures = seen.groupBy("path", "filter").agg(F.sum("n").alias("detections"))
    return exposures.join(offsets, "path", "left").select(
        "path",
        "filter",
        F.coalesce("component", "path").alias("linked_to"),
        "detections",
        (F.lit(mean) + F.coalesce("offset", F.lit(0.0))).alias("zero_point"),
    )

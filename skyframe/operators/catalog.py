"""Operators over a source catalog (one row per detection).

Catalog columns are lower-case: ``path``, then the twelve measurements
``number, ext_number, flux_iso, mag_iso, flux_isocor, mag_isocor, xpeak_world,
ypeak_world, alpha_sky, delta_sky, fluxerr_iso, magerr_iso``.

Counting analyses that need header values aggregate detections per path first
and join the small per-path result to the pointings, so a hot image never
reaches a row-level join.  Every aggregate is partial per task before its
shuffle, which absorbs hot keys such as a repeated position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.functions.columns import as_integer_text, hash_below, magnitude_abs, sample_hash
from skyframe.operators.pointings import sky_cells
from skyframe.functions.cells import cells_around, sky_band, sky_cell
from skyframe.session import cut_lineage
from skyframe.sources.tables import MEASUREMENTS

CATALOG_COLUMNS = ("path",) + MEASUREMENTS
DETECTION_KEY = ("path", "ext_number", "number")
POINTING_VALUES = ("ra_deg", "dec_deg", "filter", "runid")


def select_measurements(catalog: DataFrame, keys: list[str]) -> DataFrame:
    """``path`` then the chosen variables in the order given, named in lower case.

    Names match columns ignoring case.  Unknown names raise before any data is
    read: only the schema is consulted.
    """
    by_lower = {c.lower(): c for c in catalog.columns}
    unknown = [k for k in keys if k.lower() not in by_lower or k.lower() == "path"]
    if unknown:
        raise ValueError(f"unknown catalog variables: {', '.join(unknown)}")
    return catalog.select("path", *[F.col(by_lower[k.lower()]).alias(k.lower()) for k in keys])


def sky_positions(catalog: DataFrame) -> DataFrame:
    """Barycentre positions as doubles, one row per detection."""
    return catalog.select(F.col("alpha_sky").cast("double"), F.col("delta_sky").cast("double"))


def quality_cut(catalog: DataFrame, max_magerr: float = 0.1, max_fluxerr: float = 2000.0) -> DataFrame:
    """Detections with both errors strictly below their limits: flux error, magnitude error, magnitude."""
    keep = (F.col("magerr_iso") < F.lit(float(max_magerr))) & (F.col("fluxerr_iso") < F.lit(float(max_fluxerr)))
    return catalog.filter(keep).select("fluxerr_iso", "magerr_iso", "mag_iso")


def detection_hash(seed: int):
    """md5 of ``'<seed>:<path>:<ext_number>:<number>'``, numbers written as integers."""
    return sample_hash(seed, F.col("path"), as_integer_text("ext_number"), as_integer_text("number"))


def sample_sources(catalog: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of detections, independent of partitioning.

    Copies of a detection share its hash, so they are kept or dropped together.
    """
    kept = catalog.filter(hash_below(detection_hash(seed), fraction))
    return kept.select("path", "ext_number", "number", "alpha_sky", "delta_sky")


def take_sources(catalog: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """The ``n`` detections with the smallest sample hash (a top-k, not a sort)."""
    hashed = catalog.select(*CATALOG_COLUMNS, detection_hash(seed).alias("_hash"))
    return hashed.orderBy("_hash", *DETECTION_KEY).limit(n).drop("_hash")


def position_counts(catalog: DataFrame) -> DataFrame:
    """Detections per exact ``(alpha_sky, delta_sky)``; null positions form one group."""
    return catalog.groupBy("alpha_sky", "delta_sky").agg(F.count(F.lit(1)).alias("count"))


def top_position_counts(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most repeated positions; ties by position ascending, null position last."""
    order = [F.col("count").desc(), F.col("alpha_sky").asc_nulls_last(), F.col("delta_sky").asc_nulls_last()]
    return counts.orderBy(*order).limit(n)


def source_density(catalog: DataFrame, cell_deg: float = 0.05) -> DataFrame:
    """Detections per square sky cell of ``cell_deg`` degrees (no cos(dec) correction)."""
    placed = catalog.filter(F.col("alpha_sky").isNotNull() & F.col("delta_sky").isNotNull())
    ra_cell, dec_cell = sky_cells("alpha_sky", "delta_sky", cell_deg)
    return (
        placed.select(ra_cell.alias("ra_cell"), dec_cell.alias("dec_cell"))
        .groupBy("ra_cell", "dec_cell")
        .agg(F.count(F.lit(1)).alias("sources"))
    )


def error_diagram(
    catalog: DataFrame,
    flux_bin: float = 100.0,
    mag_bin: float = 0.005,
    max_magerr: float = 0.1,
    max_fluxerr: float = 2000.0,
) -> DataFrame:
    """Well-measured detections gridded by flux error and magnitude error.

    Per non-empty cell: the count and the mean absolute magnitude, the data of
    a scatter plot coloured by ``abs(mag_iso)``.
    """
    good = quality_cut(catalog, max_magerr, max_fluxerr)
    cells = good.select(
        F.floor(F.col("fluxerr_iso") / F.lit(float(flux_bin))).cast("bigint").alias("flux_cell"),
        F.floor(F.col("magerr_iso") / F.lit(float(mag_bin))).cast("bigint").alias("mag_cell"),
        magnitude_abs("mag_iso").alias("abs_mag"),
    )
    return cells.groupBy("flux_cell", "mag_cell").agg(
        F.count(F.lit(1)).alias("sources"), F.avg("abs_mag").alias("mean_abs_mag")
    )


def detections_per_image(catalog: DataFrame) -> DataFrame:
    """Rows and distinct object numbers per image extension."""
    return catalog.groupBy("path", "ext_number").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("number").alias("objects")
    )


def dedup_catalog(catalog: DataFrame) -> DataFrame:
    """One row per detection key; repeated keys are exact copies, so any copy will do."""
    return catalog.dropDuplicates(list(DETECTION_KEY)).select(*CATALOG_COLUMNS)


def duplicate_detections(catalog: DataFrame) -> DataFrame:
    """Detection keys stored more than once, with their number of copies."""
    counts = catalog.groupBy(*DETECTION_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1).select("path", "ext_number", "number", "copies")


def orphan_detections(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Catalog paths missing from the archive listing, with their row counts.

    Rows are counted per path before the anti-join, so the join sees one row
    per path.
    """
    per_path = catalog.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    return per_path.join(files.select("path"), "path", "left_anti")


def attach_header(catalog: DataFrame, pointings: DataFrame) -> DataFrame:
    """Each detection with its image's ``ra_deg, dec_deg, filter, runid`` in front.

    An inner join on path; the runtime plan broadcasts the pointings when
    their measured size allows and splits a hot path otherwise.
    """
    joined = catalog.join(pointings.select("path", *POINTING_VALUES), "path", "inner")
    return joined.select("path", *POINTING_VALUES, *MEASUREMENTS)


def _per_path(catalog: DataFrame, *extra) -> DataFrame:
    return catalog.groupBy("path", *extra).agg(F.count(F.lit(1)).alias("n"))


def detections_per_band(catalog: DataFrame, pointings: DataFrame) -> DataFrame:
    """Detections and images per band, after attaching header values."""
    joined = _per_path(catalog).join(pointings.select("path", "filter"), "path", "inner")
    return joined.groupBy("filter").agg(
        F.sum("n").cast("bigint").alias("detections"), F.count(F.lit(1)).alias("images")
    )


def detections_per_run(catalog: DataFrame, pointings: DataFrame) -> DataFrame:
    """Detections, images and bands per observing run, after attaching header values."""
    joined = _per_path(catalog).join(pointings.select("path", "filter", "runid"), "path", "inner")
    return joined.groupBy("runid").agg(
        F.sum("n").cast("bigint").alias("detections"),
        F.count(F.lit(1)).alias("images"),
        F.count_distinct("filter").alias("bands"),
    )


def magnitude_counts(catalog: DataFrame, pointings: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Source number counts: detections per band and magnitude bin (lower edge).

    Magnitudes of 99 (no flux) are left out.
    """
    width = F.lit(float(bin_width))
    binned = catalog.filter(F.col("mag_iso") != 99).select(
        "path", (F.floor(F.col("mag_iso") / width) * width).cast("double").alias("mag_bin")
    )
    joined = _per_path(binned, "mag_bin").join(pointings.select("path", "filter"), "path", "inner")
    return joined.groupBy("filter", "mag_bin").agg(F.sum("n").cast("bigint").alias("sources"))


def band_magnitude_quantiles(catalog: DataFrame, pointings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile magnitude per band, with exact counts.

    Quantiles come from mergeable sketches (rank error about 1/accuracy), so a
    band of any size costs one small sketch per task.
    """
    rows = attach_header(catalog.filter(F.col("mag_iso") != 99), pointings)
    q = F.percentile_approx("mag_iso", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("filter").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "filter", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")
    )


def approx_distinct_positions(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct non-null positions.

    The sketch merges register maxima, so the estimate does not depend on
    partitioning or row order.
    """
    placed = F.when(
        F.col("alpha_sky").isNotNull() & F.col("delta_sky").isNotNull(), F.struct("alpha_sky", "delta_sky")
    )
    estimate = F.approx_count_distinct(placed, rsd).cast("bigint")
    # A distinct count never exceeds the number of placed rows.
    return catalog.agg(
        F.count(F.lit(1)).alias("rows"), F.least(estimate, F.count(placed)).alias("positions")
    )


def round_half_away(x, decimals: int):
    """``x`` rounded to ``decimals`` places, halves away from zero, on its exact binary value.

    ``x * 10**decimals`` is split into its rounded product and the exact error
    of that product (Dekker's algorithm), so a value whose shortest decimal
    form ends in a 5 is rounded by which side of the half it really lies on.
    Valid for ``decimals`` up to 11, where the scale has at most 26 bits.
    """
    if not 0 <= decimals <= 11:
        raise ValueError("decimals must lie between 0 and 11")
    x = F.col(x) if isinstance(x, str) else x
    scale = float(10**decimals)
    ax = F.abs(x)
    split = ax * F.lit(134217729.0)
    hi = split - (split - ax)
    lo = ax - hi
    product = ax * F.lit(scale)
    error = (hi * F.lit(scale) - product) + lo * F.lit(scale)
    whole = F.floor(product).cast("double")
    frac = product - whole
    up = (frac > 0.5) | ((frac == 0.5) & (error >= 0))
    rounded = F.when(up, whole + 1).otherwise(whole) / F.lit(scale)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.when(x < 0, -rounded).otherwise(rounded))


def rounded_position_counts(catalog: DataFrame, decimals: int = 4) -> DataFrame:
    """Detections per position rounded to ``decimals`` places; null positions form one group."""
    rounded = catalog.select(
        round_half_away("alpha_sky", decimals).alias("alpha_round"),
        round_half_away("delta_sky", decimals).alias("delta_round"),
    )
    return rounded.groupBy("alpha_round", "delta_round").agg(F.count(F.lit(1)).alias("count"))


def images_without_detections(pointings: DataFrame, catalog: DataFrame, succeeded_paths: DataFrame) -> DataFrame:
    """Pointings whose path has no catalog row and no successful detector run."""
    done = catalog.select("path").union(succeeded_paths.select("path")).distinct()
    return pointings.join(done, "path", "left_anti").select("path", "filter", "runid")


def source_repeatability(catalog: DataFrame, pointings: DataFrame, cell_arcsec: float = 1.0) -> DataFrame:
    """How often each source was seen and how stable its magnitude is, per band.

    Copies of a detection count once.  Detections with a magnitude (not 99)
    and a position are binned into sky cells of ``cell_arcsec``: bands of
    declination, each cut into equal steps of right ascension.  Per
    ``(filter, ra_cell, dec_cell)``: the exposures (images) and detections in
    the cell, the mean magnitude and its population standard deviation.
    """
    size = float(cell_arcsec) / 3600.0
    placed = dedup_catalog(catalog).filter(
        (F.col("mag_iso") != 99) & F.col("alpha_sky").isNotNull() & F.col("delta_sky").isNotNull()
    )
    cells = placed.withColumn("dec_cell", sky_band(F.col("delta_sky"), size)).select(
        "path", sky_cell(F.col("alpha_sky"), F.col("dec_cell"), size).alias("ra_cell"), "dec_cell", "mag_iso"
    )
    return (
        cells.join(pointings.select("path", "filter"), "path")
        .groupBy("filter", "ra_cell", "dec_cell")
        .agg(
            F.count_distinct("path").alias("exposures"),
            F.count("*").alias("detections"),
            F.avg("mag_iso").alias("mean_mag"),
            F.stddev_pop("mag_iso").alias("mag_scatter"),
        )
    )


def exposure_depth(catalog: DataFrame, pointings: DataFrame, snr: float = 10.0) -> DataFrame:
    """Depth of every exposure: detections, those at ``snr`` or better, and the faintest such magnitude.

    A detection reaches ``snr`` when its magnitude error is at most
    ``1.0857 / snr``; magnitudes of 99 (no flux) never do.  Copies of a
    detection count once.  Detections are aggregated per path before the band and run are attached, so the join
    sees one row per image.
    """
    good = (F.col("mag_iso") != 99) & (F.col("magerr_iso") <= F.lit(1.0857 / snr))
    per_path = dedup_catalog(catalog).groupBy("path").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum(F.when(good, 1).otherwise(0)).cast("bigint").alias("measured"),
        F.max(F.when(good, F.col("mag_iso"))).alias("depth_mag"),
    )
    joined = per_path.join(pointings.select("path", "filter", "runid"), "path", "inner")
    return joined.select("path", "filter", "runid", "detections", "measured", "depth_mag")


def _meet_leaders(det: DataFrame, size: float, candidates: DataFrame | None = None) -> DataFrame:
    """``det`` plus ``s``, the brightest leader within ``size`` degrees; null where none is that close.

    Each cell's leader is the brightest of its ``candidates``, by default of all its detections.
    """
    leader = F.struct(
        F.col("mag_iso").alias("l_mag"),
        F.col("path").alias("l_path"),
        F.col("ext_number").alias("l_ext"),
        F.col("number").alias("l_number"),
        F.col("ra").alias("l_ra"),
        F.col("dec").alias("l_dec"),
    )
    leaders = (det if candidates is None else candidates).groupBy("cx", "cy").agg(F.min(leader).alias("l")).select("cx", "cy", "l.*")
    # Each leader is offered to three cells in its own band and in the two beside it, by that band's steps.
    banded = leaders.withColumn("cy", F.explode(F.array(*[F.col("cy") + step for step in (-1, 0, 1)])))
    middle, around = sky_cell(F.col("l_ra"), F.col("cy"), size), cells_around(F.col("cy"), size)
    nearby = F.array_distinct(F.array(*[F.pmod(middle + step, around) for step in (-1, 0, 1)]))
    reach = banded.withColumn("cx", F.explode(nearby))
    apart = F.abs(F.pmod(F.col("ra") - F.col("l_ra") + 180, F.lit(360.0)) - 180)
    separation = F.hypot(apart * F.cos(F.radians("dec")), F.col("dec") - F.col("l_dec"))
    # A leader always meets itself, also at a position that is not a number.
    itself = (
        F.col("path").eqNullSafe(F.col("l_path"))
        & F.col("ext_number").eqNullSafe(F.col("l_ext"))
        & F.col("number").eqNullSafe(F.col("l_number"))
    )
    offered = F.struct("l_mag", "l_path", "l_ext", "l_number", "l_ra", "l_dec")
    return (
        det.join(reach, ["cx", "cy"], "left")
        .groupBy("path", "ext_number", "number")
        .agg(
            F.first(F.struct("ra", "dec", "mag_iso", "cx", "cy")).alias("d"),
            F.min(F.when(F.col("l_ra").isNotNull() & ((separation <= F.lit(size)) | itself), offered)).alias("s"),
        )
        .select("path", "ext_number", "number", "d.*", "s")
    )


def source_association(catalog: DataFrame, radius_arcsec: float = 1.0) -> DataFrame:
    """Group repeated detections of the same sky source, without pairing detections.

    Copies of a detection count once.  Placed detections are binned into sky
    cells at least ``radius_arcsec`` wide and high; each cell elects a leader, its brightest detection (smallest magnitude, ties by
    path, extension and number).  Each detection then meets the leaders of
    its 3 by 3 block of cells - at most nine, however crowded the field - and
    joins the brightest one within the radius that itself joins no other.  The detections that no leader
    reached elect leaders among themselves, until none is left; leaders of one
    cell lie farther apart than the radius, so a few rounds suffice.  Per source: the leader's identity and position, the
    detections and exposures (images) in it, the mean magnitude and its
    population scatter over detections with a magnitude (not 99).
    """
    size = float(radius_arcsec) / 3600.0
    placed = dedup_catalog(catalog).filter(F.col("alpha_sky").isNotNull() & F.col("delta_sky").isNotNull())
    unmet = placed.select(
        "path",
        "ext_number",
        "number",
        F.col("alpha_sky").alias("ra"),
        F.col("delta_sky").alias("dec"),
        "mag_iso",
        sky_band(F.col("delta_sky"), size).alias("cy"),
    ).withColumn("cx", sky_cell(F.col("ra"), F.col("cy"), size))
    rounds = []
    while not rounds or not unmet.isEmpty():
        # A leader that joins a brighter one leads nobody: its followers meet the others anew.
        own = F.struct("path", "ext_number", "number").eqNullSafe(
            F.struct(F.col("s.l_path").alias("path"), F.col("s.l_ext").alias("ext_number"), F.col("s.l_number").alias("number"))
        )
        leaders = cut_lineage(_meet_leaders(unmet, size)).filter(own)
        met = cut_lineage(_meet_leaders(unmet, size, leaders))
        rounds.append(met.filter("s is not null"))
        unmet = met.filter("s is null").drop("s")
    assigned = reduce(DataFrame.unionByName, rounds).select(
        "path",
        "mag_iso",
        F.col("s.l_path").alias("source_path"),
        F.col("s.l_ext").alias("source_ext_number"),
        F.col("s.l_number").alias("source_number"),
        F.col("s.l_ra").alias("ra"),
        F.col("s.l_dec").alias("dec"),
    )
    mag = F.when(F.col("mag_iso") != 99, F.col("mag_iso"))
    return assigned.groupBy("source_path", "source_ext_number", "source_number", "ra", "dec").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("path").alias("exposures"),
        F.avg(mag).alias("mean_mag"),
        F.stddev_pop(mag).alias("mag_scatter"),
    )

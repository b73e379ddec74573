"""Sky cells of even width: bands of declination, each cut into equal steps of right ascension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sky_band(dec: Column, size: float) -> Column:
    """The declination band of height ``size`` (degrees) that holds ``dec``."""
    return F.floor(dec / F.lit(size)).cast("bigint")


def cells_around(band: Column, size: float) -> Column:
    """How many cells a declination band is cut into, each at least ``size`` degrees of sky wide.

    All of a band uses one scale: the narrowest within two bands of its centre.
    """
    farthest = F.abs((band + F.lit(0.5)) * F.lit(size)) + F.lit(2 * size)
    scale = F.when(farthest < 90, F.cos(F.radians(farthest))).otherwise(F.lit(0.0))
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) * scale / F.lit(size))).cast("bigint")


def sky_cell(ra: Column, band: Column, size: float) -> Column:
    """The cell of right ascension ``ra`` in a declination band; 360 degrees is 0."""
    around = cells_around(band, size)
    turn = F.pmod(ra, F.lit(360.0)) / F.lit(360.0)
    return F.least(F.floor(turn * around).cast("bigint"), around - 1)


def in_reach(table: DataFrame, ra: str, dec: str, reach, size: float) -> DataFrame:
    """``table`` with a row per cell (``cx``, ``cy``) that comes within ``reach`` degrees of its position."""
    reach = F.lit(reach) if isinstance(reach, (int, float)) else reach
    bands = F.sequence(sky_band(F.col(dec) - reach, size), sky_band(F.col(dec) + reach, size))
    banded = table.withColumn("cy", F.explode(bands))
    farthest = F.abs(F.col(dec)) + reach
    across = F.when(farthest < 89.9, reach / F.cos(F.radians(farthest))).otherwise(F.lit(180.0))
    around = cells_around(F.col("cy"), size)
    first, last = (F.floor((F.col(ra) + side * across) / 360 * around).cast("bigint") for side in (-1, 1))
    steps = F.sequence(first, F.least(last, first + around - 1))
    return banded.withColumn("cx", F.explode(F.array_distinct(F.transform(steps, lambda step: F.pmod(step, around)))))

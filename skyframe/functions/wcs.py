"""Pixel to sky coordinates for the gnomonic (TAN) projection, as Column expressions.

With ``(xi, nu) = CD (x - CRPIX1, y - CRPIX2)`` in radians and ``(a0, d0) =
CRVAL``: ``q = cos d0 - nu sin d0``, ``ra = a0 + atan2(xi, q)`` wrapped to
[0, 360) and ``dec = atan2(sin d0 + nu cos d0, hypot(xi, q))``, in degrees.
Frames without a complete TAN WCS give null coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WCS_FIELDS = ("ctype1", "ctype2", "crval1", "crval2", "crpix1", "crpix2", "cd11", "cd12", "cd21", "cd22")

WCS_STRUCT = "struct<" + ", ".join(
    f"{name}: {'string' if name.startswith('ctype') else 'double'}" for name in WCS_FIELDS
) + ">"


def is_tan(wcs) -> Column:
    """Whether a WCS struct describes a complete RA---TAN / DEC--TAN projection."""
    wcs = F.col(wcs) if isinstance(wcs, str) else wcs
    complete = F.lit(True)
    for name in WCS_FIELDS[2:]:
        complete = complete & wcs[name].isNotNull()
    return (wcs["ctype1"] == "RA---TAN") & (wcs["ctype2"] == "DEC--TAN") & complete


def pixel_to_sky(x, y, wcs) -> tuple[Column, Column]:
    """Right ascension and declination, in degrees, of 1-based pixel ``(x, y)``."""
    wcs = F.col(wcs) if isinstance(wcs, str) else wcs
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    dx = x - wcs["crpix1"]
    dy = y - wcs["crpix2"]
    xi = F.radians(wcs["cd11"] * dx + wcs["cd12"] * dy)
    nu = F.radians(wcs["cd21"] * dx + wcs["cd22"] * dy)
    a0 = F.radians(wcs["crval1"])
    d0 = F.radians(wcs["crval2"])
    q = F.cos(d0) - nu * F.sin(d0)
    ra = F.pmod(F.degrees(a0 + F.atan2(xi, q)), F.lit(360.0))
    dec = F.degrees(F.atan2(F.sin(d0) + nu * F.cos(d0), F.hypot(xi, q)))
    ok = is_tan(wcs)
    return F.when(ok, ra), F.when(ok, dec)


def sky_to_pixel(ra, dec, wcs) -> tuple[Column, Column]:
    """The 1-based pixel position of a sky position, the inverse of :func:`pixel_to_sky`.

    Null for positions half a sky away, which the projection cannot show.
    """
    wcs = F.col(wcs) if isinstance(wcs, str) else wcs
    a, d, d0 = F.radians(ra), F.radians(dec), F.radians(wcs["crval2"])
    turn = a - F.radians(wcs["crval1"])
    depth = F.sin(d0) * F.sin(d) + F.cos(d0) * F.cos(d) * F.cos(turn)
    xi = F.degrees(F.cos(d) * F.sin(turn) / depth)
    nu = F.degrees((F.cos(d0) * F.sin(d) - F.sin(d0) * F.cos(d) * F.cos(turn)) / depth)
    det = wcs["cd11"] * wcs["cd22"] - wcs["cd12"] * wcs["cd21"]
    x = wcs["crpix1"] + (wcs["cd22"] * xi - wcs["cd12"] * nu) / det
    y = wcs["crpix2"] + (wcs["cd11"] * nu - wcs["cd21"] * xi) / det
    ok = is_tan(wcs) & (depth > 0) & (det != 0)
    return F.when(ok, x), F.when(ok, y)


def pixel_scale(wcs) -> Column:
    """The side of a pixel in degrees."""
    wcs = F.col(wcs) if isinstance(wcs, str) else wcs
    return F.sqrt(F.abs(wcs["cd11"] * wcs["cd22"] - wcs["cd12"] * wcs["cd21"]))


def separation(ra1, dec1, ra2, dec2) -> Column:
    """The great-circle distance of two sky positions in degrees, exact also for very close ones."""
    ra1, dec1, ra2, dec2 = (F.radians(c) for c in (ra1, dec1, ra2, dec2))
    half = F.sin((dec1 - dec2) / 2) ** 2 + F.cos(dec1) * F.cos(dec2) * F.sin((ra1 - ra2) / 2) ** 2
    return F.degrees(2 * F.asin(F.least(F.lit(1.0), F.sqrt(half))))

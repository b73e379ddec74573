"""FITS byte helpers used inside Spark tasks.

FITS files are sequences of header/data units (HDUs).  A header is a run of
80-character ASCII cards in 2880-byte blocks, closed by an ``END`` card; the
data that follow are big-endian and padded to a whole block.  These helpers
parse cards, walk HDUs and decode 2-D images into NumPy arrays.  They run on
the executors over Arrow buffers; nothing here touches Spark.  NumPy is loaded
only where pixels or projections are worked out, so that programs which run once
per file can read headers without waiting for it.
"""

from __future__ import annotations

import re
from typing import TYPE_CHECKING, NamedTuple

if TYPE_CHECKING:
    import numpy as np

BLOCK = 2880
CARD = 80
END_KEYWORD = "END     "

# Big-endian NumPy types for each legal BITPIX value.
BITPIX_DTYPES = {8: ">u1", 16: ">i2", 32: ">i4", 64: ">i8", -32: ">f4", -64: ">f8"}

DECIMAL_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def card_value(card: str) -> tuple[str, bool]:
    """Value text of a ``KEY = value / comment`` card and whether it was quoted.

    Quoted strings use ``''`` for a quote and lose trailing blanks; other values
    end at the first ``/`` and are trimmed.
    """
    text = card[10:].lstrip(" ")
    if text.startswith("'"):
        out = []
        i = 1
        while i < len(text):
            ch = text[i]
            if ch == "'":
                if i + 1 < len(text) and text[i + 1] == "'":
                    out.append("'")
                    i += 2
                    continue
                break
            out.append(ch)
            i += 1
        return "".join(out).rstrip(" "), True
    cut = text.find("/")
    if cut >= 0:
        text = text[:cut]
    return text.strip(" "), False


def read_header(buf, start: int = 0) -> tuple[list[str], int | None]:
    """Cards of the header starting at byte ``start``, and where its data begin.

    The second value is ``None`` when the bytes end before an ``END`` card.
    """
    n = len(buf)
    pos = start
    cards: list[str] = []
    while pos + CARD <= n:
        card = bytes(buf[pos : pos + CARD]).decode("latin-1")
        pos += CARD
        if card[:8] == END_KEYWORD:
            used = pos - start
            return cards, start + -(-used // BLOCK) * BLOCK
        cards.append(card)
    return cards, None


def header_values(cards: list[str]) -> dict[str, str]:
    """Keyword to value text for cards with ``= `` in columns 9-10; first card wins."""
    values: dict[str, str] = {}
    for card in cards:
        if card[8:10] != "= ":
            continue
        key = card[:8].strip(" ")
        if not key or key in values:
            continue
        values[key] = card_value(card)[0]
    return values


def to_number(text: str | None) -> float | None:
    """A header value as a float: quotes already removed, ``D`` exponents allowed."""
    if text is None:
        return None
    text = text.strip().replace("D", "E")
    if not DECIMAL_NUMBER.match(text):
        return None
    return float(text)


def to_int(text: str | None) -> int | None:
    """A header value as an integer, or ``None`` when it is not a whole number."""
    number = to_number(text)
    if number is None or number != int(number):
        return None
    return int(number)


class Hdu(NamedTuple):
    """One header/data unit: its values, where its data sit, whether they are all there."""

    index: int
    values: dict[str, str]
    data_start: int
    data_bytes: int
    complete: bool
    naxis: list[int]
    bitpix: int
    header_start: int

    @property
    def is_image(self) -> bool:
        xtension = self.values.get("XTENSION")
        return len(self.naxis) == 2 and (self.index == 0 or xtension == "IMAGE")


def walk_hdus(buf):
    """Yield every HDU of a file in order.

    Stops after a header without ``END``, after an HDU whose data are cut short,
    and at a header that does not describe its data size.  Yields the string
    ``"no_end"`` when a header has no ``END`` card.
    """
    n = len(buf)
    pos = 0
    index = 0
    while pos < n:
        cards, data_start = read_header(buf, pos)
        if data_start is None:
            yield "no_end"
            return
        values = header_values(cards)
        bitpix = to_int(values.get("BITPIX"))
        naxis_count = to_int(values.get("NAXIS"))
        if bitpix not in BITPIX_DTYPES or naxis_count is None or naxis_count < 0:
            return
        dims = [to_int(values.get(f"NAXIS{i}")) for i in range(1, naxis_count + 1)]
        if any(d is None or d < 0 for d in dims):
            return
        if naxis_count == 0:
            data_bytes = 0
        else:
            pcount = to_int(values.get("PCOUNT")) or 0
            gcount = to_int(values.get("GCOUNT"))
            gcount = 1 if gcount is None else gcount
            size = 1
            for d in dims:
                size *= d
            data_bytes = abs(bitpix) // 8 * gcount * (pcount + size)
        complete = data_start + data_bytes <= n
        yield Hdu(index, values, data_start, data_bytes, complete, dims, bitpix, pos)
        if not complete:
            return
        pos = data_start + -(-data_bytes // BLOCK) * BLOCK
        index += 1


def decode_image(buf, hdu: Hdu) -> np.ndarray:
    """The image of a complete 2-D HDU as float64, shape (height, width), NaN where masked.

    Values are ``BZERO + BSCALE * stored``; stored values equal to ``BLANK`` and
    stored NaNs are masked.
    """
    import numpy as np

    width, height = hdu.naxis
    dtype = np.dtype(BITPIX_DTYPES[hdu.bitpix])
    stored = np.frombuffer(buf, dtype=dtype, count=width * height, offset=hdu.data_start)
    values = stored.astype(np.float64)
    bscale = to_number(hdu.values.get("BSCALE"))
    bzero = to_number(hdu.values.get("BZERO"))
    if bscale is not None and bscale != 1.0:
        values *= bscale
    if bzero:
        values += bzero
    if hdu.bitpix > 0:
        blank = to_int(hdu.values.get("BLANK"))
        if blank is not None:
            values[stored == blank] = np.nan
    return values.reshape(height, width)


WCS_KEYS = ("CRVAL1", "CRVAL2", "CRPIX1", "CRPIX2")


def frame_wcs(values: dict[str, str]) -> dict[str, object]:
    """Celestial WCS terms of an image header.

    ``cd11..cd22`` come from the CD matrix, else from CDELTi with CROTA2 (degrees).
    Missing terms are ``None``; the projection check is left to the caller.
    """
    import numpy as np

    out: dict[str, object] = {
        "ctype1": values.get("CTYPE1"),
        "ctype2": values.get("CTYPE2"),
    }
    for key in WCS_KEYS:
        out[key.lower()] = to_number(values.get(key))
    cd_keys = ("CD1_1", "CD1_2", "CD2_1", "CD2_2")
    if any(k in values for k in cd_keys):
        cd = [to_number(values.get(k)) for k in cd_keys]
        cd = [0.0 if v is None else v for v in cd]
    else:
        cdelt1 = to_number(values.get("CDELT1"))
        cdelt2 = to_number(values.get("CDELT2"))
        if cdelt1 is None or cdelt2 is None:
            cd = [None, None, None, None]
        else:
            rot = np.radians(to_number(values.get("CROTA2")) or 0.0)
            cd = [
                cdelt1 * np.cos(rot),
                -cdelt2 * np.sin(rot),
                cdelt1 * np.sin(rot),
                cdelt2 * np.cos(rot),
            ]
    out.update(cd11=cd[0], cd12=cd[1], cd21=cd[2], cd22=cd[3])
    return out

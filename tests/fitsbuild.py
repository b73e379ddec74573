"""Write small FITS files by hand for tests, independently of the reader."""

from __future__ import annotations

import numpy as np


def card(key: str, value: str = "", comment: str = "") -> bytes:
    """One 80-character card; ``value`` is already formatted (quotes included)."""
    if key in ("COMMENT", "HISTORY", ""):
        text = f"{key:<8}{value}"
    elif key == "END":
        text = "END"
    else:
        text = f"{key:<8}= {value:>20}"
        if comment:
            text += f" / {comment}"
    return text[:80].ljust(80).encode("latin-1")


def header(cards: list[bytes], end: bool = True) -> bytes:
    data = b"".join(cards) + (card("END") if end else b"")
    return data + b" " * (-len(data) % 2880)


def image_hdu(image: np.ndarray, bitpix: int, extra: list[bytes] = (), primary: bool = False, bzero=None) -> bytes:
    """An image HDU with data padded to a whole block."""
    height, width = image.shape
    first = card("SIMPLE", "T") if primary else card("XTENSION", "'IMAGE   '")
    cards = [first, card("BITPIX", str(bitpix)), card("NAXIS", "2")]
    cards += [card("NAXIS1", str(width)), card("NAXIS2", str(height))]
    if not primary:
        cards += [card("PCOUNT", "0"), card("GCOUNT", "1")]
    if bzero is not None:
        cards += [card("BZERO", str(bzero)), card("BSCALE", "1")]
    cards += list(extra)
    dtype = {8: ">u1", 16: ">i2", 32: ">i4", 64: ">i8", -32: ">f4", -64: ">f8"}[bitpix]
    stored = image if bzero is None else image - bzero
    data = np.asarray(stored).astype(dtype).tobytes()
    return header(cards) + data + b"\0" * (-len(data) % 2880)


def table_hdu(rows: int = 3, width: int = 8) -> bytes:
    cards = [
        card("XTENSION", "'BINTABLE'"),
        card("BITPIX", "8"),
        card("NAXIS", "2"),
        card("NAXIS1", str(width)),
        card("NAXIS2", str(rows)),
        card("PCOUNT", "0"),
        card("GCOUNT", "1"),
        card("TFIELDS", "1"),
    ]
    data = bytes(rows * width)
    return header(cards) + data + b"\0" * (-len(data) % 2880)


def primary(cards: list[bytes], end: bool = True) -> bytes:
    base = [card("SIMPLE", "T"), card("BITPIX", "8"), card("NAXIS", "0"), card("EXTEND", "T")]
    return header(base + cards, end)

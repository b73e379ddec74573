"""Jobs on FITS files read from a folder instead of the listing table."""

from __future__ import annotations

import os

import numpy as np
from fitsbuild import card, image_hdu, primary

from skyframe.operators import frames


def write_archive(folder: str) -> None:
    for band, name, ra in (("g", "a", "10.5"), ("r", "b with space", "2.5D1")):
        os.makedirs(os.path.join(folder, band), exist_ok=True)
        cards = [card("RA_DEG", ra), card("DEC_DEG", "'-3.25'"), card("FILTER", f"'{band}.X'"), card("RUNID", "7")]
        image = np.full((20, 30), 100.0)
        image[8:11, 12:15] += 500.0
        data = primary(cards) + image_hdu(image, 16, bzero=32768)
        with open(os.path.join(folder, band, f"{name}.fits"), "wb") as fh:
            fh.write(data)
    with open(os.path.join(folder, "g", "notes.txt"), "w") as fh:
        fh.write("not an image\n")


def test_frame_jobs_on_hand_written_files(spark):
    from fitsbuild import table_hdu

    first = np.arange(12, dtype=float).reshape(3, 4)
    second = np.full((2, 5), 7.0)
    second[0, 0] = 0.0
    good = primary([card("RA_DEG", "1.0")]) + image_hdu(first, -32) + table_hdu() + image_hdu(
        second, 16, extra=[card("BLANK", "-32768")], bzero=32768
    )
    cut = primary([card("RA_DEG", "2.0")]) + image_hdu(first, -64) + image_hdu(second, 16)[:-2880]
    no_end = primary([card("RA_DEG", "3.0")], end=False)
    rows = [("/a/good.fits", bytearray(good)), ("/a/cut.fits", bytearray(cut)), ("/a/no_end.fits", bytearray(no_end))]
    files = spark.createDataFrame(rows, "path string, content binary")

    inventory = sorted(
        (r.path, r.ext_number, r.width, r.height, r.bitpix, r.complete)
        for r in frames.frame_inventory(files).collect()
    )
    assert inventory == [
        ("/a/cut.fits", 1, 4, 3, -64, True),
        ("/a/cut.fits", 2, 5, 2, 16, False),
        ("/a/good.fits", 1, 4, 3, -32, True),
        ("/a/good.fits", 2, 5, 2, 16, True),
    ]
    decoded = frames.read_frames(files).collect()
    frames_ok = {(r.path, r.ext_number): r.pixels for r in decoded if r.reason is None}
    reasons = sorted((r.path, r.ext_number, r.reason) for r in decoded if r.reason is not None)
    assert reasons == [("/a/cut.fits", 2, "truncated"), ("/a/no_end.fits", None, "no_end")]
    assert frames_ok[("/a/good.fits", 1)] == list(range(12))
    # The stored value 0 - 32768 equals BLANK, so the first pixel is masked.
    assert frames_ok[("/a/good.fits", 2)] == [None] + [7.0] * 9
    assert set(frames_ok) == {("/a/good.fits", 1), ("/a/good.fits", 2), ("/a/cut.fits", 1)}

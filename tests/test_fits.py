"""FITS byte helpers against hand-written files."""

from __future__ import annotations

import numpy as np
import pytest
from fitsbuild import card, header, image_hdu, primary, table_hdu

from skyframe.sources.fits import card_value, decode_image, frame_wcs, header_values, read_header, walk_hdus


def text(*args) -> str:
    return card(*args).decode("latin-1")


def test_card_values():
    assert card_value(text("FILTER", "'r.PF4030'", "band")) == ("r.PF4030", True)
    assert card_value(text("OBJECT", "'it''s / here'", "c")) == ("it's / here", True)
    assert card_value(text("RA_DEG", "2.148632500D2", "deg")) == ("2.148632500D2", False)
    assert card_value(text("EMPTY", "''")) == ("", True)
    assert card_value(text("LEAD", "'  r  '")) == ("  r", True)
    assert card_value(text("FLAG", "T")) == ("T", False)


def test_header_over_one_block_and_first_card_wins():
    cards = [card(f"KEY{i:03d}", str(i)) for i in range(50)] + [card("KEY001", "99"), card("HISTORY", "x = 1")]
    data = primary(cards)
    parsed, start = read_header(memoryview(data))
    assert start == len(data) == 2 * 2880
    values = header_values(parsed)
    assert values["KEY001"] == "1"
    assert values["KEY049"] == "49"
    assert "HISTORY" not in values


def test_header_without_end():
    data = primary([card("RA_DEG", "1.0")], end=False)
    assert read_header(memoryview(data))[1] is None
    assert list(walk_hdus(memoryview(data))) == ["no_end"]


@pytest.mark.parametrize("bitpix", [8, 16, 32, 64, -32, -64])
def test_decode_each_bitpix(bitpix):
    image = (np.arange(12).reshape(3, 4) + 1).astype(float)
    data = primary([]) + image_hdu(image, bitpix)
    hdus = [h for h in walk_hdus(memoryview(data)) if h.is_image]
    assert len(hdus) == 1
    assert np.array_equal(decode_image(memoryview(data), hdus[0]), image)


def test_bzero_blank_and_nan_are_handled():
    image = np.array([[0.0, 1.0], [2.0, 40000.0]])
    extra = [card("BLANK", "-32768")]
    data = primary([]) + image_hdu(image, 16, extra=extra, bzero=32768)
    hdu = [h for h in walk_hdus(memoryview(data)) if h.is_image][0]
    decoded = decode_image(memoryview(data), hdu)
    assert np.isnan(decoded[0, 0])
    assert decoded[1, 1] == 40000.0
    floats = np.array([[1.5, np.nan]])
    data = primary([]) + image_hdu(floats, -32)
    hdu = [h for h in walk_hdus(memoryview(data)) if h.is_image][0]
    out = decode_image(memoryview(data), hdu)
    assert out[0, 0] == 1.5 and np.isnan(out[0, 1])


def test_table_between_images_and_truncated_last():
    a = np.ones((2, 3))
    b = np.full((3, 2), 7.0)
    data = primary([]) + image_hdu(a, -32) + table_hdu() + image_hdu(b, 16)
    images = [h for h in walk_hdus(memoryview(data)) if h.is_image]
    assert [h.naxis for h in images] == [[3, 2], [2, 3]]
    assert np.array_equal(decode_image(memoryview(data), images[1]), b)
    cut = data[: len(data) - 2880]
    hdus = [h for h in walk_hdus(memoryview(cut)) if h.is_image]
    assert [h.complete for h in hdus] == [True, False]


def test_image_in_primary_hdu():
    image = np.arange(6.0).reshape(2, 3)
    data = image_hdu(image, -64, primary=True)
    hdus = list(walk_hdus(memoryview(data)))
    assert hdus[0].is_image and hdus[0].index == 0


def test_wcs_from_cdelt_and_crota():
    values = header_values(
        [
            text("CTYPE1", "'RA---TAN'"),
            text("CTYPE2", "'DEC--TAN'"),
            text("CDELT1", "-0.001"),
            text("CDELT2", "0.001"),
            text("CROTA2", "90.0"),
        ]
    )
    wcs = frame_wcs(values)
    assert wcs["cd11"] == pytest.approx(0.0, abs=1e-15)
    assert wcs["cd12"] == pytest.approx(-0.001)
    assert wcs["cd21"] == pytest.approx(-0.001)
    assert wcs["cd22"] == pytest.approx(0.0, abs=1e-15)


def test_header_padding_is_whole_blocks():
    assert len(header([card("A", "1")])) == 2880

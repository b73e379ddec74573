"""Per-frame pixel kernels against brute-force versions."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from skyframe.operators import kernels


def flood_fill_labels(mask: np.ndarray) -> np.ndarray:
    """Brute-force labelling: breadth-first search, label = smallest (y-1)*width + x."""
    height, width = mask.shape
    labels = np.zeros(mask.shape, dtype=np.int64)
    seen = np.zeros(mask.shape, dtype=bool)
    for y0 in range(height):
        for x0 in range(width):
            if not mask[y0, x0] or seen[y0, x0]:
                continue
            members = []
            queue = deque([(y0, x0)])
            seen[y0, x0] = True
            while queue:
                y, x = queue.popleft()
                members.append((y, x))
                for dy in (-1, 0, 1):
                    for dx in (-1, 0, 1):
                        ny, nx = y + dy, x + dx
                        if 0 <= ny < height and 0 <= nx < width and mask[ny, nx] and not seen[ny, nx]:
                            seen[ny, nx] = True
                            queue.append((ny, nx))
            label = min(y * width + x + 1 for y, x in members)
            for y, x in members:
                labels[y, x] = label
    return labels


@pytest.mark.parametrize("seed", range(6))
def test_labels_match_flood_fill(seed):
    rng = np.random.default_rng(seed)
    mask = rng.random((23, 31)) < 0.45
    ys, xs = np.nonzero(mask)
    got = kernels.label_pixels(xs + 1, ys + 1, 31)
    expected = flood_fill_labels(mask)[ys, xs]
    assert np.array_equal(got, expected)


def test_corners_connect_and_rows_do_not_wrap():
    width = 5
    x = np.array([1, 2, 5, 1])
    y = np.array([1, 2, 3, 4])
    labels = kernels.label_pixels(x, y, width)
    assert labels[0] == labels[1]
    assert labels[2] != labels[3]


def test_min_area_keeps_groups_of_five_only():
    x = np.array([1, 2, 3, 4, 10, 11, 12, 13, 14])
    y = np.array([1, 1, 1, 1, 5, 5, 5, 5, 5])
    _, keep = kernels.segment(x, y, 20, min_area=5)
    assert keep.tolist() == [False] * 4 + [True] * 5


def test_clipped_background_of_constant_and_noisy_values():
    assert kernels.clipped_background(np.full(100, 7.0)) == (7.0, 0.0)
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(1000, 3, 5000), np.full(50, 5000.0)])
    level, rms = kernels.clipped_background(values)
    assert abs(level - 1000) < 0.5
    assert abs(rms - 3) < 0.2


def test_filter_of_constant_frame():
    frame = np.full((10, 12), 5.0)
    out = kernels.filter_image(frame)
    assert np.allclose(out[1:-1, 1:-1], 5.0)
    assert out[0, 0] == pytest.approx(5.0 * 9 / 16)


def test_masked_pixels_count_as_zero_in_filter():
    frame = np.full((5, 5), 16.0)
    frame[2, 2] = np.nan
    assert kernels.filter_image(frame)[2, 2] == pytest.approx(12.0)


def test_threshold_ignores_added_constant():
    rng = np.random.default_rng(3)
    frame = rng.normal(100, 2, (40, 50))
    frame[20:23, 30:33] += 80
    a = kernels.threshold_frame(frame)
    b = kernels.threshold_frame(frame + 1234.5)
    assert np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1])


def test_background_map_follows_a_gradient():
    ys, xs = np.mgrid[0:200, 0:300]
    frame = 100 + 0.05 * xs + 0.02 * ys
    background, rms = kernels.background_map(frame, mesh=32)
    assert np.abs(background - frame)[40:-40, 40:-40].max() < 0.6


def star(shape, cx, cy, amp, sigma):
    ys, xs = np.mgrid[0 : shape[0], 0 : shape[1]]
    return amp * np.exp(-((xs + 1 - cx) ** 2 + (ys + 1 - cy) ** 2) / (2 * sigma**2))


def _object(image, threshold):
    filtered = kernels.filter_image(image)
    ys, xs = np.nonzero(filtered > threshold)
    return xs + 1, ys + 1, image[ys, xs], filtered[ys, xs]


def test_deblend_splits_two_stars_and_conserves_flux():
    image = star((40, 60), 20, 20, 100, 2.0) + star((40, 60), 32, 21, 80, 2.0)
    x, y, residual, filtered = _object(image, 1.0)
    labels, keep = kernels.segment(x, y, 60)
    assert len(np.unique(labels[keep])) == 1
    new = kernels.deblend(x, y, residual, filtered, labels, 1.0, 60)
    assert len(np.unique(new)) == 2
    total = sum(residual[new == lab].sum() for lab in np.unique(new))
    assert total == pytest.approx(residual.sum())


def test_faint_companion_below_contrast_stays_one_object():
    image = star((40, 60), 20, 20, 1000, 2.0) + star((40, 60), 28, 20, 0.5, 1.0)
    x, y, residual, filtered = _object(image, 0.2)
    labels, _ = kernels.segment(x, y, 60)
    new = kernels.deblend(x, y, residual, filtered, labels, 0.2, 60, contrast=0.005)
    assert len(np.unique(new)) == 1

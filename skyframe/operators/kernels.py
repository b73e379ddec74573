"""Per-frame pixel kernels, run inside Spark tasks on one decoded frame at a time.

A frame is a 2-D float64 array (height, width) with NaN for masked pixels.
The kernels follow the usual source-extraction steps: a clipped estimate of
the sky, a smoothed background map, the 3 by 3 detection filter, a threshold,
8-connected labelling and multi-level deblending.  They hold one frame in
memory and never loop per pixel in Python.
"""

from __future__ import annotations

import numpy as np


def _kept_slice(v: np.ndarray, lo: int, hi: int, median: float, limit: float) -> tuple[int, int]:
    """Bounds of the values of sorted ``v[lo:hi]`` with ``|value - median| <= limit``.

    A binary search finds the bounds and the exact test then settles the
    values at their edges, so the kept set is exactly the one the test keeps.
    """
    new_lo = int(np.searchsorted(v[lo:hi], median - limit, "left")) + lo
    while new_lo > lo and abs(v[new_lo - 1] - median) <= limit:
        new_lo -= 1
    while new_lo < hi and not abs(v[new_lo] - median) <= limit:
        new_lo += 1
    new_hi = int(np.searchsorted(v[lo:hi], median + limit, "right")) + lo
    while new_hi < hi and abs(v[new_hi] - median) <= limit:
        new_hi += 1
    new_hi = max(new_hi, new_lo)
    while new_hi > new_lo and not abs(v[new_hi - 1] - median) <= limit:
        new_hi -= 1
    return new_lo, new_hi


def clipped_background(values: np.ndarray) -> tuple[float, float]:
    """Sky level and noise of a set of pixel values by iterative 3-sigma clipping.

    Values within 3 population standard deviations of the current median are
    kept until the set stops changing.  When the deviation fell by less than
    20% the level is the mean, otherwise ``2.5 * median - 1.5 * mean``.
    The values are sorted once: every kept set is then a contiguous slice,
    so medians are read by position and each step only moves two bounds.
    """
    v = np.sort(np.asarray(values, dtype=np.float64))
    lo, hi = 0, v.size
    first_sigma = v.std()
    while True:
        current = v[lo:hi]
        n = hi - lo
        median = (current[(n - 1) // 2] + current[n // 2]) / 2
        sigma = current.std()
        new_lo, new_hi = _kept_slice(v, lo, hi, median, 3.0 * sigma)
        # Stop when nothing changes, or when a deviation that underflowed to
        # zero would keep nothing at all.
        if (new_lo, new_hi) == (lo, hi) or new_hi <= new_lo:
            break
        lo, hi = new_lo, new_hi
    current = v[lo:hi]
    n = hi - lo
    sigma = current.std()
    mean = current.mean()
    if sigma > 0.8 * first_sigma:
        level = mean
    else:
        level = 2.5 * (current[(n - 1) // 2] + current[n // 2]) / 2 - 1.5 * mean
    return float(level), float(sigma)


def background_cells(image: np.ndarray, mesh: int):
    """``(cell_x, cell_y, level, rms)`` for every mesh cell with valid pixels.

    Cells tile the frame from pixel (1, 1); edge cells are smaller.
    """
    height, width = image.shape
    for cy in range(-(-height // mesh)):
        for cx in range(-(-width // mesh)):
            block = image[cy * mesh : (cy + 1) * mesh, cx * mesh : (cx + 1) * mesh]
            valid = block[~np.isnan(block)]
            if valid.size:
                level, rms = clipped_background(valid)
                yield cx, cy, level, rms


def _cell_centres(size: int, mesh: int) -> np.ndarray:
    starts = np.arange(0, size, mesh)
    ends = np.minimum(starts + mesh, size)
    return (starts + ends - 1) / 2.0


def background_map(image: np.ndarray, mesh: int = 64, smooth: int = 3) -> tuple[np.ndarray, float]:
    """A smooth background image and the frame's noise.

    Cell levels are median-filtered over ``smooth`` by ``smooth`` cells (using
    the cells that exist at the borders), then interpolated bilinearly between
    cell centres and held constant beyond the outer ones.  The noise is the
    median cell rms.
    """
    height, width = image.shape
    ny, nx = -(-height // mesh), -(-width // mesh)
    levels = np.full((ny, nx), np.nan)
    rms = np.full((ny, nx), np.nan)
    for cx, cy, level, sigma in background_cells(image, mesh):
        levels[cy, cx] = level
        rms[cy, cx] = sigma
    if np.isnan(levels).all():
        return np.zeros_like(image), float("nan")
    half = smooth // 2
    padded = np.pad(levels, half, constant_values=np.nan)
    windows = np.stack(
        [padded[dy : dy + ny, dx : dx + nx] for dy in range(smooth) for dx in range(smooth)]
    )
    smoothed = np.nanmedian(windows, axis=0)
    smoothed = np.where(np.isnan(smoothed), np.nanmedian(levels), smoothed)
    xs, ys = _cell_centres(width, mesh), _cell_centres(height, mesh)
    along_x = np.stack([np.interp(np.arange(width), xs, row) for row in smoothed])
    full = np.stack([np.interp(np.arange(height), ys, col) for col in along_x.T], axis=1)
    return full, float(np.nanmedian(rms))


def filter_image(image: np.ndarray) -> np.ndarray:
    """Convolve with the detection kernel; masked pixels and the outside count as zero.

    The kernel is (1, 2, 1) times its transpose, divided by 16.  It is
    separable, so it runs as (1, 2, 1) along rows, then along columns, then a
    division by 16.
    """
    data = np.nan_to_num(image, nan=0.0)
    rows = 2.0 * data
    rows[:, 1:] += data[:, :-1]
    rows[:, :-1] += data[:, 1:]
    out = 2.0 * rows
    out[1:, :] += rows[:-1, :]
    out[:-1, :] += rows[1:, :]
    out /= 16.0
    return out


def threshold_frame(image: np.ndarray, nsigma: float = 1.5):
    """Detected pixels of a frame against one clipped background for the whole frame.

    Returns ``(x, y, residual, filtered, rms, threshold)`` with 1-based
    coordinates of the pixels whose filtered residual exceeds ``nsigma * rms``;
    masked pixels count as a zero residual.  ``None`` when no pixel is valid.
    """
    valid = image[~np.isnan(image)]
    if valid.size == 0:
        return None
    level, rms = clipped_background(valid)
    residual = np.nan_to_num(image - level, nan=0.0)
    filtered = filter_image(residual)
    threshold = nsigma * rms
    ys, xs = np.nonzero(filtered > threshold)
    return xs + 1, ys + 1, residual[ys, xs], filtered[ys, xs], rms, threshold


def threshold_frame_local(image: np.ndarray, nsigma: float = 1.5, mesh: int = 64, smooth: int = 3):
    """Like :func:`threshold_frame`, against the smoothed, interpolated mesh background.

    Sky gradients then do not hide sources on the faint side of a frame; the
    noise is the median cell rms.
    """
    if np.isnan(image).all():
        return None
    background, rms = background_map(image, mesh, smooth)
    residual = np.nan_to_num(image - background, nan=0.0)
    filtered = filter_image(residual)
    threshold = nsigma * rms
    ys, xs = np.nonzero(filtered > threshold)
    return xs + 1, ys + 1, residual[ys, xs], filtered[ys, xs], rms, threshold


# Offsets to the neighbours that follow a pixel in row-major order.
_FORWARD_NEIGHBOURS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def label_pixels(x: np.ndarray, y: np.ndarray, width: int) -> np.ndarray:
    """8-connected component label of each pixel: the smallest ``(y - 1) * width + x`` in it.

    Vectorised union-find: roots hook onto the smaller root across every
    neighbour pair, then pointer jumping flattens the trees, until no pair
    spans two roots.  Pixels of different rows never wrap around.
    """
    linear = (y.astype(np.int64) - 1) * width + x.astype(np.int64)
    order = np.argsort(linear, kind="stable")
    keys = linear[order]
    xs, ys = x[order].astype(np.int64), y[order].astype(np.int64)
    n = keys.size
    edges_a, edges_b = [], []
    for dx, dy in _FORWARD_NEIGHBOURS:
        nx, ny = xs + dx, ys + dy
        target = (ny - 1) * width + nx
        pos = np.searchsorted(keys, target)
        pos_clipped = np.minimum(pos, max(n - 1, 0))
        found = (nx >= 1) & (nx <= width) & (pos < n) & (keys[pos_clipped] == target)
        edges_a.append(np.nonzero(found)[0])
        edges_b.append(pos_clipped[found])
    a = np.concatenate(edges_a) if edges_a else np.empty(0, np.int64)
    b = np.concatenate(edges_b) if edges_b else np.empty(0, np.int64)
    parent = np.arange(n)
    while True:
        ra, rb = parent[a], parent[b]
        differ = ra != rb
        if not differ.any():
            break
        low = np.minimum(ra[differ], rb[differ])
        high = np.maximum(ra[differ], rb[differ])
        np.minimum.at(parent, high, low)
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    labels = np.empty(n, dtype=np.int64)
    labels[order] = keys[parent]
    return labels


def segment(x: np.ndarray, y: np.ndarray, width: int, min_area: int = 5):
    """Labels of the pixels and a mask of those in objects of at least ``min_area`` pixels."""
    if x.size == 0:
        return np.empty(0, np.int64), np.zeros(0, bool)
    labels = label_pixels(x, y, width)
    _, inverse, counts = np.unique(labels, return_inverse=True, return_counts=True)
    return labels, counts[inverse] >= min_area


def peak_flags(labels: np.ndarray, residual: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each pixel is its object's peak: largest residual, ties to the lowest (y, x)."""
    flags = np.zeros(labels.size, dtype=bool)
    if labels.size == 0:
        return flags
    order = np.lexsort((x, y, -residual, labels))
    first = np.ones(order.size, dtype=bool)
    first[1:] = labels[order][1:] != labels[order][:-1]
    flags[order[first]] = True
    return flags


def _gaussian_at(px, py, cx, cy, cov, amplitude):
    det = cov[0, 0] * cov[1, 1] - cov[0, 1] ** 2
    if not det > 0:
        return np.where((px == np.round(cx)) & (py == np.round(cy)), amplitude, 0.0)
    inv = np.array([[cov[1, 1], -cov[0, 1]], [-cov[0, 1], cov[0, 0]]]) / det
    dx, dy = px - cx, py - cy
    q = inv[0, 0] * dx * dx + 2 * inv[0, 1] * dx * dy + inv[1, 1] * dy * dy
    return amplitude * np.exp(-0.5 * q)


def _moments(px, py, weight):
    w = np.clip(weight, 0.0, None)
    total = w.sum()
    if total <= 0:
        w = np.ones_like(weight)
        total = w.sum()
    cx, cy = (w * px).sum() / total, (w * py).sum() / total
    dx, dy = px - cx, py - cy
    cov = np.array(
        [
            [(w * dx * dx).sum() / total + 1 / 12, (w * dx * dy).sum() / total],
            [(w * dx * dy).sum() / total, (w * dy * dy).sum() / total + 1 / 12],
        ]
    )
    return cx, cy, cov


def deblend_object(
    x, y, residual, filtered, threshold, width, levels: int = 32, contrast: float = 0.005, min_area: int = 5
):
    """New labels for the pixels of one object, splitting it into its components.

    The filtered values are re-thresholded at ``levels`` levels spaced
    exponentially from the threshold to the peak.  A component splits where at
    least two of its branches above a level each hold more than ``contrast`` of
    the object's flux and cover at least ``min_area`` pixels, so that noise
    bumps inside a large object do not split it.  Pixels outside the surviving branches go to the branch
    whose fitted Gaussian is highest there (ties to the smaller label), so the
    total flux is conserved.  Each component's label is its smallest
    ``(y - 1) * width + x``.
    """
    linear = (y.astype(np.int64) - 1) * width + x.astype(np.int64)
    total = residual.sum()
    peak = filtered.max()
    if x.size < 2 or total <= 0 or not peak > threshold > 0:
        return np.full(x.size, linear.min())
    leaves = [np.arange(x.size)]
    for i in range(1, levels):
        level = threshold * (peak / threshold) ** (i / levels)
        next_leaves = []
        for leaf in leaves:
            above = leaf[filtered[leaf] > level]
            if above.size == 0:
                next_leaves.append(leaf)
                continue
            sub = label_pixels(x[above], y[above], width)
            branches = [above[sub == s] for s in np.unique(sub)]
            strong = [b for b in branches if b.size >= min_area and residual[b].sum() > contrast * total]
            if len(strong) >= 2:
                next_leaves.extend(strong)
            else:
                next_leaves.append(leaf)
        leaves = next_leaves
    if len(leaves) < 2:
        return np.full(x.size, linear.min())
    # Every pixel keeps only its best branch so far; pixels inside a branch stay with it.
    owner = np.zeros(x.size, dtype=np.int64)
    best = np.full(x.size, -np.inf)
    px, py = x.astype(np.float64), y.astype(np.float64)
    for k, leaf in enumerate(leaves):
        cx, cy, cov = _moments(px[leaf], py[leaf], filtered[leaf])
        score = _gaussian_at(px, py, cx, cy, cov, filtered[leaf].max())
        score[leaf] = np.inf
        better = score > best
        owner[better], best[better] = k, score[better]
    labels = np.empty(x.size, dtype=np.int64)
    for k in range(len(leaves)):
        members = owner == k
        if members.any():
            labels[members] = linear[members].min()
    return labels


def local_maxima(x, y, filtered, labels) -> np.ndarray:
    """Whether each pixel is at least as high as its 8 neighbours of the same object."""
    x0, y0 = x - x.min() + 1, y - y.min() + 1
    grid = np.full((y0.max() + 2, x0.max() + 2), -np.inf)
    owner = np.full(grid.shape, -1, dtype=np.int64)
    grid[y0, x0] = filtered
    owner[y0, x0] = labels
    peak = np.ones(x.size, dtype=bool)
    for dy in (-1, 0, 1):
        for dx in (-1, 0, 1):
            if dx or dy:
                same = owner[y0 + dy, x0 + dx] == labels
                peak &= ~same | (grid[y0 + dy, x0 + dx] <= filtered)
    return peak


def deblend(
    x, y, residual, filtered, labels, threshold, width, levels: int = 32, contrast: float = 0.005, min_area: int = 5
):
    """Deblend every object of a frame; returns the new label of each pixel.

    Every branch above a level holds a local maximum of the object, and two
    branches need at least ``2 * min_area`` pixels, so objects with a single
    maximum or fewer pixels cannot split and are left as they are.
    """
    out = labels.copy()
    if x.size == 0:
        return out
    peaks = local_maxima(x, y, filtered, labels)
    peak_labels, peak_counts = np.unique(labels[peaks], return_counts=True)
    # Two branches of at least min_area pixels need twice that many pixels.
    sizes = dict(zip(*np.unique(labels, return_counts=True)))
    candidates = {int(lab) for lab, n in zip(peak_labels, peak_counts) if n >= 2 and sizes[lab] >= 2 * min_area}
    if not candidates:
        return out
    order = np.argsort(labels, kind="stable")
    bounds = np.flatnonzero(np.diff(labels[order])) + 1
    for group in np.split(order, bounds):
        if group.size and int(labels[group[0]]) in candidates:
            out[group] = deblend_object(
                x[group], y[group], residual[group], filtered[group], threshold, width, levels, contrast, min_area
            )
    return out

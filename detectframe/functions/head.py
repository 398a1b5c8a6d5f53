"""NumPy math of the 1 x 1 detection head: forward pass, detection loss and its gradient.

Used inside Arrow batches by the head jobs.  The loss is the same three-part
detection loss as the Spark scoring jobs (decode, match by IoU with all tied
anchors responsible, localization + confidence + category), evaluated for a
batch of images at once.  Responsibility is recomputed from the current
weights and then held constant when differentiating.
"""

from __future__ import annotations

import math

import numpy as np

SIZE_VARIANCE = 0.16
LOGISTIC_CDF_FACTOR = 1.702
SIZE_WINDOW = 0.1
LOC_WEIGHT = 5.0
NOOBJ_WEIGHT = 0.5
_STEP = 1e-5


def default_weights(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray]:
    """The reproducible starting head: ``W[i][j] = ((7i + 3j) mod 11 - 5) / 10``, zero bias."""
    i = np.arange(n_in)[:, None]
    j = np.arange(n_out)[None, :]
    return ((i * 7 + j * 3) % 11 - 5) / 10.0, np.zeros(n_out)


def sigmoid(t: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(t))
    return np.where(t >= 0, 1.0 / (1.0 + e), e / (1.0 + e))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def size_raw(t: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Truncated-normal mean approximation of a box size around anchor size ``p`` (unclipped)."""
    s = sigmoid(t)
    hi = np.minimum(s + SIZE_WINDOW, 1.0) - p
    lo = np.maximum(s - SIZE_WINDOW, 0.0) - p
    k = LOGISTIC_CDF_FACTOR / math.sqrt(SIZE_VARIANCE)
    z = sigmoid(k * hi) - sigmoid(k * lo)
    spread = math.sqrt(SIZE_VARIANCE / (2.0 * math.pi))
    two_v = 2.0 * SIZE_VARIANCE
    return p + spread * (np.exp(-(lo * lo) / two_v) - np.exp(-(hi * hi) / two_v)) / z


def sqrt_size(t: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(size_raw(t, p), 0.0, 1.0))


def d_sqrt_size(t: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Derivative of ``sqrt_size`` in ``t`` (central difference); 0 where the size clips to 0."""
    f = sqrt_size(t, p)
    d = (sqrt_size(t + _STEP, p) - sqrt_size(t - _STEP, p)) / (2 * _STEP)
    return np.where(f > 0, d, 0.0)


def _iou(truth, boxes, extent: float) -> np.ndarray:
    """IoU of boxes, each given as (center x, center y, width, height) arrays, as corners times ``extent``."""
    def overlap(c1, s1, c2, s2):
        return np.maximum(0.0, np.minimum((c1 + s1 / 2.0) * extent, (c2 + s2 / 2.0) * extent)
                          - np.maximum((c1 - s1 / 2.0) * extent, (c2 - s2 / 2.0) * extent))
    (x1, y1, w1, h1), (x2, y2, w2, h2) = truth, boxes
    inter = overlap(x1, w1, x2, w2) * overlap(y1, h1, y2, h2)
    union = (w1 * extent) * (h1 * extent) + (w2 * extent) * (h2 * extent) - inter
    return np.where(union == 0, 0.0, inter / np.where(union == 0, 1.0, union))


def loss_and_grad(feats: np.ndarray, cells: list, W: np.ndarray, b: np.ndarray, anchors: np.ndarray,
                  grid: int, n_classes: int, want_grad: bool = True):
    """Detection loss of a batch and its gradient in (W, b).

    ``feats``: (n, grid*grid, channels).  ``cells``: per image its rows of
    (cell_y, cell_x, center_x, center_y, sqrt_w, sqrt_h, category_label).
    Returns ``(loss, dW, db)`` (gradients None without ``want_grad``).
    """
    n_anchors = anchors.shape[0]
    depth = 5 + n_classes
    logits = feats @ W + b                                   # (n, cells, A*depth)
    z = logits.reshape(feats.shape[0], feats.shape[1], n_anchors, depth)
    conf = sigmoid(z[..., 4])
    loss = float(np.sum(NOOBJ_WEIGHT * conf * conf))

    image = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    truth = np.concatenate([np.zeros((0, 7)), *(np.reshape(c, (-1, 7)) for c in cells)])
    cy, cx, tx, ty, sw, sh, label = truth.T[..., None]       # (objects, 1), against (objects, A) below
    cell = (cy * grid + cx).astype(int)[:, 0]
    s = z[image, cell]
    sx, sy = sigmoid(s[..., 0]), sigmoid(s[..., 1])
    px, py = (sx + cx) / grid, (sy + cy) / grid
    qw, qh = sqrt_size(s[..., 2], anchors[:, 0]), sqrt_size(s[..., 3], anchors[:, 1])
    ok = ~np.isnan(px + py + qw + qh)
    iou = np.where(ok, _iou((tx, ty, sw * sw, sh * sh), (px, py, qw * qw, qh * qh), float(grid)), -np.inf)
    responsible = ok & (iou == iou.max(axis=1, keepdims=True))

    # From here on, one row for each responsible anchor of an object.
    row, anchor = np.nonzero(responsible)
    s, sx, sy = s[responsible], sx[responsible], sy[responsible]
    weight = LOC_WEIGHT / responsible.sum(axis=1)[row]
    ex, ey, ew, eh = ((p - t)[responsible] for p, t in ((px, tx), (py, ty), (qw, sw), (qh, sh)))
    c = conf[image[row], cell[row], anchor]
    probs = softmax(s[:, 5:])
    diff = probs.copy()
    diff[np.arange(len(row)), label[row, 0].astype(int) - 1] -= 1.0
    loss += float(np.sum(weight * (ex * ex + ey * ey + ew * ew + eh * eh)) + np.sum((1 - c) ** 2 - NOOBJ_WEIGHT * c ** 2)
                  + np.sum(diff * diff))
    if not want_grad:
        return loss, None, None
    g = np.zeros_like(z)
    g[..., 4] = NOOBJ_WEIGHT * 2 * conf * conf * (1 - conf)
    np.add.at(g, (image[row], cell[row], anchor), np.column_stack([
        weight * 2 * ex * sx * (1 - sx) / grid,
        weight * 2 * ey * sy * (1 - sy) / grid,
        weight * 2 * ew * d_sqrt_size(s[:, 2], anchors[anchor, 0]),
        weight * 2 * eh * d_sqrt_size(s[:, 3], anchors[anchor, 1]),
        (-2 * (1 - c) - 2 * NOOBJ_WEIGHT * c) * c * (1 - c),
        2 * probs * (diff - np.sum(probs * diff, axis=1, keepdims=True))]))
    gl = g.reshape(logits.shape)
    dW = np.einsum("ncf,nck->fk", feats, gl)
    db = gl.sum(axis=(0, 1))
    return loss, dW, db

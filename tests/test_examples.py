"""Training examples and the multi-scale schedule."""

from __future__ import annotations

import numpy as np
from detectframe.operators.examples import rescale_images
from detectframe.operators.images import IMAGE_SCHEMA, standardize_images


def test_photos_are_squared_and_rescaled_in_one_step(spark):
    # Made-up photos: color, gray, and one cut short.
    rng = np.random.default_rng(5)
    rows = [(f"/{h}x{w}", h, w, c, bytearray(rng.integers(0, 256, h * w * c, dtype=np.uint8).tobytes())) for h, w, c in ((9, 14, 3), (12, 5, 1))]
    images = spark.createDataFrame([*rows, ("/short", 6, 6, 3, bytearray(b"abc"))], IMAGE_SCHEMA)
    pixels = lambda table: {r.image_name: tuple(r) for r in table.collect()}
    once = pixels(rescale_images(images, 6, squared=8))
    assert len(once) == 3 and once == pixels(rescale_images(standardize_images(images, 8), 6))

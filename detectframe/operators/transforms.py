"""The pixel steps of preparation as ``pyspark.ml`` transformers: set once, saved, loaded and chained in pipelines.

    square = SquarePhotos(side=608)
    square.save(path)
    photos = SquarePhotos.load(path).transform(pixels)

A transformer takes any table with ``height``, ``width``, ``n_channels`` and ``data`` (row-major uint8), and
passes further columns through.  Rows without usable pixels are left out; ``left_out`` lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from detectframe.functions import pixels as PX
from detectframe.operators.images import TARGET_SIZE, pieces, pixel_fault


def _changed(change: Callable[[np.ndarray, int], np.ndarray], side: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            shapes = (batch.column(c).to_pylist() for c in ("data", "height", "width", "n_channels"))
            images = [change(PX.as_image(*row), side) for row in zip(*shapes)]
            new = {"height": pa.array([i.shape[0] for i in images], pa.int32()), "width": pa.array([i.shape[1] for i in images], pa.int32()),
                   "data": pa.array([i.tobytes() for i in images], pa.binary())}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], names=batch.schema.names)
    return run


class PhotoTransform(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Changes the pixels of each photo; ``side`` is the height or width to reach."""

    side = Param(Params._dummy(), "side", "height or width to reach, in pixels", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, side: int = TARGET_SIZE):
        super().__init__()
        self._setDefault(side=TARGET_SIZE)
        self._set(**self._input_kwargs)
        if self.getOrDefault(self.side) <= 0:
            raise ValueError("side must be above 0")

    @staticmethod
    def change(image: np.ndarray, side: int) -> np.ndarray:
        raise NotImplementedError

    def left_out(self, photos: DataFrame) -> DataFrame:
        """The rows that ``transform`` leaves out, without their pixels and with the ``reason``."""
        return photos.withColumn("reason", pixel_fault()).where("reason is not null").drop("data")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        usable = dataset.where(pixel_fault().isNull())
        return usable.mapInArrow(_changed(type(self).change, self.getOrDefault(self.side)), dataset.schema)


class ScalePhotos(PhotoTransform):
    """Scales the height to ``side`` and keeps the aspect."""
    change = staticmethod(PX.scale_to_height)


class CropPhotos(PhotoTransform):
    """Crops wider photos to ``side`` columns around the centre."""
    change = staticmethod(PX.crop_width)


class PadPhotos(PhotoTransform):
    """Pads narrower photos with black to ``side`` columns."""
    change = staticmethod(PX.pad_width)


class SquarePhotos(PhotoTransform):
    """Scales, crops and pads in one pass over the pixels: every photo becomes ``side`` x ``side``."""
    change = staticmethod(PX.standardize)

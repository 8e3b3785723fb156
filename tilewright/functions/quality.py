"""Cloud masking from the Sentinel-2 scene classification layer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, array_size, coalesce, col, lit, when

from tilewright.functions.columns import ColumnOrName, as_column
from tilewright.functions.grid import cell_count
from tilewright.functions.layers import make_layer, map_cells
from tilewright.schemas import QUALITY

# Scene classes to mask: no data, defective, medium- and high-probability cloud, thin cirrus.
MASKED_CLASSES = (0, 1, 8, 9, 10)
MISSING_CLASS = 0
CLOUD_CLASSES = (8, 9, 10)


def is_clear(
    quality: ColumnOrName, masked_classes: Sequence[int] = MASKED_CLASSES
) -> Column:
    """Return whether a cell's quality class is non-null and not masked."""
    quality = as_column(quality)
    return quality.isNotNull() & ~quality.isin(*masked_classes)


def clear_cells(
    quality: np.ndarray, masked_classes: Sequence[int] = MASKED_CLASSES
) -> np.ndarray:
    """Return a boolean mask of clear cells. NumPy equivalent of :func:`is_clear` for kernels."""
    clear_mask = ~np.isnan(quality)
    for masked_class in masked_classes:
        clear_mask &= quality != masked_class
    return clear_mask


def clear_count(
    quality: str = QUALITY, masked_classes: Sequence[int] = MASKED_CLASSES
) -> Column:
    """Count the clear cells in a tile."""
    layer = col(quality)
    clear_values = F.filter(
        layer.cells,
        lambda value: is_clear(value, masked_classes)
        & ~value.eqNullSafe(layer.no_data),
    )
    return coalesce(array_size(clear_values), lit(0)).cast("bigint")


def cloud_mask(
    quality: ColumnOrName = QUALITY, masked_classes: Sequence[int] = MASKED_CLASSES
) -> Column:
    """Build a uint8 mask: 0 for clear cells, NoData elsewhere. A null layer yields all NoData."""
    mask_layer = map_cells(
        quality, lambda value: when(~value.isin(*masked_classes), 0), "uint8"
    )
    no_data_cells = array_repeat(lit(None).cast("int"), cell_count())
    return coalesce(mask_layer, make_layer("dims", no_data_cells, "uint8"))

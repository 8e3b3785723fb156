"""Predefined land-cover models for Sentinel-2, for use when no training data is available."""

from tilewright.ml.trees import split_below
from tilewright.schemas import NEAR_INFRARED, RED

WATER, FOREST, CROPLAND, DEVELOPED = LAND_COVER_CLASSES = (0, 1, 2, 3)
LAND_COVER_PALETTE = {
    WATER: (40, 100, 200),
    FOREST: (20, 110, 50),
    CROPLAND: (230, 200, 80),
    DEVELOPED: (200, 50, 50),
}

# Water has low near-infrared reflectance; the land classes are separated by the red band.
THRESHOLD_TREE = split_below(
    NEAR_INFRARED,
    1200,
    WATER,
    split_below(RED, 550, FOREST, split_below(RED, 1000, CROPLAND, DEVELOPED)),
)

# Typical three-band spectral signatures of water, forest, cropland, developed land and cloud.
SIGNATURE_BANDS = ("b04", "b08", "b11")
SIGNATURE_CENTRES = (
    (400, 400, 300),
    (450, 3000, 1600),
    (750, 3200, 2200),
    (1400, 2400, 2600),
    (4500, 5000, 3800),
)

"""Writers: GeoTIFF rasters, chip folders and versioned tables."""

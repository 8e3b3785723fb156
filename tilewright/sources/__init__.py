"""Readers: Parquet tables, GeoTIFF files, band catalogs and GeoJSON."""

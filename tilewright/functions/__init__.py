"""Column expressions for raster layers, coordinate reference systems and geometries."""

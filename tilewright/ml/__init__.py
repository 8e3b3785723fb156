"""Classification and clustering of cells."""

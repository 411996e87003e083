"""Column expressions for paths, coordinates, prices and names."""

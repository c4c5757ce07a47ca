"""DataFrame transformations that are independent of paths and file formats."""

"""Column-level helpers: wall-clock parsing, geodesics and bounding boxes."""

"""Models trained on the returns: expected value estimation, outlier detection, peer grouping and sheet classification."""

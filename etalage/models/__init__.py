"""Models built on the stored tables: pricing, imputation, segmentation, name matching and feedback analysis."""

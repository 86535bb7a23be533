"""Statistical models for record linkage scoring and missing value imputation."""

"""Models on the feature table: splits, labels, encodings, rent regression, segments."""

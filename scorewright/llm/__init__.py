"""Training-data preparation: clean, de-duplicate, score, mix and pack text corpora."""

"""Fare model: airport encodings, feature vectors, train/test splits and a
random-forest regressor, all with pyspark.ml."""

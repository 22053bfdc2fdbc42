"""``pyspark.ml`` estimators and models for all components fitted on training data."""

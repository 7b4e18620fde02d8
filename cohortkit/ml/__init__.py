"""`pyspark.ml` estimators and transformers for encoding, feature selection, classification and tuning."""

"""Training and cross-validation of binary classifiers with Spark ML."""

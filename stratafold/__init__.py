"""Stratified sampling, cross-validation and classifier evaluation on Spark."""

"""Operators that clean, measure, mix and pack text corpora for model training."""

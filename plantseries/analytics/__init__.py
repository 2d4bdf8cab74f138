"""Data-quality and plant-performance analyses built from the operators."""

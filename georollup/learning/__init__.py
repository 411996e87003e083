"""Machine learning models for price predictions, segments and zones."""

"""Models fitted to the tables for prediction, effect estimation and clustering."""

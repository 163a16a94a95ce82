"""Models fitted to the data, as opposed to rule-based transformations."""

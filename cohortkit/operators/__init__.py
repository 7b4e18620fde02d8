"""Generic DataFrame transformations that take column names and contain no device or app logic."""

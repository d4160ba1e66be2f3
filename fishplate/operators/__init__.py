"""Generic DataFrame transformations. They take column names as arguments and contain no railroad-specific logic."""

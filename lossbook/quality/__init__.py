"""Data quality checks on files, raw rows and cleaned rows, for issues lenient cleaning hides."""

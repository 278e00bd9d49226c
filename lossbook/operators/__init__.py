"""Reusable, skew-tolerant DataFrame operators: no key's rows have to fit in a single task."""

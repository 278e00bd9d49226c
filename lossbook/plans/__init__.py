"""Dataset definitions and load jobs for the bronze, silver and gold layers."""

"""Sources and sinks: landing CSV files, the delivery archive and the warehouse Parquet tables."""

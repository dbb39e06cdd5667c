"""Writers for text and Parquet outputs, with a guard against overwriting a job's own input."""

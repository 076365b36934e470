"""Reports on clean data. Modules take and return DataFrames; `queries` runs them on a directory."""

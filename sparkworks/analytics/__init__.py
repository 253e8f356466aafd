"""Reports that transform parsed records into result tables, independent of input/output paths."""

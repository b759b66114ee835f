"""Jobs: each builds one result from DataFrames, plus a wrapper that reads the
tables it needs from a folder and runs it with the default parameters."""

"""Generic DataFrame operators: each takes a DataFrame and column names and
returns a lazy DataFrame.  None of them collects, counts or prints."""

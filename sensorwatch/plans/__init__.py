"""Jobs: compositions of sources and operators that read a table folder and return a DataFrame."""

"""Generic DataFrame operators: joins, record linkage, profiling and sampling."""

"""Readers and writers: delimited text held as line tables, LIBSVM lines, partitioned and dated sinks."""

"""Generic DataFrame transformations, independent of file I/O and record formats."""

"""I/O for landed files, bronze tables, CSV seeds, published tables and scratch storage."""

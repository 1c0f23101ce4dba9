"""End-to-end jobs over a dataset folder, one function per query."""

"""The silver and gold relations, and the jobs that build and refresh them."""

"""Jobs: each module builds one family of results from the source tables."""

"""The bronze, silver and gold datasets, and the full and incremental runs that build them."""

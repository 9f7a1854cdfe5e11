"""Jobs that parse external formats into typed tables: roster files, API responses and CSV exports."""

"""Sources: the stored tables, landed API response lines, and the paged API itself."""

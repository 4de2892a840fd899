"""DataFrame to DataFrame operators of the load: clean, type and validate,
route, report, audit and inspect raw files."""

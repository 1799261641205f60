"""DataFrame-to-DataFrame operators: window names, parsing, import, lookups, joins and reports."""

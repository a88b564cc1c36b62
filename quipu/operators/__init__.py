"""DataFrame operators: projection, filters, joins, grouping, sorting,
numbered orderings and top-k, latest-row merges, sketches."""

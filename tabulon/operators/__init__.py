"""DataFrame operators: relational, text, graph, matrix, keyed and wide-column."""

"""Column expressions: the strict log parse, routing status, long coercion and output column blocks."""

"""DataFrame operators of the warehouse: cleaning, dimensions, queries, reports and checks."""

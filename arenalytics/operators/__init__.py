"""DataFrame -> DataFrame transforms and aggregates; none of them collects."""

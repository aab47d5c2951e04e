"""DataFrame operators: enrichment, keyed merge, history, quality and run reports."""

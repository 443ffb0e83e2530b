"""DataFrame operators: measures, summaries, documents, reports."""

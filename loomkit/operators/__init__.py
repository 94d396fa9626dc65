"""DataFrame-to-DataFrame operators: word counting, co-occurrence
recommendations, vector clustering, link extraction and de-duplication."""

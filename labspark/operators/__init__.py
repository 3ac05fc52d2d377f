"""DataFrame operators: pricing, billing, reports, catalogue, results, quality and statistics."""

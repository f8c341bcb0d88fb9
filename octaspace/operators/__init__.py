"""DataFrame operators: cell histograms, index builders, statistics and reports."""

"""DataFrame-to-DataFrame operators: positions, cleaning, matching, labels, reports, counts."""

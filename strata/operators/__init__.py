"""DataFrame-to-DataFrame operators: cleaning, profiling, checks, clustering, reports and marts."""

"""DataFrame-to-DataFrame steps the load jobs are composed of."""

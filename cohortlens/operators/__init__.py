"""DataFrame-to-DataFrame operators over raw deliveries, visits and scores."""

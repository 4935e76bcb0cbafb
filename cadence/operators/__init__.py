"""DataFrame-to-DataFrame steps of the churn, monitoring and fraud jobs."""

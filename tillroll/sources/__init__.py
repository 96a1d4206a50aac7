"""Data sources and sinks: CSV inputs, branch deliveries and stored tables."""

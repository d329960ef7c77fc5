"""Layer-level dataflows: bronze to silver to gold, the gates, and the daily refresh."""

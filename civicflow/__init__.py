"""Service-request analytics on Spark: import, maintain, audit and analyse 311-style tables."""

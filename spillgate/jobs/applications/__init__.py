"""Jobs that run the delivery application under each failure policy and build its downstream tables."""

"""General-purpose operators that preserve parallelism under data skew."""

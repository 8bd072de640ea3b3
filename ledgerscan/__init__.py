"""Anti-money-laundering transaction monitoring on Apache Spark."""

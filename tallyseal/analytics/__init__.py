"""Product and revenue analytics built on the same fact tables as the certified metrics."""

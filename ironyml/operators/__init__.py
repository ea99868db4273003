"""DataFrame operators: filters, text shaping, statistics, features,
splitting and evaluation."""

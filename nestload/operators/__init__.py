"""DataFrame operators: nested reshaping, duplicate elimination, keyed merge and tables."""

"""General-purpose relational DataFrame operators that handle key skew."""

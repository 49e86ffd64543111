"""Column expressions shared by all analyses, implemented with built-in Spark functions only."""

"""Runnable analyses: each takes ``(spark, data_dir)``, reads the tables it
needs and returns its result; ``registry.QUERIES`` maps names to them."""

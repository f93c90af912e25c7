"""Word counts and product sales reports on PySpark."""

"""Column functions: built-in Spark expressions, plus the HTML walker that runs in tasks."""

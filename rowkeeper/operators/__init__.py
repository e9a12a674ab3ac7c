"""DataFrame -> DataFrame operators: the table rules as set-based Spark plans."""

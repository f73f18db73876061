"""Column expressions shared by the operators.  Everything here is a plain
``pyspark.sql.Column`` built from built-in functions, so it stays inside
whole-stage code generation and never calls back into Python."""

"""Column expressions shared by the operators. All are built-in Spark expressions, so they
compile into whole-stage generated code."""

"""Column expressions: durations, instants, list text.  All are built-in
Spark expressions, so they stay inside whole-stage code generation."""

"""Column rules. Every function takes and returns ``Column`` objects built from Spark's own
expressions, so the rules stay inside whole-stage code generation."""

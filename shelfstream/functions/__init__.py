"""Column-expression helpers: tokenizing, deterministic ids, UTC calendar
arithmetic and record rendering.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

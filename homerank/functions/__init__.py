"""Column-expression builders.  Everything here returns a ``Column`` that runs
inside the JVM (whole-stage codegen); no Python UDFs."""

"""Column expressions shared by the operators.  All run inside the JVM except
``nfc``, a vectorised pandas UDF (Spark has no Unicode normaliser)."""

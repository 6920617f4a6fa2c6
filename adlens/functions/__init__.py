"""``Column`` builders shared by the operators; all are Spark built-in expressions."""

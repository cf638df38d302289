"""Column expressions shared by the jobs. All are evaluated in the JVM, without Python UDFs."""

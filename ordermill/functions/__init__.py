"""Column expressions. All run in the JVM and are independent of ANSI mode and the session time zone."""

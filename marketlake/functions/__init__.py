"""Column expressions for dates, money, text, CSV records and JSON messages. All of them run inside the JVM."""

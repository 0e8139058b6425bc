"""Column expressions for the value formats, naming conventions and parsers shared by all jobs."""

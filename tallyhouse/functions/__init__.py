"""Column expressions shared by the jobs. All of them use built-in Spark functions that run in the JVM."""

"""Column expressions. Nothing here shuffles or starts a job."""

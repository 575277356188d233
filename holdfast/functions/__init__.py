"""SQL expression builders and small numeric helpers that run on executors."""

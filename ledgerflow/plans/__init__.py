"""Jobs that read stored tables, apply operators and write their results in a safe order."""

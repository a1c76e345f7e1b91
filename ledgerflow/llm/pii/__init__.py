"""PII detection and masking with a weakly supervised classifier that needs no manual labels."""

"""Fraud, sender and volume models. All are fitted on the full dataset and scored in the JVM."""

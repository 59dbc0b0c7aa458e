"""Generic DataFrame operators: de-duplication, global ranking, history, lookups."""

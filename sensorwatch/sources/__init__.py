"""Sources: loaded readings, raw CSV exports, scoring requests and saved models."""

"""Sales trends over time and across segments."""

"""matchlens."""

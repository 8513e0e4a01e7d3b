"""Ready-to-run jobs over a folder of collected tables."""

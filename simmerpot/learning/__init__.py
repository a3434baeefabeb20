"""Models and statistics learned from the recipes."""

"""Order pricing based on the rate card."""

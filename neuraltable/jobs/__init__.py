"""Entry points that take paths, run several operators in order and write their results."""

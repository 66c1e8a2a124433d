"""Column expressions: numbers, labels, losses and the network's forward pass."""

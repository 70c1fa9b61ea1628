"""Models trained on the golden copy and the delivery history."""

"""Models trained on text, catalogue and order data."""

"""Tables updated incrementally from the purchase and feedback streams."""

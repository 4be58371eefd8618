"""Domain-independent DataFrame operators.

All operators return exact results and are designed to handle heavily skewed keys.
"""

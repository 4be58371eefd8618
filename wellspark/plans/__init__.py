"""Business logic for well data, as DataFrame transformations. None of them writes to a target."""

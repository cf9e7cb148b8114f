"""Business logic as pure DataFrame transformations. Nothing in this package writes data."""

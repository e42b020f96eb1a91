"""Rental-listing analyses: what drives price, host types, popularity, profiles."""

"""Calendar jobs: data quality, coverage, booking runs, price changes and occupancy."""

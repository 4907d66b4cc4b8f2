"""Customer retention jobs: predict return visits within 90 days from a food hall's point-of-sale history."""

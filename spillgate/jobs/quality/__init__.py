"""Data quality reports on the booking log: invalid records, their producers and their impact."""

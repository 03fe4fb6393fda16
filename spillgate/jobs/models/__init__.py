"""Models that help operators triage dead letters. They only make suggestions and never publish a booking."""

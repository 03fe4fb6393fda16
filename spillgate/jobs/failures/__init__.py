"""Root cause analysis of failure reports."""

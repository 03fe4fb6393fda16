"""Jobs for the stored log and its consumers: offset audits, compaction, lag, rewinds and commit delays."""

"""Jobs for reading, replaying, ordering and maintaining stored dead letters."""

"""Generic DataFrame operators, independent of any payload schema."""

"""Jobs that keep tables current from logs read as streams."""

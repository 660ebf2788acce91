"""Running streaming jobs over bounded input, and stream-side helpers."""

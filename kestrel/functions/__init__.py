"""Column expressions (line and score parsing, exact rounding, UTC dates,
frame-message JSON) and the small NumPy helpers run per image inside tasks
(PNG codec, background painting, resizing)."""

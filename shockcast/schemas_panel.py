"""Key columns of the long panel."""

PANEL_KEYS = ["series_id", "date"]

"""Writers for the event layers, the warehouse and exported files."""

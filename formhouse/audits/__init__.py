"""Data quality audits that report what the jobs silently drop, merge or pass through."""

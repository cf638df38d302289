"""Reports for category managers, store managers and finance."""

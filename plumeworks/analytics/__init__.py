"""Reports for operations and compliance teams."""

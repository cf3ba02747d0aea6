"""Writers for catalog tables, files, HTTP endpoints and SQL databases."""

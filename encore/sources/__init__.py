"""Input tables, landed JSON lines and JSON files: readers, layouts and typed staging loads."""

"""Reading and writing: declared schemas, delivered files, exports and the shared scratch folder."""

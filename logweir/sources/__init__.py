"""Table schemas and readers for the tables a log deployment keeps."""

"""Reading and writing the table set: request log, CSV, JSON documents, versioned snapshots."""

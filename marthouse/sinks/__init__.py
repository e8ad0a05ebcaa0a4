"""Writers: CSV and JSON files, snapshots, run-folder publishing, topics."""

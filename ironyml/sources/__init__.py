"""Table readers, the TSV parser and the snapshot store."""

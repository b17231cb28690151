"""Election-night ingestion: precinct drops as a stream, merged into a keyed latest-count table."""

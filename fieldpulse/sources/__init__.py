"""Landing-area sources: the file listing with footers, the landed rows and
the checkpoint ledger, and the ingest audit built from them."""

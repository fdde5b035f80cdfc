"""The versioned table store with its run ledger, and the jobs built on it."""

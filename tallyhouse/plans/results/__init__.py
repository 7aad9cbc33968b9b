"""Reports computed from the ledger: election results, turnout and polling-day trends."""

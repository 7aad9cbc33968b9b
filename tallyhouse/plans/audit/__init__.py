"""Audits of the ballot topic, the ledger and the voter roll."""

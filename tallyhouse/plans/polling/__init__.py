"""Polling-day jobs: electoral roll pagination, ballot casting and ledger updates."""

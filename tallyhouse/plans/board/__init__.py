"""The results board: leaders, party totals and history derived from the published tally updates."""

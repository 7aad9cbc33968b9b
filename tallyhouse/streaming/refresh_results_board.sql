SELECT * FROM {flagged_standings}

"""Read-only analyses of the feed, the stored state and the published files."""

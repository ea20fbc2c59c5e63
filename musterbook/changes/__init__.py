"""Change data capture (CDC): apply the signup site's feed of upserts and cancellations."""

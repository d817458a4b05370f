"""Ready-made jobs over the event logs; each takes (spark, base folder)."""

"""Models trained with Spark. Each is persisted by ``fit`` and reloaded for scoring."""
